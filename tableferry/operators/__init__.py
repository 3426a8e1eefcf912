"""General-purpose DataFrame operators that stay balanced on heavily skewed keys or groups."""
