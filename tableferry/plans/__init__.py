"""Migration planning: extract partitioning, per-table load settings and load order."""
