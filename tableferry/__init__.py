"""Migrate relational tables through a data lake into a warehouse with Spark, and verify that no data was lost."""

__version__ = "0.1.0"
