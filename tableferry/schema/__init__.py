"""Warehouse name and type mapping, audit columns for extracts, and schema compatibility checks."""
