"""Shared column expressions and naming rules. All expressions use only built-in Spark functions."""
