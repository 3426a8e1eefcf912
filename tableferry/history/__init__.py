"""Persist, summarize and analyze the results of past migration jobs."""
