"""Reconcile the source, lake and warehouse using row counts, control totals and row-level comparisons."""
