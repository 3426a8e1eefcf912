"""Registry of all snapshot folder queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableferry.history import queries as history
from tableferry.jobs import queries as jobs
from tableferry.plans import queries as plans
from tableferry.reconcile import queries as reconcile
from tableferry.schema import queries as schema
from tableferry.sources import queries as sources

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (schema, plans, sources, jobs, reconcile, history)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
