"""Helpers for quoting identifiers, referencing columns and mapping schemas to lake namespaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default suffix appended to a lowercased schema name to form its lake namespace.
LAKE_SUFFIX = "_glue"


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifier_col(name: Column) -> Column:
    """Column expression version of :func:`quote_identifier`."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots, spaces or backticks."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`column` to each name."""
    return [column(name) for name in names]


def lake_namespace(schema: str, suffix: str = LAKE_SUFFIX) -> str:
    """Return the lake namespace for a schema's tables."""
    return (schema + suffix).lower()


def lake_namespace_col(schema: Column | str) -> Column:
    """Column expression version of :func:`lake_namespace`, using the default suffix."""
    return F.concat(F.lower(schema), F.lit(LAKE_SUFFIX))


def isin_ignore_case(col: Column | str, values: Iterable[str]) -> Column:
    """Check whether ``col`` is one of ``values``, ignoring case."""
    return F.lower(col).isin([value.lower() for value in values])
