"""Load the reference SQL for each query from the ``sql`` folder next to its ``queries`` module.

The statements are written for DuckDB and define each query's expected result; they are not designed to scale. The
library never runs them. The tests compare each query's output with that of its reference SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{([\w.]+)/(\w+)\}\}")


def get_query_sql(query: Callable) -> str | None:
    """Return the SQL named after a query function, or None if there is none or the function is not in a package."""
    package = query.__module__.rpartition(".")[0]
    has_sql_file = (
        package and (files(package) / "sql" / f"{query.__name__}.sql").is_file()
    )
    return _load_sql(package, query.__name__) if has_sql_file else None


def _load_sql(package: str, name: str) -> str:
    """Read a SQL file and recursively expand its ``{{package/name}}`` includes."""
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: _load_sql(*match.groups()), sql)
