"""Tests for looking up a query's reference SQL."""

from __future__ import annotations

import shlex

from tableferry.history.queries import failure_risk
from tableferry.plans.queries import table_load_order
from tableferry.sqlfiles import get_query_sql


def test_sql_includes_are_expanded():
    assert "cat_keys" in get_query_sql(table_load_order) and "{{" not in get_query_sql(
        table_load_order
    )


def test_estimate_query_has_no_sql():
    assert get_query_sql(failure_risk) is None


def test_function_in_top_level_module_has_no_sql():
    assert get_query_sql(shlex.split) is None
