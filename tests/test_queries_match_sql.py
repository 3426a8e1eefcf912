"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

import pytest

from tableferry.registry import QUERIES
from tableferry.sqlfiles import get_query_sql
from tests.support import (
    assert_query_matches_sql,
    assert_scalable_plan,
    get_sample_path,
)

QUERIES_WITH_SQL = [query for query in QUERIES.values() if get_query_sql(query)]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, snapshot, query):
    assert_query_matches_sql(spark, query, snapshot)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_large_data_code_paths(spark, query):
    assert_scalable_plan(
        assert_query_matches_sql(spark, query, get_sample_path("sf0.001"))
    )
