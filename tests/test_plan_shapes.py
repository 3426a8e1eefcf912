"""Tests that physical plans read only the data they need and use only distributable operators."""

from __future__ import annotations

import re

import pytest

from tableferry.jobs import queries as jobs
from tableferry.reconcile import queries as reconcile
from tableferry.registry import QUERIES
from tableferry.sqlfiles import get_query_sql
from tests.support import (
    assert_query_matches_sql,
    assert_scalable_plan,
    get_executed_plan,
    get_sample_path,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

# Queries with reference SQL have their plans checked when their results are compared with it.
QUERIES_WITHOUT_SQL = [query for query in QUERIES.values() if not get_query_sql(query)]


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_plan_has_no_cartesian_product_or_python_udf(spark, query):
    assert_scalable_plan(query(spark, get_sample_path("sf0.001")))


def test_daily_totals_read_two_columns_and_shuffle_each_side_once(spark):
    plan = get_executed_plan(
        reconcile.reconcile_daily_totals(spark, get_sample_path("sf0.001"))
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<posting_date:date,amount:decimal(19,4)>"
    }
    assert plan.count("Exchange hashpartitioning") == 2


def test_catalogue_filters_are_pushed_down(spark):
    plan = get_executed_plan(
        reconcile.reconcile_source_lake(spark, get_sample_path("sf0.001"))
    )
    assert "EqualTo(table_type,BASE TABLE)" in plan and "In(index_id, [0,1])" in plan


def test_reload_counts_keys_without_shuffling_amount_column(
    spark, snapshot, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_first, plans = dataframe_cls.first, []
    monkeypatch.setattr(
        dataframe_cls,
        "first",
        lambda df: plans.append(get_executed_plan(df)) or original_first(df),
    )
    assert_query_matches_sql(spark, jobs.load_large_table, snapshot)
    assert plans and not any(
        "hashpartitioning(entry_no" in plan and "amount" in plan for plan in plans
    )
