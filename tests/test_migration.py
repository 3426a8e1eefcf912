"""End-to-end migration tests, from a source database or folder through the lake into the warehouse."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from tableferry.history.reports import read_job_results, read_reports
from tableferry.jobs import loading, migrate, namespace, queries
from tableferry.jobs.loading import bulk_load
from tableferry.plans.splits import SplitPlan
from tableferry.plans.worklists import LoadRequest
from tests.support import assert_same_rows, fetch_sql_rows

OPTIONS = migrate.MigrationOptions(retry_pause=0)
LOG_ROWS = [(None, None)] * 3 + [("ann", 7)] * 4 + [("", 8), ("bob", 900)]


def get_table_statuses(report) -> dict[str, str]:
    return {result.table_name: result.status for result in report.results}


def test_warehouse_migration_preserves_rows_with_single_audit_timestamp(
    spark, snapshot
):
    loaded_df = queries.migrate_table(spark, snapshot)
    assert_same_rows(
        loaded_df.drop("migrated_at"),
        fetch_sql_rows(snapshot, "SELECT *, 'erp' FROM src_ledger"),
    )
    timestamps = [
        datetime.fromisoformat(ts)
        for (ts,) in loaded_df.select("migrated_at").distinct().collect()
    ]
    assert len(timestamps) <= 1 and all(ts.tzinfo is None for ts in timestamps)


def test_lake_only_migration_preserves_rows(spark, snapshot):
    expected_sql = "SELECT *, 'erp', CASE WHEN count(*) OVER () > 1000 THEN filed_on::DATE END FROM src_papers"
    assert_same_rows(
        queries.migrate_table_lake_only(spark, snapshot).drop("migrated_at"),
        fetch_sql_rows(snapshot, expected_sql),
    )


def test_migration_job_loads_all_rows_regardless_of_split_bounds(spark, snapshot):
    results = (
        queries.migration_job_result(spark, snapshot)
        .filter("load_seconds > 0 AND status = 'success'")
        .collect()
    )
    assert sorted(row.num_splits or 0 for row in results) == [0, 8, 20]
    for row in results:
        assert [(row.source_rows,)] == fetch_sql_rows(
            snapshot, f"SELECT count(*) FROM {row.table_name}"
        )
        assert row.source_rows == row.lake_rows == row.warehouse_rows
