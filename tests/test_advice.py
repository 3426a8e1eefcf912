"""Tests for the advisory queries, using a synthetic catalog and hand-computed expected rows."""

from __future__ import annotations

import pytest

from tableferry.plans import queries as plans
from tableferry.reconcile import queries as reconcile
from tableferry.schema import queries as schema
from tests.snapshots import make_records, write_snapshot
from tests.support import assert_same_rows

# Per table: schema, columns, primary key name, and source, lake and warehouse row counts (None if missing).
SOURCE_TABLES = {
    "Fine": ("dbo", {"Year": "int", "Id": "int"}, "pk_Fine", 5, 5, 5),
    "Short": (
        "dbo",
        {"Year": "int", "Id": "int", "Flag": "tinyint"},
        "Short_pkey",
        10,
        10,
        4,
    ),
    "Timed": ("dbo", {"Id": "int", "At": "datetime2"}, "main key", 7, 7, 0),
    "Trip": ("dbo", {"Id": "int", "Lane": "date"}, "PK_Trip", 100, 7, 7),
    "TRIP": ("dbo", {"Id": "int"}, "PK_TRIP", 7, None, None),
    "Huge": ("hr", {"Id": "int"}, None, 1_000_000, 1_000_000, None),
}
WAREHOUSE_COLUMNS = {
    "short": "YEAR id Gone migrated_at",
    "trip": "id lane",
    "open": "x",
    "timed": "old at id",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = {
        "cat_tables": [(99, "dbo", "Open", "VIEW")],
        "cat_columns": [("dbo", "Open", "Day", 1, "date", None, None, None, "NO")],
        "cat_keys": [
            ("dbo", "Short", "FK_Short", "Year", 1, "dbo", "Fine", None),
            ("hr", "Huge", "PK_but_only_unique", "Id", 1, None, None, "UNIQUE"),
        ],
        "cat_partitions": [],
        "lake_tables": [],
        "wh_tables": [],
        "wh_columns": [
            ("dbo", table, name, position)
            for table, column_names in WAREHOUSE_COLUMNS.items()
            for position, name in enumerate(column_names.split(), 1)
        ],
    }
    for object_id, (
        name,
        (schema_name, columns, pk_name, source_count, lake_count, warehouse_count),
    ) in enumerate(SOURCE_TABLES.items()):
        rows["cat_tables"].append((object_id, schema_name, name, "BASE TABLE"))
        rows["cat_partitions"].append((object_id, object_id, 1, 1, source_count))
        for position, (column, data_type) in enumerate(columns.items(), 1):
            rows["cat_columns"].append(
                (schema_name, name, column, position, data_type, None, None, None, "NO")
            )
        if pk_name:
            rows["cat_keys"].append(
                (
                    schema_name,
                    name,
                    pk_name,
                    "Id",
                    1,
                    None,
                    None,
                    "PRIMARY KEY" if " " in pk_name else None,
                )
            )
        if lake_count is not None:
            rows["lake_tables"].append(
                (f"{schema_name}_glue", name.lower(), lake_count, None)
            )
        if warehouse_count is not None:
            rows["wh_tables"].append((schema_name, name.lower(), warehouse_count))
    return write_snapshot(
        tmp_path_factory.mktemp("estate"),
        {name: make_records(name, *rows[name]) for name in rows},
    )


def test_preflight_reports_blockers_and_all_risks(spark, folder):
    assert_same_rows(
        schema.preflight_check(spark, folder).drop("table_schema"),
        [
            ("Fine", "READY", "", ""),
            ("Short", "READY", "", ""),
            ("Timed", "REVIEW", "", "PRECISION"),
            ("Trip", "BLOCKED", "TABLE_CLASH", ""),
            ("TRIP", "BLOCKED", "TABLE_CLASH", ""),
            ("Huge", "REVIEW", "", "NO_PRIMARY_KEY"),
        ],
    )


def test_primary_key_is_top_split_candidate_regardless_of_constraint_name(
    spark, folder
):
    top_candidates_df = schema.split_candidates(spark, folder).filter(
        "candidate_rank = 1"
    )
    expected = [(name, "Id", name != "Huge") for name in SOURCE_TABLES]
    assert_same_rows(
        top_candidates_df.select("table_name", "column_name", "leads_key"), expected
    )


def test_schema_drift_ddl_skips_name_collisions_views_missing_tables_and_key_columns(
    spark, folder
):
    assert_same_rows(
        schema.schema_drift_ddl(spark, folder).drop("table_schema"),
        [
            (
                "short",
                "flag",
                "ADDED",
                "ALTER TABLE `dbo`.`short` ADD COLUMN `Flag` SMALLINT;",
            ),
            (
                "short",
                "gone",
                "DROPPED",
                "ALTER TABLE `dbo`.`short` DROP COLUMN `Gone`;",
            ),
            ("timed", "old", "DROPPED", None),
        ],
    )


def test_recovery_plan_omits_command_for_blocked_table_and_reloads_large_table(
    spark, folder
):
    assert_same_rows(
        plans.recovery_plan(spark, folder).drop("table_schema"),
        [
            ("Short", "LOAD_SHORT", "resume-by-key", "Id", 6, ""),
            ("Timed", "LOAD_SHORT", "append", "Id", 7, ""),
            ("Trip", "EXTRACT_DIFFERS", None, "Id", None, "TABLE_CLASH"),
            ("Huge", "NOT_LOADED", "reload", None, 1_000_000, ""),
        ],
    )


def test_incomplete_child_table_blocks_cutover_of_loaded_parent(spark, folder):
    expected_groups = [
        (0, 2, 1, 10, False),
        (2, 1, 1, 7, False),
        (3, 1, 1, 100, False),
        (4, 1, 0, 0, True),
    ]
    assert_same_rows(
        plans.cutover_readiness(spark, folder),
        [*expected_groups, (5, 1, 1, 1_000_000, False)],
    )


def test_unloaded_schema_is_flagged_in_load_and_warehouse_summaries(spark, folder):
    columns = [
        "table_schema",
        "checked",
        "matches",
        "mismatches",
        "missing",
        "diff",
        "success_pct",
        "has_issues",
    ]
    unloaded_row = ("hr", 1, 0, 0, 1, 1_000_000, 0.0, True)
    load_summary_df = reconcile.reconcile_load_summary(spark, folder).select(columns)
    assert_same_rows(
        load_summary_df, [("dbo", 4, 2, 1, 1, 13, 50.0, True), unloaded_row]
    )
    warehouse_summary_df = reconcile.reconcile_warehouse_summary(spark, folder).select(
        columns
    )
    assert_same_rows(
        warehouse_summary_df, [("dbo", 5, 2, 3, 0, 106, 40.0, True), unloaded_row]
    )
