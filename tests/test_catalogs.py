"""Tests for reading each store's system catalog and reconciling live stores."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from tableferry.errors import VerificationError
from tableferry.history.reports import save_reports
from tableferry.jobs import catalogs
from tableferry.jobs.results import TableResult, results_to_df
from tableferry.jobs.stores import Stores
from tableferry.plans.queries import failure_impact, table_load_order
from tableferry.reconcile.counts import Scope
from tableferry.reconcile.queries import reconcile_three_way
from tableferry.sources.snapshot import COLUMNS
from tableferry.sources.working_copy import WorkingCopy
from tests.support import assert_same_rows, create_df

CONSTRAINT_COLUMNS_DDL = "CONSTRAINT_SCHEMA string, CONSTRAINT_NAME string"
TABLE_COLUMNS_DDL = "TABLE_SCHEMA string, TABLE_NAME string"
# Mock system views for a source database with two tables, a view and a stored procedure.
SYSTEM_VIEWS = {
    "sys.schemas": ("schema_id int, name string", [(1, "Erp")]),
    "sys.objects": (
        "object_id int, schema_id int, name string, type string",
        [
            (10, 1, "Head", "U "),
            (11, 1, "Line", "U "),
            (12, 1, "Open", "V "),
            (13, 1, "Post", "P "),
        ],
    ),
    "sys.partitions": (
        "partition_id bigint, object_id int, index_id int, partition_number int, rows bigint",
        [(1, 10, 1, 1, 2), (2, 11, 0, 1, 4), (3, 11, 2, 1, 4)],
    ),
    "INFORMATION_SCHEMA.COLUMNS": (
        f"{TABLE_COLUMNS_DDL}, COLUMN_NAME string, ORDINAL_POSITION int, DATA_TYPE string, CHARACTER_MAXIMUM_LENGTH int,"
        " NUMERIC_PRECISION smallint, NUMERIC_SCALE int, IS_NULLABLE string",
        [
            ("Erp", name, "Id", 1, "bigint", None, 19, 0, "NO")
            for name in ("Head", "Line")
        ],
    ),
    "INFORMATION_SCHEMA.TABLE_CONSTRAINTS": (
        f"{CONSTRAINT_COLUMNS_DDL}, {TABLE_COLUMNS_DDL}, CONSTRAINT_TYPE string",
        [
            ("Erp", "PK_Head", "Erp", "Head", "PRIMARY KEY"),
            ("Erp", "FK_Line", "Erp", "Line", "FOREIGN KEY"),
        ],
    ),
    "INFORMATION_SCHEMA.REFERENTIAL_CONSTRAINTS": (
        f"{CONSTRAINT_COLUMNS_DDL}, UNIQUE_CONSTRAINT_SCHEMA string, UNIQUE_CONSTRAINT_NAME string",
        [("Erp", "FK_Line", "Erp", "PK_Head")],
    ),
    "INFORMATION_SCHEMA.KEY_COLUMN_USAGE": (
        f"{CONSTRAINT_COLUMNS_DDL}, {TABLE_COLUMNS_DDL}, COLUMN_NAME string, ORDINAL_POSITION int",
        [
            ("Erp", "PK_Head", "Erp", "Head", "Id", 1),
            ("Erp", "FK_Line", "Erp", "Line", "Id", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def stores(spark):
    """Build stores with stale statistics: Line has 5 source rows (4 reported) and 3 warehouse rows (0 reported)."""
    source, lake, warehouse = (WorkingCopy(spark) for _ in range(3))
    for name, (schema_ddl, rows) in SYSTEM_VIEWS.items():
        source.adopt(*name.split("."), create_df(spark, schema_ddl, rows))
    for store, schema, row_counts in (
        (source, "Erp", {"Head": 2, "Line": 5}),
        (lake, "erp_glue", {"line": 5, "old": 1}),
        (warehouse, "Erp", {"Head": 2, "Line": 3, "Left": 7}),
    ):
        for name, row_count in row_counts.items():
            store.adopt(schema, name, spark.range(row_count))
    warehouse_stats_df = create_df(
        spark,
        f"{TABLE_COLUMNS_DDL}, TABLE_TYPE string, TABLE_ROWS int",
        [("Erp", "Line", "BASE TABLE", 0)],
    )
    warehouse.adopt("information_schema", "tables", warehouse_stats_df)
    return Stores(spark, source, lake, warehouse)


def test_export_catalogs_writes_queryable_snapshot(spark, stores, tmp_path):
    snapshot_folder = str(tmp_path / "snapshot")
    report_folder = str(tmp_path / "reports")
    save_reports(
        results_to_df(
            spark, 1, [TableResult("Erp", "Head", "Erp", False, status="failed")]
        ),
        report_folder,
    )
    for name in catalogs.export_catalogs(
        stores, ["Erp"], snapshot_folder, report_folder
    ):
        assert spark.read.parquet(
            f"{snapshot_folder}/{name}.parquet"
        ).schema == StructType.fromDDL(COLUMNS[name])
    assert_same_rows(
        table_load_order(spark, snapshot_folder),
        [("Erp", "Head", 0, False, 0), ("Erp", "Line", 1, False, 1)],
    )
    assert_same_rows(
        failure_impact(spark, snapshot_folder),
        [("Erp", "Head", 0, 10), ("Erp", "Line", 1, 10)],
    )
    assert_same_rows(
        reconcile_three_way(spark, snapshot_folder),
        [
            ("Erp", "Head", 2, None, 2, "NOT_EXTRACTED"),
            ("Erp", "Line", 4, 5, 3, "EXTRACT_DIFFERS"),
        ],
    )


@pytest.mark.parametrize(
    ("hop", "exact", "listed"),
    [
        ("source-lake", True, {"head": "NOT_IN_LAKE"}),
        ("source-lake", False, {"Head": "NOT_IN_LAKE", "Line": "MISMATCH"}),
        (
            "lake-warehouse",
            True,
            {
                "head": "ERROR",
                "left": "ERROR",
                "line": "MISMATCH",
                "old": "NOT_IN_WAREHOUSE",
            },
        ),
        ("lake-warehouse", False, {"Line": "MISSING_DATA", "old": "NOT_IN_WAREHOUSE"}),
        ("source-warehouse", True, {"left": "EXTRA", "line": "MISMATCH"}),
    ],
)
def test_mismatched_tables_are_reported_and_fail_verification(
    stores, hop, exact, listed
):
    result = catalogs.reconcile_stores(stores, hop, "Erp", Scope("Erp"), exact)
    assert dict(result.tables().select("table_name", "status").collect()) == listed
    with pytest.raises(VerificationError):
        result.require_agreement()


def test_tables_are_sorted_by_largest_row_count_difference(stores):
    result = catalogs.reconcile_stores(
        stores, "source-warehouse", "Erp", Scope("Erp", show_matches=True)
    )
    assert [row.table_name for row in result.worst_first().collect()] == [
        "left",
        "line",
        "head",
    ]


def test_extra_tables_are_excluded_from_totals_and_verification(stores):
    result = catalogs.reconcile_stores(
        stores, "source-warehouse", "Erp", Scope("Erp", ["HEAD", "left"], True)
    )
    assert dict(result.tables().select("table_name", "status").collect()) == {
        "head": "MATCH",
        "left": "EXTRA",
    }
    summary = result.summary().first()
    assert (
        summary.extra,
        summary.source_total,
        summary.warehouse_total,
        summary.success_pct,
    ) == (1, 2, 2, 100)
    result.require_agreement()


def test_missing_tables_are_counted_and_saved(spark, stores, tmp_path):
    coverage = catalogs.get_lake_coverage(stores, "Erp", "Erp")
    assert coverage.totals() == {"source": 2, "lake": 2, "missing": 1, "extra": 1}
    coverage.save_missing(str(tmp_path / "missing"))
    assert_same_rows(spark.read.text(str(tmp_path / "missing")), [("Erp.head",)])
