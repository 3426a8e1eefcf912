"""Tests for loading, resuming and repairing a single table in catalogue-backed and database warehouses."""

from __future__ import annotations
from datetime import date, datetime
from decimal import Decimal

import pytest
from tableferry.jobs import loading
from tableferry.operators import slices
from tableferry.reconcile.totals import compare_block_checksums
from tableferry.schema.audit import AUDIT_COLUMNS, AuditStamp
from tableferry.sources.working_copy import WorkingCopy
from tests.support import assert_same_rows, create_df

COLUMNS = "id bigint, note string, day date, created_at timestamp_ntz, updated_at timestamp_ntz"
OLD = AuditStamp("erp", "2025-05-01T00:00:00")
NEW = AuditStamp("erp", "2025-06-01T00:00:00")


def make_row(
    key: int | None, note: str | None = "", day: int = 1, updated_day: int | None = None
) -> tuple:
    return (
        key,
        note,
        date(2025, 1, day),
        datetime(2025, 1, day),
        updated_day and datetime(2025, 1, updated_day),
    )


@pytest.fixture
def tables(spark, warehouse):
    """Return a factory that creates a lake table and a warehouse table from the given rows."""

    def create_tables(lake_rows: list[tuple], warehouse_rows: list[tuple]):
        existing_df = OLD.apply(create_df(spark, COLUMNS, warehouse_rows))
        target = warehouse.table("finance", "lines")
        target.create(existing_df.schema)
        target.append(existing_df)
        return (
            WorkingCopy(spark).adopt(
                "finance_glue", "lines", create_df(spark, COLUMNS, lake_rows)
            ),
            target,
        )

    return create_tables


def read_without_audit_columns(table):
    return table.read().drop(*AUDIT_COLUMNS)


def test_checksums_detect_difference_visible_only_in_wider_type(spark):
    source_df = create_df(
        spark,
        "id int, amount decimal(9,4)",
        [(1, Decimal("1.0001")), (999, Decimal(2))],
    )
    target_df = create_df(
        spark,
        "id bigint, amount decimal(12,5)",
        [(1, Decimal("1.00012")), (999, Decimal(2))],
    )
    assert_same_rows(
        compare_block_checksums(source_df, target_df, "id").select(
            "block_no", "is_equal"
        ),
        [(0, False), (3, True)],
    )
