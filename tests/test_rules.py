"""Boundary and example-based tests for the sizing, type mapping and naming rules."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry.errors import NameClashError, RequestError
from tableferry.functions import sizing
from tableferry.functions.numbers import floor_div
from tableferry.functions.times import truncate_to_hour, truncate_to_second
from tableferry.plans.splits import SplitPlan
from tableferry.plans.worklists import LoadRequest, select_requested_tables
from tableferry.schema.audit import AuditStamp, prepare_extract
from tableferry.schema.conform import conform
from tableferry.schema.types import warehouse_types
from tableferry.sources.tables import WriteSettings
from tableferry.sources.working_copy import WorkingCopy
from tests.snapshots import DST_GAP_TIMESTAMP
from tests.support import assert_same_rows, create_df

SPLITS_BY_ROW_COUNT = {
    0: 2,
    9_999: 2,
    10_000: 4,
    99_999: 4,
    100_000: 12,
    499_999: 12,
    500_000: 16,
    999_999: 16,
    1_000_000: 20,
    1_000_001: 20,
    10_000_000: 20,
    25_000_000: 50,
    60_000_000: 100,
}
WAREHOUSE_TYPE_EXAMPLES = {
    ("varchar", 10): "VARCHAR(60)",
    ("varchar", 250): "VARCHAR(300)",
    ("VARCHAR", 1000): "VARCHAR(1200)",
    ("char", 5000): "VARCHAR(5500)",
    ("varchar", 65_400): "VARCHAR(65535)",
    ("nvarchar", 100): "VARCHAR(250)",
    ("nchar", 4000): "VARCHAR(8500)",
    ("nvarchar", -1): "STRING",
    ("char", None): "CHAR",
    ("varbinary", 16): "VARBINARY(16)",
    ("varbinary", -1): "VARBINARY",
    ("decimal", None, 18, 4): "DECIMAL(18,4)",
    ("numeric", None, 10, None): "DECIMAL(10,0)",
    ("decimal", None, None, 2): "DECIMAL",
    ("timestamp", None): "STRING",
}
BIGINTS = st.integers(-(2**63), 2**63 - 1)


def test_sizing_column_expressions_match_scalar_functions(spark):
    assert {
        row_count: sizing.split_count(row_count) for row_count in SPLITS_BY_ROW_COUNT
    } == SPLITS_BY_ROW_COUNT
    row_count = F.col("rows")
    sizing_df = create_df(spark, "rows bigint", zip(SPLITS_BY_ROW_COUNT)).select(
        sizing.split_count_col(row_count),
        sizing.load_profile_col(row_count, "size_class"),
        sizing.batch_count_col(row_count, F.lit(5000), F.lit(2)),
    )
    assert_same_rows(
        sizing_df,
        [
            (
                splits,
                sizing.get_load_profile(n).size_class,
                sizing.estimate_batch_count(n, 5000, 2),
            )
            for n, splits in SPLITS_BY_ROW_COUNT.items()
        ],
    )


def test_floor_div_is_exact_at_bigint_limits(spark):
    keys = [-(2**63), -257, -256, -1, 0, 255, 2**63 - 1]
    quotients_df = create_df(spark, "key bigint", zip(keys)).select(
        "key", floor_div(F.col("key"), 256)
    )
    assert_same_rows(quotients_df, [(key, key // 256) for key in keys])


@given(BIGINTS, BIGINTS, st.integers(1, 200))
def test_split_points_are_evenly_spaced_within_bounds(bound_a, bound_b, num_splits):
    low, high = sorted((bound_a, bound_b))
    split_points = SplitPlan("key", low, high, num_splits).cuts()
    assert len(split_points) == min(num_splits, max(high - low, 1)) - 1
    assert all(low < point <= high for point in split_points)
    assert {end - start for start, end in zip(split_points, split_points[1:])} <= {
        (high - low) // (len(split_points) + 1)
    } - {0}


def test_timestamps_are_truncated_in_wall_clock_time(spark):
    timestamps = [
        datetime(2, 1, 1, 0, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        DST_GAP_TIMESTAMP,
        datetime.max,
    ]
    ts_col = F.col("at")
    truncated_df = create_df(spark, "at timestamp_ntz", zip(timestamps)).select(
        truncate_to_second(ts_col), truncate_to_hour(ts_col)
    )
    expected_seconds = [ts.replace(microsecond=0) for ts in timestamps]
    assert_same_rows(
        truncated_df, [(ts, ts.replace(minute=0, second=0)) for ts in expected_seconds]
    )


def test_load_requests_select_same_tables_from_list_and_catalogue(spark):
    names = ["b", "B", "a", "É", "c ", "c", "d"]
    requests = [
        LoadRequest(name="all"),
        LoadRequest(name="none", include=[]),
        LoadRequest(name="after twin", exclude=["D"], start_after="b"),
        LoadRequest(
            name="after excluded",
            include=["A", "é", "C", "ghost"],
            exclude=["c"],
            start_after="c",
        ),
    ]
    catalogue_df = create_df(
        spark, "lake_schema string, table_name string", [("s", name) for name in names]
    )
    assert_same_rows(
        select_requested_tables(catalogue_df, requests),
        [
            (request.name, "s", name, position)
            for request in requests
            for position, name in enumerate(request.choose(names), 1)
        ],
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(RequestError):
        SplitPlan("key", 2, 1)
    with pytest.raises(RequestError):
        WriteSettings(writers=0)


def test_source_types_map_to_expected_warehouse_types(spark):
    mapped_types = warehouse_types(
        spark,
        {str(source_type): source_type for source_type in WAREHOUSE_TYPE_EXAMPLES},
    )
    assert mapped_types == {
        str(source_type): target_type
        for source_type, target_type in WAREHOUSE_TYPE_EXAMPLES.items()
    }


def test_prepare_extract_lowercases_names_and_adds_audit_columns(spark):
    audit_stamp = AuditStamp.at("Erp", datetime(2025, 7, 1, 3, 15))
    extract_df = prepare_extract(
        create_df(spark, "`Unit.Price` int, `É ``b` string", [(1, "Kept")]), audit_stamp
    )
    assert extract_df.columns == ["unit.price", "é `b", "migrated_at", "source_schema"]
    assert_same_rows(extract_df, [(1, "Kept", "2025-07-01T03:15:00", "Erp")])


@pytest.mark.parametrize("names", [("Id", "ID"), ("Id", "Source_Schema"), ("É", "é")])
def test_prepare_extract_rejects_column_name_collisions(spark, names):
    with pytest.raises(NameClashError):
        prepare_extract(
            create_df(spark, "a int, b int", []).toDF(*names), AuditStamp.now("erp")
        )


def test_conform_casts_valid_rows_and_counts_invalid_values(spark):
    rows = [
        (127, "éé", Decimal("1.50")),
        (128, "ééx", Decimal("1.50")),
        (-129, None, Decimal("1.55")),
        (None,) * 3,
    ]
    accepted, quarantine = (
        WorkingCopy(spark).table("finance", name) for name in ("good", "bad")
    )
    target_types = {"branch": "TINYINT", "note": "VARCHAR(4)", "fee": "DECIMAL(2,1)"}
    invalid_counts = conform(
        create_df(spark, "branch int, note string, fee decimal(9,2)", rows),
        target_types,
        accepted,
        quarantine,
    )

    assert invalid_counts == {"branch": 2, "note": 1, "fee": 1}
    assert [dtype for _, dtype in accepted.read().dtypes] == [
        "tinyint",
        "string",
        "decimal(2,1)",
    ]
    assert_same_rows(accepted.read(), [rows[0], rows[3]])
    assert_same_rows(
        quarantine.read(),
        [(*rows[1], ["branch", "note"]), (*rows[2], ["branch", "fee"])],
    )
