"""Tests for queries validated by bounds rather than exact results: sketches, samples, checksums and models."""

from __future__ import annotations

import bisect
import math
import statistics
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableferry.history import forecasts
from tableferry.history import queries as history
from tableferry.plans import profiles, splits
from tableferry.plans import queries as plans
from tableferry.reconcile import keys, totals
from tableferry.reconcile import queries as reconcile
from tableferry.sources.snapshot import read_table, read_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_sample_path,
    fetch_sql_rows,
)

RUN_DURATIONS_SQL = """
    SELECT DISTINCT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM run_results WHERE status = 'success' AND ended_at > started_at
"""
RESULT_KEY_COLUMNS = "job_id, source_schema, table_name, started_at"


def values(snapshot: str, table: str, column: str) -> list:
    return [
        value for (value,) in fetch_sql_rows(snapshot, f"SELECT {column} FROM {table}")
    ]


def assert_is_quantile(
    value, sorted_values: list, quantile: float, tolerance: float
) -> None:
    lower_rank = bisect.bisect_left(sorted_values, value)
    upper_rank = bisect.bisect_right(sorted_values, value)
    max_rank_error = tolerance * len(sorted_values) + 1
    assert lower_rank < upper_rank
    assert (
        lower_rank <= quantile * len(sorted_values) + max_rank_error
        and upper_rank >= quantile * len(sorted_values) - max_rank_error
    )


def test_balanced_split_bounds_match_key_quantiles(spark, snapshot):
    bounds = plans.balanced_split_bounds(spark, snapshot).collect()
    for table, key in (("src_ledger", "entry_no"), ("src_activity", "log_id")):
        sorted_keys = sorted(
            value for value in values(snapshot, table, key) if value is not None
        )
        table_bounds = sorted(bound for bound in bounds if bound.table_name == table)
        assert [bound.cut_no for bound in table_bounds] == (
            list(range(1, 20)) if sorted_keys else []
        )
        assert [bound.cut_value for bound in table_bounds] == sorted(
            bound.cut_value for bound in table_bounds
        )
        for bound in table_bounds:
            assert bound.key_rows == len(sorted_keys)
            assert_is_quantile(
                bound.cut_value, sorted_keys, bound.cut_no / 20, tolerance=0.002
            )


def test_column_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, snapshot
):
    profile = plans.column_profile(spark, snapshot).collect()
    assert len(profile) == 14
    for column, row_count, null_count, estimate in profile:
        ((*counts, distinct_count),) = fetch_sql_rows(
            snapshot,
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM src_ledger",
        )
        assert [row_count, null_count] == counts
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
        assert estimate <= row_count - null_count


def test_missing_keys_estimate_is_within_tolerance(spark, snapshot):
    estimates = {
        row.table_name: row
        for row in reconcile.missing_keys_estimate(spark, snapshot).collect()
    }
    for table, key in (("ledger", "entry_no"), ("activity", "log_id")):
        source_keys, warehouse_keys = (
            set(values(snapshot, f"{prefix}_{table}", key)) - {None}
            for prefix in ("src", "wh")
        )
        assert estimates[table].source_keys == pytest.approx(len(source_keys), rel=0.03)
        assert estimates[table].warehouse_keys == pytest.approx(
            len(warehouse_keys), rel=0.03
        )
        tolerance = 0.05 * len(source_keys | warehouse_keys)
        assert estimates[table].missing_keys == pytest.approx(
            len(source_keys - warehouse_keys), abs=tolerance
        )


def test_sketches_stay_accurate_and_compact_at_high_cardinality(spark):
    count = 3_000_000
    source_df = spark.range(count, numPartitions=24).select(
        (F.col("id") * F.col("id")).alias("key")
    )
    warehouse_df = spark.range(count // 3, count * 2).select(
        (F.col("id") * F.col("id")).alias("key")
    )

    for bound in splits.compute_quantile_boundaries(source_df, "key", 20).collect():
        assert math.isqrt(bound.cut_value) == pytest.approx(
            bound.cut_no * count / 20, abs=0.002 * count
        )
    assert profiles.profile_columns(
        source_df
    ).first().distinct_estimate == pytest.approx(count, rel=0.05)
    sketch = keys.build_key_sketch(source_df, "key")
    assert len(sketch.first().sketch) < 300_000
    estimate = keys.estimate_missing(
        sketch, keys.build_key_sketch(warehouse_df, "key")
    ).first()
    assert estimate == pytest.approx((count, count * 5 / 3, count / 3), rel=0.05)


def test_bucket_skew_matches_standard_crc32(spark, snapshot):
    expected = []
    for table, column in (
        ("src_ledger", "entry_no"),
        ("src_activity", "user_name"),
        ("src_papers", "paper_guid"),
        ("src_ledger", "account_code"),
    ):
        column_values = values(snapshot, table, column)
        buckets = Counter(
            0 if value is None else zlib.crc32(str(value).encode()) % 10
            for value in column_values
        )
        expected += [
            (
                table,
                column,
                n,
                buckets[n],
                10 * buckets[n] / len(column_values) if column_values else None,
            )
            for n in range(10)
        ]
    assert_same_rows(plans.bucket_skew(spark, snapshot), expected)


def test_lane_imbalance_is_bounded_by_largest_table_in_heaviest_lane(spark, snapshot):
    lanes_by_schema = defaultdict(lambda: [[], [], [], []])
    for table in plans.balance_load_lanes(spark, snapshot).collect():
        lanes_by_schema[table.lake_schema][table.lane_no - 1].append(table.row_count)
    for lanes in lanes_by_schema.values():
        heaviest_lane = max(lanes, key=sum)
        assert sum(heaviest_lane) - min(map(sum, lanes)) <= max(heaviest_lane)


def test_block_checksums_match_iff_rows_match(spark, snapshot):
    rows_by_block = defaultdict(lambda: ([], []))
    for side, table in enumerate(["src_ledger", "wh_ledger"]):
        for row in fetch_sql_rows(snapshot, f"SELECT * FROM {table}"):
            rows_by_block[row[0] // 256][side].append(row[:14])
    blocks = reconcile.block_checksums(spark, snapshot).collect()
    assert_same_rows(
        [
            (block.block_no, block.source_rows, block.warehouse_rows, block.is_equal)
            for block in blocks
        ],
        [
            (
                block_no,
                len(source),
                len(target),
                to_multiset(source) == to_multiset(target),
            )
            for block_no, (source, target) in rows_by_block.items()
        ],
    )
    for block in blocks:
        assert (block.source_checksum == block.warehouse_checksum) == block.is_equal
        assert (block.source_checksum is None) == (block.source_rows == 0)
        assert (block.warehouse_checksum is None) == (block.warehouse_rows == 0)


def test_checksums_detect_swapped_values_and_changed_duplicate_pairs(spark):
    schema = "key int, a string, b string"
    source_df = create_df(
        spark,
        schema,
        [
            (0, "x", "y"),
            (1, "ab", ""),
            *[(2, "x", "x")] * 2,
            (3, "p", "q"),
            (3, "r", "s"),
        ],
    )
    target_df = create_df(
        spark,
        schema,
        [
            (0, "y", "x"),
            (1, "a", "b"),
            *[(2, "y", "y")] * 2,
            (3, "p", "s"),
            (3, "r", "q"),
        ],
    )
    assert not any(
        block.is_equal
        for block in totals.compare_block_checksums(
            source_df, target_df, "key", width=1
        ).collect()
    )


def test_load_time_percentiles_are_within_rank_tolerance(spark, snapshot):
    groups = defaultdict(list)
    for row_count, lake_only, seconds in fetch_sql_rows(
        snapshot, f"SELECT source_rows, lake_only, seconds FROM ({RUN_DURATIONS_SQL})"
    ):
        if row_count is not None:
            groups[
                (
                    "small"
                    if row_count < 100_000
                    else "medium" if row_count <= 1_000_000 else "large"
                ),
                lake_only,
            ].append(seconds)
    percentiles = history.load_time_percentiles(spark, snapshot).collect()
    assert_same_rows(
        [row[:3] for row in percentiles],
        [(*group, len(seconds)) for group, seconds in groups.items()],
    )
    for row in percentiles:
        assert_is_quantile(
            row.p50_seconds, sorted(groups[row[:2]]), 0.5, tolerance=0.01
        )
        assert_is_quantile(
            row.p95_seconds, sorted(groups[row[:2]]), 0.95, tolerance=0.01
        )


def test_duration_forecast_beats_mean_baseline_on_holdout(spark, snapshot):
    runs = fetch_sql_rows(
        snapshot,
        f"SELECT {RESULT_KEY_COLUMNS}, seconds, started_at < '2025-06-01' FROM ({RUN_DURATIONS_SQL})",
    )
    train_durations = [run[4] for run in runs if run[5]]
    holdout_durations = {run[:4]: run[4] for run in runs if not run[5]}
    predictions = history.load_duration_forecast(spark, snapshot).collect()
    assert_same_rows([row[:4] for row in predictions], holdout_durations)
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    if min(len(train_durations), len(holdout_durations)) >= 200:
        error = sum(
            abs(math.log(row.predicted_seconds / holdout_durations[row[:4]]))
            for row in predictions
        )
        baseline = statistics.geometric_mean(train_durations)
        assert error <= 0.6 * sum(
            abs(math.log(baseline / seconds)) for seconds in holdout_durations.values()
        )


def test_failure_risk_ranks_failures_above_successes_on_holdout(spark, snapshot):
    holdout_runs = fetch_sql_rows(
        snapshot,
        f"SELECT DISTINCT {RESULT_KEY_COLUMNS}, status = 'failed' FROM run_results"
        " WHERE status IN ('success', 'failed') AND started_at >= '2025-06-01'",
    )
    predictions = history.failure_risk(spark, snapshot).collect()
    assert_same_rows([row[:5] for row in predictions], holdout_runs)
    assert all(0 <= row.risk <= 1 for row in predictions)
    if len(predictions) >= 200:
        failure_risks, success_risks = (
            [row.risk for row in predictions if row.did_fail == failed]
            for failed in (True, False)
        )
        assert (
            statistics.mean(
                (pos > neg) + (pos == neg) / 2
                for pos in failure_risks
                for neg in success_risks
            )
            >= 0.7
        )


def test_holdout_outcomes_do_not_leak_into_predictions(spark):
    sample_path = get_sample_path("sf0.01")
    cutoff = history.TRAINING_CUTOFF
    runs_df = read_table(spark, sample_path, "run_results").filter(
        "status != 'pending' AND ended_at > started_at"
    )
    features_df = forecasts.build_table_features(
        *read_tables(spark, sample_path, "cat_tables", "cat_columns", "cat_partitions")
    )

    def override_holdout_columns(**overrides):
        is_holdout = F.col("started_at").cast("date") >= cutoff
        return runs_df.withColumns(
            {
                name: F.when(is_holdout, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )

    slower_df = override_holdout_columns(
        ended_at=F.expr("ended_at + INTERVAL 1 DAY"), source_rows=7, attempts=9
    )
    for backtest, altered_df in (
        (forecasts.backtest_durations, slower_df),
        (forecasts.backtest_risks, override_holdout_columns(status="failed")),
    ):
        before, after = (
            {
                row[:4]: row[-1]
                for row in backtest(df, features_df, cutoff).predictions.collect()
            }
            for df in (runs_df, altered_df)
        )
        assert after == pytest.approx(before, rel=1e-9)
