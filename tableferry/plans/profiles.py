"""Data profiling for choosing a table's split column, resume key and distribution key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns
from tableferry.functions.numbers import sum_or_zero
from tableferry.functions.rows import any_of
from tableferry.operators.sketches import group_for_partial_merge, count_rows_by_bucket
from tableferry.schema.ddl import BUCKETS

# Log2 of the HyperLogLog register count, giving a standard error of about 0.6 percent.
_REGISTER_BITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact ``total_rows`` and ``null_rows`` and a ``distinct_estimate`` for every column in one pass."""
    indexed_cols = list(enumerate(df.columns))

    def build_profile(i: int, name: str) -> Column:
        total_rows = sum_or_zero("rows")
        non_null_rows = sum_or_zero(f"filled_{i}")
        estimate = F.hll_sketch_estimate(
            F.hll_union_agg(f"sketch_{i}", allowDifferentLgConfigK=True)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            total_rows.alias("total_rows"),
            (total_rows - non_null_rows).alias("null_rows"),
            F.least(estimate, non_null_rows).alias("distinct_estimate"),
        )

    # Sketch aggregates are interpreted, so hash in a preceding projection that benefits from codegen.
    hashes = df.select(
        [
            F.when(column(name).isNotNull(), F.xxhash64(column(name))).alias(
                f"hash_{i}"
            )
            for i, name in indexed_cols
        ]
    )
    partial_aggs = group_for_partial_merge(hashes).agg(
        F.count("*").alias("rows"),
        *(F.count(f"hash_{i}").alias(f"filled_{i}") for i, _ in indexed_cols),
        *(
            F.hll_sketch_agg(f"hash_{i}", _REGISTER_BITS).alias(f"sketch_{i}")
            for i, _ in indexed_cols
        ),
    )
    return partial_aggs.select(
        F.inline(F.array(*(build_profile(i, name) for i, name in indexed_cols)))
    )


def find_frequent_values(
    df: DataFrame, column_name: str, min_fraction: float = 0.01
) -> DataFrame:
    """Return a column's non-null values found in at least ``min_fraction`` of all rows, with exact ``row_count``."""
    total_rows = df.count()
    counts = (
        df.filter(column(column_name).isNotNull())
        .groupBy(column(column_name).alias("key_value"))
        .count()
    )
    return counts.filter(
        F.try_divide("count", F.lit(total_rows)) >= min_fraction
    ).select(
        F.col("key_value").cast("string"),
        F.col("count").alias("row_count"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )


def check_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether a key ``is_safe`` for resuming a load, meaning non-null and unique."""
    occurrences = F.col("_copies")
    has_null = any_of(key_col.isNull() for key_col in columns(keys))
    return (
        df.groupBy(columns(keys))
        .agg(F.count("*").alias("_copies"))
        .select(
            sum_or_zero(occurrences).alias("total_rows"),
            sum_or_zero(F.when(has_null, occurrences)).alias("null_rows"),
            F.count_if(~has_null).alias("distinct_keys"),
            F.count_if(~has_null & (occurrences > 1)).alias("repeated_keys"),
            F.zeroifnull(F.max(F.when(~has_null, occurrences))).alias("max_copies"),
        )
        .withColumn(
            "is_safe", (F.col("null_rows") == 0) & (F.col("repeated_keys") == 0)
        )
    )


def measure_bucket_skew(
    df: DataFrame, column_name: str, num_buckets: int = BUCKETS
) -> DataFrame:
    """Count the rows each warehouse bucket would get if the table were distributed by a column's CRC-32.

    Nulls go to bucket 0. ``load_factor`` is 1 for a bucket of average size, and null for an empty table.
    """
    bucket = F.zeroifnull(
        F.crc32(column(column_name).cast("string").cast("binary")) % num_buckets
    )
    return count_rows_by_bucket(df, bucket, num_buckets).select(
        F.col("number").alias("bucket_no"),
        "row_count",
        F.try_divide(num_buckets * F.col("row_count"), "total_rows").alias(
            "load_factor"
        ),
    )
