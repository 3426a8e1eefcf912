"""Fixed-size table summaries: sketches and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Maximum number of partial sketches merged into the final one.
MERGE_FAN_IN = 512


def group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows for the first stage of a two-stage sketch aggregation.

    A global aggregate sends one sketch per input task to a single task, which does not scale to a table with a
    million files. Aggregating by these groups first distributes that work and bounds the number of sketches.
    """
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_FAN_IN).groupBy(
        "_merge_group"
    )


def count_rows_by_bucket(df: DataFrame, bucket: Column, num_buckets: int) -> DataFrame:
    """Return ``number``, ``row_count`` and ``total_rows`` for buckets 0 to ``num_buckets`` - 1, even empty ones."""
    counts = df.groupBy(bucket.cast("int").alias("number")).count()
    histogram = counts.select(
        F.map_from_entries(F.collect_list(F.struct("number", "count"))).alias("counts"),
        F.zeroifnull(F.sum("count")).alias("total_rows"),
    )
    return histogram.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    ).select(
        "number",
        F.zeroifnull(F.try_element_at("counts", "number")).alias("row_count"),
        "total_rows",
    )
