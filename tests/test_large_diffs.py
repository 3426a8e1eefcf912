"""Tests that row-level diffs scale their task count with table size, regardless of the session's shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableferry.operators.joins import HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING, join_lookup

NUM_KEYS = 400_000


@pytest.fixture
def source(spark, as_if_large):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set(HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS)
    yield spark.range(NUM_KEYS).withColumn("value", F.col("id") % 10)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_heavily_duplicated_adjacent_keys_are_partitioned_evenly(spark, as_if_large):
    spark.conf.set(HOT_KEY_ROWS_SETTING, 100)
    duplicates_df = spark.range(800, numPartitions=8).select(
        (F.col("id") % 50).alias("id")
    )
    joined_df = join_lookup(
        duplicates_df, spark.range(50), ["id"], "inner", partitions=8
    )
    assert [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [100] * 8
