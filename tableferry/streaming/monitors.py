"""Streaming queries that maintain small tables for monitoring a migration.

Late or duplicate reports and rows can arrive at any time, so no watermark is set and the state holds one small entry
per result or key for the duration of the migration. Use the RocksDB state store, as :mod:`tableferry.session` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.frames import prepend_literal_columns
from tableferry.functions.names import column
from tableferry.functions.numbers import floor_div
from tableferry.functions.rows import first_matching_label
from tableferry.functions.times import truncate_to_hour
from tableferry.history.runs import deduplicate_results, total_rows_migrated, succeeded
from tableferry.schema.inventory import base_tables
from tableferry.sources.tables import ROWS_PER_RANGE, PartitionSpec, WritableTable
from tableferry.streaming.feeds import StreamConfig, upsert_aggregates


def monitor_job_progress(
    results_df: DataFrame,
    tables_df: DataFrame,
    target: WritableTable,
    run: StreamConfig,
) -> StreamingQuery:
    """Track success and failure counts, percent of catalogued tables done, and the latest result per job and schema."""
    keys = ["job_id", "source_schema"]
    agg_df = (
        deduplicate_results(results_df, "status")
        .groupBy(keys)
        .agg(
            F.count_if(succeeded()).alias("successful"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.max(F.struct("started_at", "table_name", "status")).alias("last"),
        )
    )
    table_counts_df = (
        base_tables(tables_df)
        .groupBy(F.col("table_schema").alias("source_schema"))
        .agg(F.count("*").alias("size"))
    )

    def build_progress_rows(batch_df: DataFrame) -> DataFrame:
        return batch_df.join(table_counts_df, "source_schema", "left").select(
            *keys,
            "successful",
            "failed",
            F.zeroifnull("size").alias("schema_tables"),
            floor_div(100 * F.col("successful"), F.col("size")).alias("pct_done"),
            F.col("last.table_name").alias("last_table"),
            F.col("last.status").alias("last_status"),
        )

    return upsert_aggregates(agg_df, target, keys, run, build_progress_rows)


def monitor_throughput(
    results_df: DataFrame, target: WritableTable, run: StreamConfig
) -> StreamingQuery:
    """Track tables finished and rows migrated per clock hour. A late result updates the hour in which it ended."""
    agg_df = (
        deduplicate_results(
            results_df.filter(F.col("ended_at").isNotNull()),
            "status",
            "source_rows",
            "ended_at",
        )
        .groupBy(truncate_to_hour(F.col("ended_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("finished"),
            F.count_if(succeeded()).alias("successful"),
            total_rows_migrated().alias("rows_moved"),
        )
    )

    def add_rows_per_minute(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("rows_per_minute", F.col("rows_moved") / 60)

    return upsert_aggregates(agg_df, target, ["hour_start"], run, add_rows_per_minute)


def watch_unpaired_keys(
    source: DataFrame,
    warehouse: DataFrame,
    key: str,
    unpaired: WritableTable,
    run: StreamConfig,
    keys_per_range: int = ROWS_PER_RANGE,
) -> StreamingQuery:
    """Reconcile integer keys between source and warehouse, listing mismatches as PENDING, REPEATED or UNEXPECTED.

    The streams are unioned and aggregated rather than joined, so state is two values per key regardless of duplicates.
    """
    source_keys = source.select(column(key))
    target_keys = warehouse.select(column(key))
    combined_df = prepend_literal_columns(source_keys, is_source=True).union(
        prepend_literal_columns(target_keys, is_source=False)
    )
    agg_df = combined_df.groupBy(column(key)).agg(
        F.bool_or("is_source").alias("in_source"),
        F.count_if(~F.col("is_source")).alias("arrivals"),
    )
    mismatch_type = first_matching_label(
        ("UNEXPECTED", ~F.col("in_source")),
        ("PENDING", F.col("arrivals") == 0),
        ("REPEATED", F.col("arrivals") > 1),
    )

    def select_mismatches(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("finding", mismatch_type).filter(
            F.col("finding").isNotNull()
        )

    return upsert_aggregates(
        agg_df,
        unpaired,
        [key],
        run,
        select_mismatches,
        PartitionSpec(key, keys_per_range),
    )
