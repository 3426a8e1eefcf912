"""Trial runs of lake writes and reads on a snapshot folder, each isolated in its own :class:`WorkingCopy`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.functions.names import lake_namespace
from tableferry.functions.numbers import control_total
from tableferry.schema.audit import MIGRATED_AT
from tableferry.scratch import stage
from tableferry.sources.lake import scan_days, write_lake_table
from tableferry.sources.snapshot import TARGET_SCHEMA, read_table
from tableferry.sources.tables import PartitionSpec
from tableferry.sources.working_copy import WorkingCopy

NAMESPACE = lake_namespace(TARGET_SCHEMA)


def lake_write_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger to the lake and return the row count, key range and total amount per day partition."""
    table = WorkingCopy(spark).table(NAMESPACE, "src_ledger")
    write_lake_table(table, read_table(spark, folder, "src_ledger"))
    grouped_by_day = table.read_with_day().groupBy("lake_day")
    return grouped_by_day.agg(
        F.count("*").alias("row_count"),
        F.min("entry_no").alias("first_key"),
        F.max("entry_no").alias("last_key"),
        control_total(F.col("amount")).alias("amount_total"),
    )


def lake_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger to the lake, overwrite it with different dates and columns, and return the result."""
    table = WorkingCopy(spark).table(NAMESPACE, "src_ledger")
    for version in ("src_ledger", "wh_ledger"):
        write_lake_table(table, read_table(spark, folder, version))
    return table.read()


def compact_lake_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact an incrementally loaded ledger in the lake and return totals and file counts per day."""
    ledger_df = read_table(spark, folder, "wh_ledger")
    table = WorkingCopy(spark).replay_loads(
        NAMESPACE, "ledger", ledger_df, PartitionSpec("posting_date")
    )
    files_before_df = stage(
        table.day_files().toDF("lake_day", "files_before", "bytes_before")
    )
    table.compact()

    totals_df = (
        table.read_with_day()
        .groupBy("lake_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(MIGRATED_AT)).alias("loads"),
            control_total(F.col("amount")).alias("amount_total"),
        )
    )
    metrics_df = union_all(
        [
            totals_df,
            files_before_df,
            table.day_files().select("lake_day", F.col("files").alias("files_after")),
        ]
    )
    return metrics_df.groupBy("lake_day").agg(
        *(F.max(name).alias(name) for name in metrics_df.columns[1:])
    )


def lake_scan_days(spark: SparkSession, folder: str) -> DataFrame:
    """Write the activity log to the lake and read back March 2025 using differently cased schema and table names."""
    lake = WorkingCopy(spark)
    write_lake_table(
        lake.table(NAMESPACE, "src_activity"), read_table(spark, folder, "src_activity")
    )
    return scan_days(
        lake.table("Finance_Glue", "SRC_Activity"), date(2025, 3, 1), date(2025, 3, 31)
    )
