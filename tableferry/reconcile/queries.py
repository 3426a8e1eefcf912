"""Reconciliation queries over a snapshot folder."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import (
    prepend_literal_columns,
    run_concurrently,
    records_to_df,
    union_all,
)
from tableferry.reconcile import counts, keys, loads, tables, totals
from tableferry.schema.inventory import base_tables, tables_with_stats
from tableferry.scratch import create_scratch_folder
from tableferry.sources.folder import FolderStore
from tableferry.sources.snapshot import (
    SOURCE_SCHEMA,
    TARGET_SCHEMA,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

ALL_TABLES_SCOPE = counts.Scope(show_matches=True)


def reconcile_source_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and lake row counts for each source table."""
    return _compare_source_lake(spark, folder).tables()


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the source-to-lake reconciliation by source schema."""
    return _compare_source_lake(spark, folder).summary("table_schema").drop("extra")


def reconcile_lake_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Compare lake and warehouse row counts for each warehouse table."""
    return _compare_lake_warehouse(spark, folder, with_unloaded=False).tables()


def reconcile_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lake-to-warehouse reconciliation by lowercase schema. Absent or empty loads count as missing."""
    return (
        _compare_lake_warehouse(spark, folder)
        .summary(F.lower("table_schema").alias("table_schema"))
        .drop("extra")
    )


def reconcile_source_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse row counts for each table, including warehouse-only tables."""
    return _compare_source_warehouse(spark, folder).tables()


def reconcile_warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the source-to-warehouse reconciliation by lowercase schema for migration sign-off."""
    return _compare_source_warehouse(spark, folder).summary(
        F.lower("table_schema").alias("table_schema")
    )


def rank_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each schema's missing and mismatched warehouse tables by descending row count difference."""
    return tables.rank_issues(_compare_source_warehouse(spark, folder))


def reconcile_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each source table across the source, lake and warehouse."""
    return counts.trace_tables(
        _read_source_counts(spark, folder),
        *read_tables(spark, folder, "lake_tables", "wh_tables"),
    )


def failed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables whose warehouse load produced no rows, routed by size."""
    return counts.find_empty_loads(
        *read_tables(spark, folder, "lake_tables", "wh_tables")
    )


def load_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse load progress of each lake table."""
    return counts.compute_load_progress(
        *read_tables(spark, folder, "lake_tables", "wh_tables")
    )


def find_missing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return source-only and lake-only tables, and save those missing from the lake as a text list."""
    catalog_df, lake_df = read_tables(spark, folder, "cat_tables", "lake_tables")
    coverage = tables.LakeCoverage(base_tables(catalog_df), lake_df)
    output_path = f"{create_scratch_folder(spark, 'lists')}/missing_tables"
    coverage.save_missing(output_path)
    log.info(
        "tables: %s; the missing ones are listed in %s", coverage.totals(), output_path
    )
    return coverage.findings()


def validate_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare exact source and warehouse row counts for the ledger and the activity log."""
    store = FolderStore(spark, folder)

    def check_table_counts(name: str) -> tables.CountCheck:
        source = store.table(SOURCE_SCHEMA, f"src_{name}")
        warehouse = store.table(TARGET_SCHEMA, f"wh_{name}")
        return replace(tables.check_counts(source, warehouse), table_name=name)

    return records_to_df(
        spark,
        run_concurrently(spark, check_table_counts, ["ledger", "activity"]),
        "table_name string, source_rows bigint, warehouse_rows bigint, is_valid boolean, difference bigint",
    )


def reconcile_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse ledger row counts and amounts by posting date."""
    return totals.compare_totals(
        *_read_ledgers(spark, folder), group="posting_date", amount="amount"
    )


def reconcile_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse balances by account, including the difference due to unloaded rows."""
    return totals.compare_balances(
        *_read_ledgers(spark, folder),
        group="account_code",
        amount="amount",
        key="entry_no",
    )


def block_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse ledger checksums per block of 256 entry numbers."""
    return totals.compare_block_checksums(*_read_ledgers(spark, folder), "entry_no")


def missing_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of ledger entry numbers to re-extract."""
    return keys.find_missing_ranges(*_read_ledgers(spark, folder), "entry_no")


def missing_keys_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of keys left to load for the ledger and for the activity log."""

    def estimate_for_table(name: str, key: str) -> DataFrame:
        sketches = (
            keys.build_key_sketch(df, key)
            for df in read_tables(spark, folder, f"src_{name}", f"wh_{name}")
        )
        return prepend_literal_columns(
            keys.estimate_missing(*sketches), table_name=name
        )

    return union_all(
        [
            estimate_for_table("ledger", "entry_no"),
            estimate_for_table("activity", "log_id"),
        ]
    )


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledger keys referenced by the warehouse activity log but missing from the warehouse ledger."""
    return keys.find_orphaned_keys(
        *read_tables(spark, folder, "wh_activity", "wh_ledger", "src_ledger"),
        "entry_no",
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the warehouse ledger and classify them by cause."""
    return loads.classify_duplicates(
        read_table(spark, folder, "wh_ledger"), ["entry_no"]
    )


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the new and duplicate records that each load wrote to the warehouse ledger."""
    return loads.trace_loads(read_table(spark, folder, "wh_ledger"), ["entry_no"])


def _read_ledgers(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "src_ledger", "wh_ledger")


def _read_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tables_with_stats(
        *read_tables(spark, folder, "cat_tables", "cat_partitions")
    )


def _compare_source_lake(spark: SparkSession, folder: str) -> counts.Reconciliation:
    lake_df = read_table(spark, folder, "lake_tables")
    return counts.compare_source_lake(
        _read_source_counts(spark, folder), lake_df, ALL_TABLES_SCOPE
    )


def _compare_lake_warehouse(
    spark: SparkSession, folder: str, with_unloaded: bool = True
) -> counts.Reconciliation:
    lake_df, warehouse_df = read_tables(spark, folder, "lake_tables", "wh_tables")
    return counts.compare_lake_warehouse(
        lake_df, warehouse_df, ALL_TABLES_SCOPE, with_unloaded
    )


def _compare_source_warehouse(
    spark: SparkSession, folder: str
) -> counts.Reconciliation:
    warehouse_df = read_table(spark, folder, "wh_tables")
    return counts.compare_source_warehouse(
        _read_source_counts(spark, folder), warehouse_df, ALL_TABLES_SCOPE
    )
