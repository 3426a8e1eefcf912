"""Schema queries over a snapshot folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.schema import (
    collisions,
    conform,
    ddl,
    drift,
    inventory,
    preflight,
    types,
)
from tableferry.sources.snapshot import (
    SOURCE_TYPES,
    TARGET_SCHEMA,
    read_table,
    read_tables,
)
from tableferry.sources.working_copy import WorkingCopy

log = logging.getLogger(__name__)


def stats_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source table's approximate row count from storage statistics."""
    return inventory.tables_with_stats(
        *read_tables(spark, folder, "cat_tables", "cat_partitions")
    )


def primary_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of each primary key with a standard name, in key order."""
    return inventory.primary_keys(
        read_table(spark, folder, "cat_keys"), inventory.has_standard_key_name
    )


def datetime_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the creation and update timestamp columns that could serve as incremental load watermarks."""
    return inventory.change_time_columns(read_table(spark, folder, "cat_columns"))


def split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the integer columns that could partition each table's extract, leading primary key column first."""
    return inventory.split_candidates(
        *read_tables(spark, folder, "cat_columns", "cat_keys")
    )


def map_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Map each source column to its warehouse type."""
    return types.map_types(read_table(spark, folder, "cat_columns"))


def lossy_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find source columns whose warehouse type mapping may lose data."""
    return types.find_lossy_columns(read_table(spark, folder, "cat_columns"))


def warehouse_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a warehouse CREATE TABLE statement per source table. Log an error if any have no visible columns."""
    tables, columns = read_tables(spark, folder, "cat_tables", "cat_columns")
    if missing_ddl_count := ddl.tables_without_columns(tables, columns).count():
        log.error(
            "%d tables have no visible columns; their ddl is null", missing_ddl_count
        )
    return ddl.build_base_table_ddl(tables, columns)


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables and columns that must be renamed to avoid name collisions in the lake."""
    return collisions.find_collisions(
        *read_tables(spark, folder, "cat_tables", "cat_columns")
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find source columns added, dropped or reordered since their table was copied to the lake."""
    return drift.find_drift(*read_tables(spark, folder, "cat_columns", "lake_tables"))


def schema_drift_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Generate warehouse ALTER TABLE statements for columns added or dropped at the source."""
    return drift.build_alter_statements(
        *read_tables(spark, folder, "cat_tables", "cat_columns", "wh_columns")
    )


def preflight_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source table's migration readiness, blockers and warnings."""
    catalogs = read_tables(
        spark, folder, "cat_tables", "cat_columns", "cat_keys", "cat_partitions"
    )
    return preflight.check_tables(*catalogs)


def text_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile text lengths in the papers table against the warehouse column limits."""
    paper_types = types.warehouse_types(spark, SOURCE_TYPES["src_papers"])
    return conform.profile_text_widths(
        read_table(spark, folder, "src_papers"), paper_types
    )


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write ledger rows that fit the warehouse types, quarantine the rest, then read back and union both tables."""
    store = WorkingCopy(spark)
    target = store.table(TARGET_SCHEMA, "ledger")
    quarantine = store.table(TARGET_SCHEMA, "ledger_quarantine")
    ledger_types = types.warehouse_types(spark, SOURCE_TYPES["src_ledger"])
    conform.conform(
        read_table(spark, folder, "src_ledger"), ledger_types, target, quarantine
    )

    valid_df = target.read().withColumns(
        {"accepted": F.lit(True), "bad_columns": F.lit("")}
    )
    invalid_df = quarantine.read().withColumns(
        {"accepted": F.lit(False), "bad_columns": F.array_join("bad_columns", ",")}
    )
    return valid_df.unionByName(invalid_df)
