"""Check each table's migration readiness from the source catalog before any data is moved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.rows import first_matching_label
from tableferry.functions.sizing import ROWS_PER_SPLIT
from tableferry.schema.audit import AUDIT_COLUMNS
from tableferry.schema.collisions import find_table_collisions
from tableferry.schema.inventory import TABLE_ID, primary_keys, tables_with_row_counts
from tableferry.schema.types import (
    BINARY_TYPES,
    INTEGER_TYPES,
    WAREHOUSE_TYPES,
    has_type,
    loss_risk,
)

# Source types whose warehouse type cannot be a sort or distribution key. A table's first column is used as both.
UNSUPPORTED_KEY_TYPES = ("float", "real", "json", "image", *BINARY_TYPES)


def check_tables(
    tables: DataFrame, columns: DataFrame, keys: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return each base table's ``readiness``: BLOCKED with ``blockers``, REVIEW with only ``warnings``, else READY.

    Blockers prevent a migration: NO_COLUMNS (no visible columns), TABLE_CLASH, COLUMN_CLASH and AUDIT_CLASH (name
    collisions in the lake), and UNKEYABLE (the first column cannot be used as the warehouse key).

    Warnings indicate risks: LONG_TEXT (values may exceed the length limit), PRECISION (the default type drops
    fractional seconds), UNKNOWN_TYPE (a column is loaded as plain text), NO_PRIMARY_KEY (resuming an interrupted load
    requires full-row comparison) and UNSPLIT (a large table cannot be read in parallel).
    """
    column_checks_df = columns.groupBy(TABLE_ID).agg(
        (F.count("*") > F.count_distinct(F.lower("column_name"))).alias("column_clash"),
        F.bool_or(F.lower("column_name").isin(*AUDIT_COLUMNS)).alias("audit_clash"),
        F.min_by(has_type(*UNSUPPORTED_KEY_TYPES), "ordinal_position").alias(
            "unkeyable"
        ),
        F.bool_or(loss_risk().isin("UNLIMITED", "WIDTH")).alias("long_text"),
        F.bool_or(loss_risk() == "PRECISION").alias("precision"),
        F.bool_or(~has_type(*WAREHOUSE_TYPES)).alias("unknown_type"),
        F.bool_or(has_type(*INTEGER_TYPES)).alias("splittable"),
    )
    table_collisions_df = find_table_collisions(tables).select(
        "table_schema", F.explode("names").alias("table_name"), "lower_name"
    )
    tables_with_pk_df = (
        primary_keys(keys).select(*TABLE_ID, F.lit(True).alias("keyed")).distinct()
    )

    blockers = _format_failed_checks(
        {
            "NO_COLUMNS": F.col("splittable").isNull(),
            "TABLE_CLASH": F.col("lower_name").isNotNull(),
            "COLUMN_CLASH": F.col("column_clash"),
            "AUDIT_CLASH": F.col("audit_clash"),
            "UNKEYABLE": F.col("unkeyable"),
        }
    )
    warnings = _format_failed_checks(
        {
            "LONG_TEXT": F.col("long_text"),
            "PRECISION": F.col("precision"),
            "UNKNOWN_TYPE": F.col("unknown_type"),
            "NO_PRIMARY_KEY": F.col("keyed").isNull(),
            "UNSPLIT": ~F.col("splittable") & (F.col("row_count") > ROWS_PER_SPLIT),
        }
    )
    readiness = first_matching_label(
        ("BLOCKED", blockers != ""), ("REVIEW", warnings != ""), otherwise="READY"
    )
    return (
        tables_with_row_counts(tables, partitions)
        .join(column_checks_df, TABLE_ID, "left")
        .join(table_collisions_df, TABLE_ID, "left")
        .join(tables_with_pk_df, TABLE_ID, "left")
        .select(
            *TABLE_ID,
            readiness.alias("readiness"),
            blockers.alias("blockers"),
            warnings.alias("warnings"),
        )
    )


def _format_failed_checks(checks: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
