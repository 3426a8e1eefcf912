"""List tables, row counts and keys from the source catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.schema.types import COLUMN_ID, INTEGER_TYPES, has_type

TABLE_ID = ["table_schema", "table_name"]

# Index 0 is a heap and 1 a clustered index. Including higher index IDs would double-count rows.
DATA_INDEXES = (0, 1)

# LIKE pattern for primary key names generated by the source's own tools; the underscore matches any character.
STANDARD_KEY_PATTERN = "PK_%"
# Regex that also matches primary keys named manually or by other tools.
ANY_KEY_PATTERN = "(?i)^pk|_pk(ey)?$|^primary$"

# Names and types of columns that record when a row was created or updated.
CHANGE_COLUMN_NAMES = (
    "CreatedAt",
    "UpdatedAt",
    "created_at",
    "updated_at",
    "CreateDate",
    "ModifiedDate",
)
CHANGE_COLUMN_TYPES = ("datetime", "datetime2", "date")


def base_tables(tables: DataFrame) -> DataFrame:
    """Return ``object_id``, ``table_schema`` and ``table_name`` for base tables, excluding views."""
    return tables.filter(F.col("table_type") == "BASE TABLE").select(
        "object_id", *TABLE_ID
    )


def estimate_row_counts(partitions: DataFrame) -> DataFrame:
    """Return each object's approximate ``row_count`` and its ``partition_count`` from storage statistics."""
    return (
        partitions.filter(F.col("index_id").isin(*DATA_INDEXES))
        .groupBy("object_id")
        .agg(
            F.sum("row_count").alias("row_count"), F.count("*").alias("partition_count")
        )
    )


def tables_with_stats(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``partition_count`` for base tables that have statistics, without scanning them."""
    return (
        base_tables(tables)
        .join(estimate_row_counts(partitions), "object_id")
        .drop("object_id")
    )


def tables_with_row_counts(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return all base tables with their ``row_count``, defaulting to 0 when statistics are missing."""
    joined_df = base_tables(tables).join(
        estimate_row_counts(partitions), "object_id", "left"
    )
    return joined_df.select(
        "object_id", *TABLE_ID, F.zeroifnull("row_count").alias("row_count")
    )


def collect_in_column_order(value: Column) -> Column:
    """Aggregate values into an array ordered by ``ordinal_position``. The source's column limit bounds its size."""
    return F.sort_array(
        F.collect_list(F.struct("ordinal_position", value.alias("value")))
    )["value"]


def is_primary_key() -> Column:
    """Return whether a key column belongs to a primary key, by constraint type if known, else by constraint name."""
    inferred_from_name = F.col("ref_table").isNull() & F.col("constraint_name").rlike(
        ANY_KEY_PATTERN
    )
    return F.coalesce(F.col("constraint_type") == "PRIMARY KEY", inferred_from_name)


def has_standard_key_name() -> Column:
    """Return whether a key column's constraint follows the source's default primary key naming convention."""
    return F.col("constraint_name").like(STANDARD_KEY_PATTERN)


def primary_keys(
    keys: DataFrame, is_primary: Callable[[], Column] = is_primary_key
) -> DataFrame:
    """Return each primary key constraint with its comma-separated ``key_columns`` in key order, and their count."""
    return (
        keys.filter(is_primary())
        .groupBy(*TABLE_ID, "constraint_name")
        .agg(
            F.array_join(collect_in_column_order(F.col("column_name")), ",").alias(
                "key_columns"
            ),
            F.count("*").alias("key_width"),
        )
    )


def change_time_columns(columns: DataFrame) -> DataFrame:
    """Return the creation and update timestamp columns, ranked by ordinal position within each table."""
    candidates_df = columns.filter(
        has_type(*CHANGE_COLUMN_TYPES) & F.col("column_name").isin(*CHANGE_COLUMN_NAMES)
    )
    return candidates_df.select(
        *COLUMN_ID, _rank_in_table("ordinal_position").alias("candidate_rank")
    )


def split_candidates(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """Rank each table's integer columns as candidates for partitioning its extract.

    The leading primary key column (``leads_key``) ranks first, because the source can read each range with an index
    seek instead of a full table scan per split. Non-nullable columns rank next, and ordinal position breaks ties.
    """
    leading_keys_df = (
        keys.filter(is_primary_key() & (F.col("ordinal_position") == 1))
        .select(*TABLE_ID, "column_name", F.lit(True).alias("leads_key"))
        .distinct()
    )
    candidates_df = (
        columns.filter(has_type(*INTEGER_TYPES))
        .join(leading_keys_df, [*TABLE_ID, "column_name"], "left")
        .select(
            *COLUMN_ID,
            F.col("leads_key").isNotNull().alias("leads_key"),
            (F.col("is_nullable") == "YES").alias("is_nullable"),
        )
    )
    rank = _rank_in_table(F.desc("leads_key"), "is_nullable", "ordinal_position")
    return candidates_df.withColumn("candidate_rank", rank)


def _rank_in_table(*order_by: Column | str) -> Column:
    """Rank columns within each table. A plain window is safe because the column count bounds each partition's size."""
    return F.row_number().over(Window.partitionBy(*TABLE_ID).orderBy(*order_by))
