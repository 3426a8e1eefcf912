"""Detect table and column names that are distinct at the source but would collide in the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.schema.audit import AUDIT_COLUMNS
from tableferry.schema.inventory import TABLE_ID, base_tables


def find_collisions(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per name collision among base tables and their columns, with the original names in ``spellings``.

    ``kind`` is TABLE or COLUMN for names that match when lowercased, and AUDIT for a column that collides with an
    audit column. A TABLE collision is reported under the first of its table names in sort order.
    """
    table_collisions_df = find_table_collisions(tables).withColumns(
        {"kind": F.lit("TABLE"), "table_name": F.col("names")[0]}
    )
    column_collisions_df = find_column_collisions(columns).join(
        base_tables(tables), TABLE_ID, "left_semi"
    )
    return table_collisions_df.unionByName(column_collisions_df).select(
        "kind",
        *TABLE_ID,
        "lower_name",
        F.size("names").cast("bigint").alias("occurrences"),
        F.array_join("names", ",").alias("spellings"),
    )


def find_table_collisions(tables: DataFrame) -> DataFrame:
    """Return each ``lower_name`` shared by multiple base tables in a schema, with their original ``names``."""
    return _find_colliding_names(base_tables(tables), ["table_schema"], "table_name")


def find_column_collisions(columns: DataFrame) -> DataFrame:
    """Return each colliding ``lower_name`` per table, with the collision ``kind`` and original column ``names``."""
    kinds = F.array(
        F.when(F.size("names") > 1, "COLUMN"),
        F.when(F.col("lower_name").isin(*AUDIT_COLUMNS), "AUDIT"),
    )
    collisions_df = _find_colliding_names(
        columns, TABLE_ID, "column_name", reserved=list(AUDIT_COLUMNS)
    )
    return collisions_df.withColumn("kind", F.explode(F.array_compact(kinds)))


def _find_colliding_names(
    df: DataFrame,
    scope_cols: Sequence[str],
    name_col: str,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Find duplicate or reserved lowercase names within each scope, with the sorted original names in ``names``.

    Collisions are rare, so filter on a window count before ``collect_list``, which is far more expensive per group.
    """
    group_cols = ["lower_name", *scope_cols]
    return (
        df.withColumn("lower_name", F.lower(name_col))
        .withColumn("uses", F.count("*").over(Window.partitionBy(group_cols)))
        .filter((F.col("uses") > 1) | F.col("lower_name").isin(list(reserved)))
        .groupBy(group_cols)
        .agg(F.sort_array(F.collect_list(name_col)).alias("names"))
    )
