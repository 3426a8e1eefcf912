"""Generate warehouse CREATE TABLE statements from a column catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import quote_identifier, quote_identifier_col
from tableferry.schema.audit import AUDIT_COLUMNS
from tableferry.schema.inventory import TABLE_ID, base_tables, collect_in_column_order
from tableferry.schema.types import target_type

BUCKETS = 10

# Format arguments: schema name, table name, column definitions and first column name.
CREATE_TABLE_TEMPLATE = f"""CREATE TABLE IF NOT EXISTS %1$s.%2$s (
  %3$s
) ENGINE=OLAP
DUPLICATE KEY(%4$s)
DISTRIBUTED BY HASH(%4$s) BUCKETS {BUCKETS}
PROPERTIES (
  "replication_num" = "1",
  "compression" = "LZ4"
);"""


def build_create_statements(
    columns: DataFrame,
    *,
    column_type: Callable[[], Column] = target_type,
    audit_columns: Iterable[str] = tuple(AUDIT_COLUMNS),
    template: str = CREATE_TABLE_TEMPLATE,
) -> DataFrame:
    """Return ``column_count`` and ``ddl`` for each table in a column catalog. Audit columns are appended last."""
    null_constraint = F.when(F.col("is_nullable") == "YES", "").otherwise(" NOT NULL")
    definition = F.concat(
        quote_identifier_col(F.col("column_name")),
        F.lit(" "),
        column_type(),
        null_constraint,
    )
    audit_definitions = [
        F.lit(f"{quote_identifier(name)} {AUDIT_COLUMNS[name]}")
        for name in audit_columns
    ]
    return (
        columns.withColumn("definition", definition)
        .groupBy(TABLE_ID)
        .agg(
            collect_in_column_order(F.col("definition")).alias("definitions"),
            F.min_by("column_name", "ordinal_position").alias("first_column"),
        )
        .select(
            *TABLE_ID,
            F.size("definitions").cast("bigint").alias("column_count"),
            F.format_string(
                template,
                quote_identifier_col(F.col("table_schema")),
                quote_identifier_col(F.col("table_name")),
                F.concat_ws(",\n  ", "definitions", *audit_definitions),
                quote_identifier_col(F.col("first_column")),
            ).alias("ddl"),
        )
    )


def build_base_table_ddl(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Run :func:`build_create_statements` for every base table. Tables with no visible columns get a null ``ddl``."""
    statements_df = base_tables(tables).join(
        build_create_statements(columns), TABLE_ID, "left"
    )
    return statements_df.select(
        *TABLE_ID, F.zeroifnull("column_count").alias("column_count"), "ddl"
    )


def tables_without_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return base tables with no visible columns to generate DDL from, usually due to missing permissions."""
    return (
        base_tables(tables)
        .join(columns.select(TABLE_ID).distinct(), TABLE_ID, "left_anti")
        .select(TABLE_ID)
    )
