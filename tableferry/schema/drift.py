"""Detect schema drift between source tables and their lake or warehouse copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import quote_identifier_col, lake_namespace_col
from tableferry.schema.audit import AUDIT_COLUMNS
from tableferry.schema.inventory import TABLE_ID, base_tables, collect_in_column_order
from tableferry.schema.types import lossless_type


def find_drift(columns: DataFrame, lake_tables: DataFrame) -> DataFrame:
    """Return one row per ADDED, DROPPED or MOVED column for tables whose lake columns are known.

    Positions are compared only among columns common to both sides, so adding or dropping a column does not mark
    others as MOVED.
    """
    source_df = (
        columns.groupBy(TABLE_ID)
        .agg(
            _clean_column_names(collect_in_column_order(F.lower("column_name"))).alias(
                "now"
            )
        )
        .withColumns(
            {
                "lake_schema": lake_namespace_col("table_schema"),
                "lake_table": F.lower("table_name"),
            }
        )
    )
    lake_df = lake_tables.filter(F.col("column_names").isNotNull()).select(
        "lake_schema",
        F.col("table_name").alias("lake_table"),
        _clean_column_names(F.col("column_names")).alias("then"),
    )

    # array_intersect preserves the order of its first argument.
    source_order = F.array_intersect("now", "then")
    lake_order = F.array_intersect("then", "now")
    moved_cols = F.array_compact(
        F.zip_with(
            source_order,
            lake_order,
            lambda current, previous: F.when(current != previous, current),
        )
    )
    drift_by_kind = {
        "ADDED": F.array_except("now", "then"),
        "DROPPED": F.array_except("then", "now"),
        "MOVED": moved_cols,
    }
    drift_structs = F.array(
        *(
            F.struct(F.lit(kind).alias("drift"), names.alias("names"))
            for kind, names in drift_by_kind.items()
        )
    )
    return (
        source_df.join(lake_df, ["lake_schema", "lake_table"])
        .filter(F.col("now") != F.col("then"))
        .select(*TABLE_ID, F.inline(drift_structs))
        .select(*TABLE_ID, F.explode("names").alias("column_name"), "drift")
    )


def build_alter_statements(
    tables: DataFrame, columns: DataFrame, warehouse_columns: DataFrame
) -> DataFrame:
    """Generate warehouse ALTER TABLE ``ddl`` for each column ADDED or DROPPED at the source.

    Loads reject rows whose columns differ from the table's, so review and run these statements before migrating again.
    Statements use the warehouse's table name casing. Added columns are nullable because existing rows have no value
    for them. A table's first column is its key and cannot be dropped, so it gets a null ``ddl``.

    Ambiguous cases are skipped: views, tables with no visible columns on either side, and tables or columns whose
    names collide when lowercased.
    """
    join_keys = {
        "schema_key": F.lower("table_schema"),
        "table_key": F.lower("table_name"),
    }
    lower_name = F.lower("column_name").alias("column_name")
    quoted_name = quote_identifier_col(F.col("column_name"))
    unique_tables_df = (
        base_tables(tables)
        .groupBy(*(expr.alias(key) for key, expr in join_keys.items()))
        .agg(
            F.count("*").alias("twins"),
            *(F.min(id_col).alias(id_col) for id_col in TABLE_ID),
        )
        .filter(F.col("twins") == 1)
    )
    add_clause = F.format_string("ADD COLUMN %s %s", quoted_name, lossless_type())
    drop_clause = F.when(
        F.col("ordinal_position") > 1, F.format_string("DROP COLUMN %s", quoted_name)
    )
    source_df, warehouse_df = (
        catalog_df.groupBy(TABLE_ID).agg(
            F.collect_list(F.struct(lower_name, clause.alias("change"))).alias(side)
        )
        for catalog_df, clause, side in (
            (columns, add_clause, "now"),
            (warehouse_columns, drop_clause, "then"),
        )
    )

    def diff_columns(side: str, other_side: str, drift_kind: str) -> Column:
        def has_drifted(entry: Column) -> Column:
            name = entry["column_name"]
            names = F.col(side)["column_name"]
            is_unique = F.size(F.array_remove(names, name)) == F.size(names) - 1
            return (
                is_unique
                & ~F.array_contains(F.col(other_side)["column_name"], name)
                & ~name.isin(*AUDIT_COLUMNS)
            )

        return F.transform(
            F.filter(side, has_drifted),
            lambda entry: entry.withField("drift", F.lit(drift_kind)),
        )

    alter_prefix = F.format_string(
        "ALTER TABLE %s.%s ",
        *(quote_identifier_col(F.col(id_col)) for id_col in TABLE_ID),
    )
    return (
        unique_tables_df.join(source_df, TABLE_ID)
        .drop(*TABLE_ID)
        .join(warehouse_df.withColumns(join_keys), list(join_keys))
        .select(
            *TABLE_ID,
            F.inline(
                F.concat(
                    diff_columns("now", "then", "ADDED"),
                    diff_columns("then", "now", "DROPPED"),
                )
            ),
        )
        .select(
            *TABLE_ID,
            "column_name",
            "drift",
            F.concat(alter_prefix, F.col("change"), F.lit(";")).alias("ddl"),
        )
    )


def _clean_column_names(names: Column) -> Column:
    """Remove nulls, audit columns and duplicates from an array of column names, keeping first occurrences."""
    return F.array_except(F.array_compact(names), F.lit(list(AUDIT_COLUMNS)))
