"""Compare a table's totals and checksums by group to locate mismatches without a row-level join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns
from tableferry.functions.numbers import control_total, floor_div
from tableferry.functions.rows import checksum, first_matching_label

BLOCK_WIDTH = 256


def compare_checksums(
    source_df: DataFrame, warehouse_df: DataFrame, group: Column, group_alias: str
) -> DataFrame:
    """Return source and warehouse row counts and checksums per group, with an ``is_equal`` flag.

    The group column is named ``group_alias``. Checksums cover the source columns and are computed independently
    for each side.
    """
    # Checksums are type-sensitive, so cast each column to the wider of its two types using union type coercion.
    common_schema = source_df.union(
        warehouse_df.select(columns(source_df.columns))
    ).schema
    cast_columns = [
        column(field.name).try_cast(field.dataType).alias(field.name)
        for field in common_schema
    ]
    source_df = source_df.select(cast_columns)
    warehouse_df = warehouse_df.select(cast_columns)
    measures = {"rows": F.count("*"), "checksum": checksum(source_df.columns)}
    return _join_aggregates(
        source_df, measures, warehouse_df, measures, group, group_alias
    ).select(
        column(group_alias),
        *_nulls_to_zero("source_rows", "warehouse_rows"),
        "source_checksum",
        "warehouse_checksum",
        F.col("source_checksum")
        .eqNullSafe(F.col("warehouse_checksum"))
        .alias("is_equal"),
    )


def compare_block_checksums(
    source_df: DataFrame, warehouse_df: DataFrame, key: str, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Run :func:`compare_checksums` on blocks of ``width`` consecutive values of an integer key."""
    return compare_checksums(
        source_df, warehouse_df, floor_div(column(key), width), "block_no"
    )


def compare_totals(
    source_df: DataFrame, warehouse_df: DataFrame, group: str, amount: str
) -> DataFrame:
    """Return source and warehouse row counts and exact ``amount`` totals by ``group``, with a ``status``."""
    measures = {"rows": F.count("*"), "amount": control_total(column(amount))}
    status = first_matching_label(
        ("EXTRA", F.col("source_rows") == 0),
        ("MISSING_DATA", F.col("warehouse_rows") == 0),
        ("COUNT_DIFFERS", F.col("source_rows") != F.col("warehouse_rows")),
        ("AMOUNT_DIFFERS", F.col("source_amount") != F.col("warehouse_amount")),
        otherwise="MATCH",
    )
    return (
        _join_aggregates(
            source_df, measures, warehouse_df, measures, column(group), group
        )
        .select(
            column(group),
            *_nulls_to_zero(
                "source_rows", "warehouse_rows", "source_amount", "warehouse_amount"
            ),
        )
        .withColumn("status", status)
    )


def compare_balances(
    source_df: DataFrame, warehouse_df: DataFrame, group: str, amount: str, key: str
) -> DataFrame:
    """Compare source and warehouse balances by ``group``, including the difference due to unloaded rows.

    ``residual`` is the difference that would remain after resuming the load, caused by duplicates, stale values and
    rows deleted at the source. ``key`` must be unique at the source.
    """
    loaded_keys_df = warehouse_df.select(
        column(key), F.lit(True).alias("_loaded")
    ).distinct()
    is_unloaded = F.col("_loaded").isNull()
    balance_measures = {"balance": control_total(column(amount))}
    unloaded_measures = {
        "rows": F.count_if(is_unloaded),
        "gap": control_total(F.when(is_unloaded, column(amount))),
    }
    return (
        _join_aggregates(
            source_df.join(loaded_keys_df, key, "left"),
            balance_measures | unloaded_measures,
            warehouse_df,
            balance_measures,
            column(group),
            group,
        )
        .withColumnsRenamed(
            {"source_rows": "unloaded_rows", "source_gap": "unloaded_amount"}
        )
        .select(
            column(group),
            *_nulls_to_zero(
                "source_balance",
                "warehouse_balance",
                "unloaded_rows",
                "unloaded_amount",
            ),
        )
        .withColumn(
            "residual",
            F.col("source_balance")
            - F.col("warehouse_balance")
            - F.col("unloaded_amount"),
        )
    )


def _join_aggregates(
    source_df: DataFrame,
    source_measures: Mapping[str, Column],
    warehouse_df: DataFrame,
    warehouse_measures: Mapping[str, Column],
    group: Column,
    group_alias: str,
) -> DataFrame:
    """Aggregate each side into ``<side>_<measure>`` columns, then do a null-safe full outer join on ``group``."""

    def aggregate_side(
        side: str, df: DataFrame, measures: Mapping[str, Column]
    ) -> DataFrame:
        agg_exprs = (
            expr.alias(f"{side}_{measure}") for measure, expr in measures.items()
        )
        # Wrapping the key in a struct makes a plain equi-join null-safe, so it can reuse the groupBy shuffle.
        return df.groupBy(F.struct(group.alias("value")).alias("_group")).agg(
            *agg_exprs
        )

    joined_df = aggregate_side("source", source_df, source_measures).join(
        aggregate_side("warehouse", warehouse_df, warehouse_measures), "_group", "full"
    )
    return joined_df.withColumn(group_alias, F.col("_group.value"))


def _nulls_to_zero(*names: str) -> list[Column]:
    return [F.zeroifnull(name).alias(name) for name in names]
