"""Detect keys missing from the warehouse: exact ranges, approximate counts and orphaned foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import prepend_literal_columns, union_all
from tableferry.functions.names import column
from tableferry.operators.ordering import with_running_totals
from tableferry.operators.sketches import group_for_partial_merge

# Log2 of the number of hashes a Theta sketch retains, giving a standard error of about 0.55%.
_SKETCH_BITS = 15
# Keys per bitmap word.
_WORD_BITS = 64


def find_missing_ranges(
    source_df: DataFrame, warehouse_df: DataFrame, key: str
) -> DataFrame:
    """Return ``first_key``, ``last_key`` and ``missing_rows`` for each range of source keys not in the warehouse.

    ``key`` must be an integer column that is unique in the source. Only a loaded source row ends a range; gaps in the
    source keys do not. Missing keys are grouped by a running count of loaded ranges (gaps and islands).
    """
    is_loaded = F.col("missing_rows") == 0
    ranges_df = _compute_key_ranges(source_df, warehouse_df, key)
    numbered_df = with_running_totals(
        ranges_df, [], ["first_key"], {"run": is_loaded.cast("int")}
    )
    missing_groups = numbered_df.filter(~is_loaded).groupBy("run")
    return missing_groups.agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.sum("missing_rows").alias("missing_rows"),
    ).drop("run")


def build_key_sketch(df: DataFrame, key: str) -> DataFrame:
    """Return one row with a Theta ``sketch`` of the distinct keys. Its bounded size makes it cheap to store or send."""
    grouped = group_for_partial_merge(df.filter(column(key).isNotNull()))
    partial_sketches_df = grouped.agg(
        F.theta_sketch_agg(column(key), _SKETCH_BITS).alias("sketch")
    )
    return partial_sketches_df.select(
        F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch")
    )


def estimate_missing(
    source_sketch_df: DataFrame, warehouse_sketch_df: DataFrame
) -> DataFrame:
    """Estimate ``source_keys``, ``warehouse_keys`` and ``missing_keys`` from two :func:`build_key_sketch` results."""
    sketches_df = union_all(
        [source_sketch_df.toDF("source"), warehouse_sketch_df.toDF("warehouse")]
    )
    source, warehouse = (
        F.first(side, ignorenulls=True) for side in sketches_df.columns
    )
    return sketches_df.select(
        F.theta_sketch_estimate(source).alias("source_keys"),
        F.theta_sketch_estimate(warehouse).alias("warehouse_keys"),
        F.theta_sketch_estimate(F.theta_difference(source, warehouse)).alias(
            "missing_keys"
        ),
    )


def find_orphaned_keys(
    child_df: DataFrame, parent_df: DataFrame, source_parent_df: DataFrame, key: str
) -> DataFrame:
    """Find ``key`` values in a warehouse child table that have no parent row, and count their ``referring_rows``.

    ``cause`` is NOT_LOADED if the parent exists in the source, and NOT_IN_SOURCE if the orphan predates the migration.
    The three tables are unioned and aggregated rather than joined, so duplicate keys are combined before the shuffle.
    """
    dfs_by_side = {"child": child_df, "parent": parent_df, "source": source_parent_df}
    tagged_keys_df = union_all(
        prepend_literal_columns(df.select(column(key)), _side=side)
        for side, df in dfs_by_side.items()
    )
    counts_df = tagged_keys_df.groupBy(column(key)).agg(
        *(
            F.count_if(F.col("_side") == side).alias(f"_{side}_rows")
            for side in dfs_by_side
        )
    )
    return counts_df.filter(
        column(key).isNotNull()
        & (F.col("_child_rows") > 0)
        & (F.col("_parent_rows") == 0)
    ).select(
        column(key),
        F.col("_child_rows").alias("referring_rows"),
        F.when(F.col("_source_rows") > 0, "NOT_LOADED")
        .otherwise("NOT_IN_SOURCE")
        .alias("cause"),
    )


def _compute_key_ranges(
    source_df: DataFrame, warehouse_df: DataFrame, key: str
) -> DataFrame:
    """Group source keys into ranges that are either fully missing or fully loaded (``missing_rows`` is 0).

    Keys from both sides are aggregated into bitmaps before the shuffle, which deduplicates them and avoids a join.
    A bitmap word whose keys are all loaded or all missing yields one range; only mixed words are expanded per key.
    """
    key_value = column(key).cast("bigint")
    offset = F.pmod(key_value, F.lit(_WORD_BITS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
    word_start = (key_value - offset).alias("start")
    bitmaps_df = (
        union_all(
            [
                source_df.select(word_start, bit_mask.alias("wanted")),
                warehouse_df.select(word_start, bit_mask.alias("held")),
            ]
        )
        .groupBy("start")
        .agg(
            F.bit_or("wanted").alias("wanted"),
            F.zeroifnull(F.bit_or("held")).alias("held"),
        )
        .filter(F.col("wanted").isNotNull())
    )

    def build_range(
        first_offset: Column, last_offset: Column, missing_rows: Column
    ) -> Column:
        first_key = F.col("start") + first_offset
        last_key = F.col("start") + last_offset
        return F.struct(
            first_key.alias("first_key"),
            last_key.alias("last_key"),
            missing_rows.alias("missing_rows"),
        )

    missing_bits = F.col("wanted").bitwiseAND(F.bitwise_not("held"))
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
        lambda pos: F.getbit("wanted", pos) == 1,
    )
    ranges = (
        F.when(missing_bits == 0, F.array(build_range(F.lit(0), F.lit(0), F.lit(0))))
        .when(
            missing_bits == F.col("wanted"),
            F.array(
                build_range(F.array_min(offsets), F.array_max(offsets), F.size(offsets))
            ),
        )
        .otherwise(
            F.transform(
                offsets,
                lambda pos: build_range(
                    pos, pos, F.getbit(missing_bits, pos).cast("int")
                ),
            )
        )
    )
    return bitmaps_df.select(F.inline(ranges))
