"""Build plans for every table in a database estate at once, using only catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.rows import any_of
from tableferry.functions.sizing import (
    batch_count_col,
    load_profile_col,
    split_count_col,
    writer_count_col,
)
from tableferry.operators.joins import join_lookup
from tableferry.operators.ordering import with_row_number
from tableferry.schema.inventory import TABLE_ID, tables_with_row_counts
from tableferry.schema.types import DATE_TYPES, INTEGER_TYPES, has_type
from tableferry.scratch import stage_counted
from tableferry.sources.lake import DAY_COLUMN_KEYWORDS, MAX_UNPARTITIONED_ROWS

# Expected best-case and worst-case throughput of a full load, in rows per minute.
LOAD_RATES = (50_000, 30_000)
LANES = 4


def plan_extracts(
    tables: DataFrame, columns: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Choose each base table's split column (its first integer column), split count and writer count."""
    candidates = (
        columns.filter(has_type(*INTEGER_TYPES))
        .groupBy(TABLE_ID)
        .agg(
            F.count("*").alias("candidate_count"),
            F.min_by("column_name", "ordinal_position").alias("split_column"),
        )
    )
    num_splits = F.when(F.col("split_column").isNull(), 1).otherwise(
        split_count_col(F.col("row_count"))
    )
    return (
        tables_with_row_counts(tables, partitions)
        .join(candidates, TABLE_ID, "left")
        .select(
            *TABLE_ID,
            "row_count",
            F.zeroifnull("candidate_count").alias("candidate_count"),
            "split_column",
            num_splits.alias("num_splits"),
            writer_count_col(num_splits).alias("writers"),
        )
    )


def plan_lake_layouts(
    tables: DataFrame, columns: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Choose each base table's ``day_column`` by the lake's rules; flag those large enough to partition ``by_day``."""
    name = F.lower("column_name")
    priority = F.struct(
        ~any_of(name.contains(keyword) for keyword in DAY_COLUMN_KEYWORDS),
        "ordinal_position",
    )
    day_cols = (
        columns.filter(has_type(*DATE_TYPES))
        .groupBy(TABLE_ID)
        .agg(F.min_by(name, priority).alias("day_column"))
    )
    partition_by_day = F.col("day_column").isNotNull() & (
        F.col("row_count") > MAX_UNPARTITIONED_ROWS
    )
    return (
        tables_with_row_counts(tables, partitions)
        .join(day_cols, TABLE_ID, "left")
        .select(*TABLE_ID, "day_column", "row_count", partition_by_day.alias("by_day"))
    )


def plan_loads(lake_tables: DataFrame) -> DataFrame:
    """Return the batch size, writer count, and estimated batches and minutes for each non-empty lake table."""
    row_count = F.col("row_count")
    max_rate, min_rate = LOAD_RATES
    return (
        _non_empty_tables(lake_tables)
        .withColumns(
            {
                field: load_profile_col(row_count, field)
                for field in ("size_class", "batch_size", "writers")
            }
        )
        .withColumns(
            {
                "est_batches": batch_count_col(
                    row_count, F.col("batch_size"), F.col("writers")
                ),
                "min_minutes": row_count / max_rate,
                "max_minutes": row_count / min_rate,
            }
        )
    )


def assign_lanes(lake_tables: DataFrame, num_lanes: int = LANES) -> DataFrame:
    """Distribute each namespace's tables across parallel loaders, adding a 1-based ``lane_no`` and its ``lane_rows``.

    Tables are assigned largest first in snake order (1 2 3 4 4 3 2 1 ...), so no lane's row total exceeds another's
    by more than its own largest table. A table's lane depends only on its rank, so no sequential step is needed.
    """
    ranked = with_row_number(
        _non_empty_tables(lake_tables),
        ["lake_schema"],
        [F.desc("row_count"), "table_name"],
        "rank",
    )
    offset = (F.col("rank") - 1) % (2 * num_lanes)
    assigned, count = stage_counted(
        ranked.withColumn(
            "lane_no", F.least(offset + 1, 2 * num_lanes - offset).cast("int")
        )
    )
    lane_keys = ["lake_schema", "lane_no"]
    lane_totals = assigned.groupBy(lane_keys).agg(F.sum("row_count").alias("lane_rows"))
    return join_lookup(assigned.drop("rank"), lane_totals, lane_keys, row_count=count)


def _non_empty_tables(lake_tables: DataFrame) -> DataFrame:
    return lake_tables.filter(F.col("row_count") > 0).select(
        "lake_schema", "table_name", "row_count"
    )
