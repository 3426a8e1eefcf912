"""Row numbers and running totals within groups of any size.

A plain window sorts each group in a single task, and one schema may hold a third of all tables. These operators
range-partition the rows by sort order instead, so a large group spans many tasks. Each range is summed independently
and then offset by the totals of the group's preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.names import columns
from tableferry.scratch import stage


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry of ``totals``: its cumulative sum within the group, including the current row.

    ``group_by`` may be empty, for totals over all rows. ``order_by`` must be unique within each group, and the values
    must not be null.
    """
    # Range boundaries come from a sample that differs between runs, so stage the result to keep them stable.
    partitioned = stage(
        df.repartitionByRange(*columns(group_by), *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(*columns(group_by)) if group_by else F.lit(0),
            }
        )
    )

    # This window processes only one row per range, regardless of group size.
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", "_group")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_range",
            "_group",
            F.struct(
                *(F.sum(name).over(preceding_ranges).alias(name) for name in totals)
            ).alias("_carried"),
        )
    )

    running_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, ["_range", "_group"]).select(
        *columns(df.columns),
        *(
            (
                F.sum(value).over(running_window)
                + F.coalesce(F.col("_carried")[name], F.lit(0))
            ).alias(name)
            for name, value in totals.items()
        ),
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a column ``name`` that numbers each group's rows from 1 in the given order."""
    return with_running_totals(df, group_by, order_by, {name: F.lit(1)})
