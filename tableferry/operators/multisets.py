"""Multiset operations for tables without a key, based on how often each row occurs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.functions.names import column, columns

# Copies of a row are generated in chunks of this size, so they can be spread across tasks.
COPIES_PER_CHUNK = 50_000


def count_occurrences(
    first: DataFrame, second: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Count each distinct combination of ``compare_cols`` in both inputs, as ``first_copies`` and ``second_copies``.

    Nulls compare equal. Other columns of ``first`` keep their maximum value. Counts are partially aggregated before
    the shuffle, so a heavily duplicated row costs no more than any other.
    """
    extra_cols = [name for name in first.columns if name not in compare_cols]
    combined = union_all(
        [
            first.withColumn("_in_first", F.lit(True)),
            second.select(*columns(compare_cols), F.lit(False).alias("_in_first")),
        ]
    )
    return combined.groupBy(columns(compare_cols)).agg(
        *(F.max(column(name)).alias(name) for name in extra_cols),
        F.count_if("_in_first").alias("first_copies"),
        F.count_if(~F.col("_in_first")).alias("second_copies"),
    )


def multiset_difference(
    rows: DataFrame, existing: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to append to ``existing`` so that each row occurs at least as often as in ``rows``."""
    missing_count = F.col("first_copies") - F.col("second_copies")
    chunks = (
        count_occurrences(rows, existing, compare_cols)
        .filter(missing_count > 0)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), missing_count - 1, F.lit(COPIES_PER_CHUNK))),
        )
        .withColumn(
            "_copies",
            F.least(missing_count - F.col("_done"), F.lit(COPIES_PER_CHUNK)).cast(
                "int"
            ),
        )
    )
    # Pin the partition count, or adaptive query execution would coalesce the chunks by their size before the explode.
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism,
        "_done",
        *columns(compare_cols),
    )
    return repartitioned.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), "_copies"))
    ).select(columns(rows.columns))
