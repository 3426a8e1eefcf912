"""Change timestamps and deduplication of row versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns


@dataclass(frozen=True)
class ChangeTimeColumns:
    """The columns that record when a row last changed: ``updated``, or ``created`` if it was never updated."""

    created: str = "created_at"
    updated: str = "updated_at"

    def value(self) -> Column:
        """Return an expression for a row's change time."""
        return F.coalesce(column(self.updated), column(self.created))

    def since(self, watermark: Column) -> Column:
        """Match rows changed at or after ``watermark``, with a predicate that pushes down to Parquet and databases."""
        updated = column(self.updated)
        return (updated >= watermark) | (
            updated.isNull() & (column(self.created) >= watermark)
        )

    def newest(self, df: DataFrame) -> tuple[Column | None, int]:
        """Return the latest change time in ``df`` as a literal (None if there is none) and the row count."""
        stats = df.select(F.max(self.value()).alias("mark"), F.count("*").alias("rows"))
        # Collect the value as a string to avoid time zone conversion.
        watermark_str, row_count = stats.select(
            F.col("mark").cast("string"), "rows"
        ).first()
        return (
            None
            if watermark_str is None
            else F.lit(watermark_str).cast(stats.schema["mark"].dataType)
        ), row_count


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, breaking ties by all columns in order. Nulls sort lowest.

    The result depends only on values, never on row order. This uses an aggregate rather than a window, so each task
    reduces a key's rows to one before the shuffle.
    """
    ranked = F.struct(
        *(value.alias(f"rank_{i}") for i, value in enumerate(order_by)),
        F.struct(*columns(df.columns)).alias("row"),
    )
    return (
        df.groupBy(columns(keys))
        .agg(F.max(ranked).alias("_greatest"))
        .select("_greatest.row.*")
    )
