"""Lake partitioning rules: when to partition by day, which column to use, and how to read date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from tableferry.errors import RequestError
from tableferry.sources.tables import LakeTable, PartitionSpec

# A date column is preferred for partitioning if its lowercased name contains one of these keywords.
DAY_COLUMN_KEYWORDS = ("create", "date", "time")
# Tables with at most this many rows are too small to benefit from partitioning.
MAX_UNPARTITIONED_ROWS = 1000


def choose_day_column(columns: StructType) -> str | None:
    """Return the first date or timestamp column, preferring names in which a keyword appears; None if there is none."""
    date_cols = [
        field.name
        for field in columns
        if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
    ]
    return min(
        date_cols,
        key=lambda name: not any(
            keyword in name.lower() for keyword in DAY_COLUMN_KEYWORDS
        ),
        default=None,
    )


def write_lake_table(
    table: LakeTable, df: DataFrame, row_count: int | None = None
) -> str | None:
    """Create or overwrite a lake table and return the column used to partition it by day, if any.

    Pass ``row_count`` if it is known to avoid an extra scan.
    """
    if row_count is None:
        row_count = df.count()
    day_column = (
        choose_day_column(df.schema) if row_count > MAX_UNPARTITIONED_ROWS else None
    )
    table.replace(df, PartitionSpec(day_column) if day_column else None)
    return day_column


def scan_days(table: LakeTable, start_date: date, end_date: date) -> DataFrame:
    """Read a lake table from ``start_date`` to ``end_date`` inclusive, pruning all other day partitions."""
    day_column = choose_day_column(table.columns())
    if day_column is None:
        raise RequestError(f"{table} has no date or timestamp column")
    return table.read_days(day_column, start_date, end_date)
