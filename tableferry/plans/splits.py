"""Range splits for extracting a table with parallel readers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructType

from tableferry.errors import RequestError
from tableferry.functions.names import column
from tableferry.functions.sizing import MAX_SPLITS, split_count
from tableferry.operators.sketches import group_for_partial_merge, count_rows_by_bucket
from tableferry.sources.tables import Table

# Fallback bounds for a split column with no non-null values.
EMPTY_BOUNDS = (0, 1_000_000)

# This KLL sketch size keeps a boundary's rank error within about 0.05% of the row count.
_QUANTILE_SKETCH_SIZE = 8192

# Start-of-day literals by split column type. JDBC escape syntax keeps them portable across databases.
_DATE_LITERAL_TEMPLATES = {
    "date": "{{d '{}'}}",
    "timestamp": "{{ts '{} 00:00:00'}}",
    "timestamp_ntz": "{{ts '{} 00:00:00'}}",
}
_EPOCH_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class SplitPlan:
    """Range partitioning of a column: equal-width between the bounds, or at ``chosen_cuts`` if given.

    The bounds only determine the ranges; they never filter rows. The first range is unbounded below and includes
    nulls, and the last is unbounded above, so every row is read exactly once.
    """

    column: str
    lower_bound: int = 0
    upper_bound: int = 10_000_000
    num_splits: int = 20
    # The table's row count at planning time, if known.
    row_count: int | None = None
    chosen_cuts: Sequence[int] | None = None
    # The column type, if it is a date or timestamp. Bounds and split boundaries are then days since the Unix epoch.
    day_type: str | None = None

    def __post_init__(self) -> None:
        if self.lower_bound > self.upper_bound or self.num_splits < 1:
            raise RequestError(f"impossible split plan: {self}")

    def cuts(self) -> list[int]:
        """Return the lower boundary of every split but the first. The two outer splits share the stride remainder."""
        if self.chosen_cuts is not None:
            return sorted(set(self.chosen_cuts))
        span = self.upper_bound - self.lower_bound
        num_splits = min(self.num_splits, max(span, 1))
        stride, remainder = divmod(span, num_splits)
        start = self.lower_bound + (remainder + 1) // 2
        return [start + i * stride for i in range(1, num_splits)]

    def key(self) -> Column:
        """Return the split column in the same units as the bounds and split boundaries."""
        return (
            F.unix_date(column(self.column).cast("date"))
            if self.day_type
            else column(self.column)
        )

    def split_number(self) -> Column:
        """Return the zero-based split index of each row."""
        return _split_number(self.key(), self.cuts())

    def predicates(self, column_sql: str) -> list[str]:
        """Build one SQL predicate per split on ``column_sql``, the column's identifier in the database's dialect."""
        boundaries = [self._literal(boundary) for boundary in self.cuts()]
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = [
            f"{column_sql} >= {low} AND {column_sql} < {high}"
            for low, high in zip(boundaries, boundaries[1:])
        ]
        return [
            f"{column_sql} < {boundaries[0]} OR {column_sql} IS NULL",
            *inner_predicates,
            f"{column_sql} >= {boundaries[-1]}",
        ]

    def _literal(self, boundary: int) -> str:
        return (
            _DATE_LITERAL_TEMPLATES[self.day_type].format(
                _EPOCH_DATE + timedelta(days=boundary)
            )
            if self.day_type
            else str(boundary)
        )


def first_integer_column(schema: StructType) -> str | None:
    """Return the name of the first integer column, if any. This is the default split column."""
    return next(
        (field.name for field in schema if isinstance(field.dataType, IntegralType)),
        None,
    )


def plan_splits(
    table: Table,
    key: str | None = None,
    max_splits: int = MAX_SPLITS,
    balanced: bool = False,
) -> SplitPlan | None:
    """Plan a table's extract from its row count and the bounds of ``key``, by default its first integer column.

    Returns None for a table with no integer column, unless ``key`` names a decimal, date or timestamp column.
    ``balanced`` scans the column again to size ranges by row count instead of width. Date and timestamp splits are
    always balanced, because a single sentinel such as 1900-01-01 would send all real dates to one reader.
    """
    schema = table.columns()
    key = key or first_integer_column(schema)
    if key is None:
        return None
    date_type = _get_date_type(schema, key)
    row_count, min_value, max_value = table.extent(key)
    bounds = (
        EMPTY_BOUNDS
        if min_value is None
        else (_bound_to_int(min_value), _bound_to_int(max_value))
    )
    plan = SplitPlan(
        key, *bounds, split_count(row_count, max_splits), row_count, day_type=date_type
    )
    return (
        balance_splits(table.extract(plan), plan)
        if (balanced or date_type) and plan.cuts()
        else plan
    )


def balance_splits(df: DataFrame, plan: SplitPlan) -> SplitPlan:
    """Return a copy of the plan whose boundaries distribute ``df`` roughly evenly across the splits."""
    boundaries_df = compute_quantile_boundaries(
        df.select(plan.key().cast("bigint").alias("key")), "key", plan.num_splits
    )
    return replace(plan, chosen_cuts=[row.cut_value for row in boundaries_df.collect()])


def count_rows_per_split(df: DataFrame, plan: SplitPlan) -> DataFrame:
    """Return ``split_no``, ``range_from``, ``range_to`` and ``row_count`` for each split, including empty ones."""
    boundaries = plan.cuts()
    edges = F.array(*(F.lit(edge).cast("bigint") for edge in (None, *boundaries, None)))
    index = F.col("number")
    return count_rows_by_bucket(df, plan.split_number(), len(boundaries) + 1).select(
        index.alias("split_no"),
        edges[index].alias("range_from"),
        edges[index + 1].alias("range_to"),
        "row_count",
    )


def compute_quantile_boundaries(df: DataFrame, key: str, splits: int) -> DataFrame:
    """Return ``cut_no``, ``cut_value`` and ``key_rows`` for boundaries that give ranges with similar row counts.

    The sketch stores exact integers, so each boundary is an actual key, with no precision loss for large values.
    """
    sketches_df = group_for_partial_merge(df.filter(column(key).isNotNull())).agg(
        F.kll_sketch_agg_bigint(column(key), _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count("*").alias("key_rows"),
    )
    merged_df = sketches_df.select(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sum("key_rows").alias("key_rows"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([i / splits for i in range(1, splits)])
    )
    return (
        merged_df.filter(F.col("key_rows") > 0)
        .select(F.posexplode(quantiles).alias("place", "cut_value"), "key_rows")
        .select((F.col("place") + 1).alias("cut_no"), "cut_value", "key_rows")
    )


def _get_date_type(schema: StructType, key: str) -> str | None:
    """Return the type name of a date or timestamp split column, or None for an integer or decimal one."""
    data_type = next(
        (field.dataType for field in schema if field.name.lower() == key.lower()), None
    )
    if isinstance(data_type, (IntegralType, DecimalType)):
        return None
    if data_type is None or data_type.simpleString() not in _DATE_LITERAL_TEMPLATES:
        raise RequestError(
            f"cannot split by {key!r}: it is no integer, decimal, date or timestamp column"
        )
    return data_type.simpleString()


def _bound_to_int(bound: int | Decimal | date) -> int:
    return (
        bound.toordinal() - _EPOCH_DATE.toordinal()
        if isinstance(bound, date)
        else int(bound)
    )


def _split_number(key: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Find a key's split index by binary search. Nulls satisfy no comparison, so they fall in the first split."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    upper_split = _split_number(key, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(key >= boundaries[middle], upper_split).otherwise(
        _split_number(key, boundaries[:middle], offset)
    )
