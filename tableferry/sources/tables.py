"""Storage-independent table interfaces used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from typing import TYPE_CHECKING, Any, Generic, NamedTuple, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from tableferry.errors import RequestError, UnknownTableError
from tableferry.functions.names import column
from tableferry.functions.numbers import floor_div
from tableferry.functions.rows import all_of
from tableferry.operators.slices import iter_staged_slices
from tableferry.schema.audit import AUDIT_COLUMNS
from tableferry.scratch import CountedRows

if TYPE_CHECKING:
    from tableferry.plans.splits import SplitPlan

# Target rows per range partition. Tables with an integer key are partitioned so a repair rewrites only affected ranges.
ROWS_PER_RANGE = 1_000_000


class TableStats(NamedTuple):
    """A table's row count and the minimum and maximum of one column (None if it has no non-null values)."""

    row_count: int
    least: Any
    greatest: Any


@dataclass(frozen=True)
class WriteSettings:
    """Rows per database batch and maximum number of concurrent writers. None uses the store's default."""

    batch_size: int | None = None
    writers: int | None = None

    def __post_init__(self) -> None:
        if any(
            value is not None and value < 1 for value in (self.batch_size, self.writers)
        ):
            raise RequestError(f"batch size and writers must be positive: {self}")


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning of a table on ``column``: by value range if ``key_width`` is set, otherwise by day."""

    column: str
    key_width: int | None = None

    @classmethod
    def for_keys(cls, key: str, stats: TableStats) -> PartitionSpec:
        """Size an integer key's range partitions to average ``ROWS_PER_RANGE`` rows, even for sparse keys."""
        span = 0 if stats.least is None else stats.greatest - stats.least + 1
        width = max(ROWS_PER_RANGE, span * ROWS_PER_RANGE // max(stats.row_count, 1))
        return cls(key, min(width, 2**62))

    @property
    def by_day(self) -> bool:
        return self.key_width is None

    def part(self) -> Column:
        """Return an expression for a row's partition value: its date or range index."""
        value = column(self.column)
        return value.cast("date") if self.by_day else floor_div(value, self.key_width)


class Table(ABC):
    """A reference to a named table, which may not exist yet."""

    def __init__(self, spark: SparkSession, schema: str, name: str) -> None:
        self.spark = spark
        self.schema = schema
        self.name = name

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists in the store."""

    def existing(self) -> Self:
        """Return this table, or raise :class:`UnknownTableError` if it does not exist."""
        if not self.exists():
            raise UnknownTableError(f"no table {self}")
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows, in parallel where the store supports it."""

    def read_by(self, keys: Sequence[str]) -> DataFrame:
        """Read all rows for a job keyed on ``keys``. Stores that must split their reads use one of these columns."""
        return self.read()

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching the single-column ``keys``, pruning other rows where that is cheap."""
        key_col = column(keys.columns[0])
        min_key, max_key = keys.select(F.min(key_col), F.max(key_col)).first()
        return self.read_by(keys.columns).filter(
            key_col.between(min_key, max_key) | key_col.isNull()
        )

    def slices(self, max_rows: int) -> Iterator[CountedRows]:
        """Iterate over the table in slices of at most ``max_rows`` rows. Parquet tables need no staging copy."""
        return iter_staged_slices(self.read(), max_rows)

    def extract(self, plan: SplitPlan | None) -> DataFrame:
        """Read all rows using the plan's splits, or in a single request without one. File tables need no plan."""
        return self.read()

    def columns(self) -> StructType:
        """Return the table's Spark schema."""
        return self.read().schema

    def declared_columns(self) -> DataFrame | None:
        """Return the table's column metadata from the catalogue, or None if the store has no native types."""
        return None

    def count(self, **filters: str) -> int:
        """Return the exact row count, applying any ``column=value`` equality filters."""
        return (
            self.read()
            .filter(all_of(column(name) == value for name, value in filters.items()))
            .count()
        )

    def count_by(self, name: str) -> dict[str | None, int]:
        """Return the row count per value of a low-cardinality string column, such as an audit column."""
        return dict(self.read().groupBy(column(name)).count().collect())

    def key_layout(self, keys: Sequence[str] = ()) -> PartitionSpec | None:
        """Choose range partitioning for a copy, using the first integer column in ``keys``, or else in the table."""
        integer_cols = [
            field.name.lower()
            for field in self.columns()
            if isinstance(field.dataType, IntegralType)
        ]
        key = next(
            (
                name
                for name in (*map(str.lower, keys), *integer_cols)
                if name in integer_cols
            ),
            None,
        )
        return None if key is None else PartitionSpec.for_keys(key, self.extent(key))

    def extent(self, key: str) -> TableStats:
        """Compute the row count and a column's minimum and maximum in one pass."""
        return TableStats(
            *self.read()
            .select(F.count("*"), F.min(column(key)), F.max(column(key)))
            .first()
        )


class WritableTable(Table):
    """A table that supports loads and repairs, such as a warehouse table."""

    # Number of writers when a load does not specify one; None means one per Spark task.
    default_writers: int | None = None

    @abstractmethod
    def create(
        self,
        columns: StructType,
        *,
        layout: PartitionSpec | None = None,
        origin: Table | None = None,
    ) -> None:
        """Create the table and its schema if they do not exist.

        ``layout`` is a hint for stores that partition tables. ``origin`` is the source table, for stores that size
        their columns from its declared types.
        """

    def check_fit(self, df: DataFrame) -> None:
        """Raise :class:`RequestError` unless ``df`` can be stored losslessly. Only at-risk columns are scanned."""
        schema = self.columns()
        source_fields = {field.name.lower(): field for field in df.schema}
        align_to_schema(df, schema)
        field_pairs = (
            (source_fields[dst.name.lower()], dst)
            for dst in schema
            if dst.name.lower() in source_fields
        )
        checks = [
            (src.name, condition)
            for src, dst in field_pairs
            for condition in self._misfits(src, dst)
        ]
        counts = (
            df.select([F.count_if(condition) for _, condition in checks]).first()
            if checks
            else ()
        )
        if violations := {
            name: count
            for (name, _), count in zip(checks, counts, strict=True)
            if count
        }:
            raise RequestError(
                f"{self} would refuse or change this many values: {violations}"
            )

    def loading(self) -> AbstractContextManager:
        """Return a context manager in which the store may reuse resources across appends."""
        return nullcontext()

    @abstractmethod
    def append(
        self,
        df: DataFrame,
        settings: WriteSettings = WriteSettings(),
        row_count: int | None = None,
    ) -> None:
        """Append rows, matching columns with :func:`align_to_schema`. Pass ``row_count`` if it is known."""

    @abstractmethod
    def truncate(self) -> None:
        """Remove all rows and keep the table definition."""

    @abstractmethod
    def replace_matching(
        self,
        keys: DataFrame,
        df: DataFrame | None = None,
        settings: WriteSettings = WriteSettings(),
    ) -> None:
        """Atomically delete the rows that match ``keys`` on all of its columns and insert ``df``.

        Matching is null-safe. Both DataFrames may be evaluated more than once, so stage them if they are expensive.
        """

    def _misfits(
        self, source_field: StructField, target_field: StructField
    ) -> Iterator[Column]:
        """Yield conditions that flag ``source_field`` values that ``target_field`` would reject or alter."""
        if source_field.dataType.simpleString() != target_field.dataType.simpleString():
            value = column(source_field.name)
            yield ~value.try_cast(target_field.dataType).try_cast(
                source_field.dataType
            ).eqNullSafe(value)


class LakeTable(Table):
    """A table that is loaded by full refresh and may be partitioned by day."""

    @abstractmethod
    def replace(self, df: DataFrame, layout: PartitionSpec | None = None) -> None:
        """Create the table or overwrite its data and schema. On failure, the previous version stays readable."""

    def read_days(self, day_column: str, start_date: date, end_date: date) -> DataFrame:
        """Read the rows whose ``day_column`` falls between ``start_date`` and ``end_date``, inclusive."""
        return self.read().filter(
            column(day_column).cast("date").between(start_date, end_date)
        )


AnyTable = TypeVar("AnyTable", bound=Table, covariant=True)


class TableStore(ABC, Generic[AnyTable]):
    """A collection of tables, organised into schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def list_tables(self, schema: str) -> list[str]:
        """Return a schema's table names in code point order, or an empty list if the schema does not exist."""

    def spellings(self, schema: str, name: str) -> list[str]:
        """Return the schema's table names that match ``name`` case-insensitively."""
        return [
            table_name
            for table_name in self.list_tables(schema)
            if table_name.lower() == name.lower()
        ]

    @abstractmethod
    def table(self, schema: str, name: str) -> AnyTable:
        """Return a reference to the named table."""


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder, rename and cast the columns of ``df`` to ``target_schema``, matching names case-insensitively.

    Missing audit columns are filled with null. Any other missing or extra column indicates schema drift since the
    table was created, and raises :class:`RequestError` to prevent a partial load.
    """
    source_cols = {name.lower(): name for name in df.columns}
    target_cols = {name.lower() for name in target_schema.names}
    extra = sorted(source_cols.keys() - target_cols)
    missing = sorted(target_cols - source_cols.keys() - set(AUDIT_COLUMNS))
    if extra or missing:
        raise RequestError(
            f"rows do not fit the table: it lacks columns {extra}, they lack {missing}"
        )
    return df.select(
        [
            (
                column(source_cols[field.name.lower()])
                if field.name.lower() in source_cols
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )
