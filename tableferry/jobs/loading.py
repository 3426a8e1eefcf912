"""Load a lake table into the warehouse and verify the row counts afterwards."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import LoadError, RequestError, VerificationError
from tableferry.frames import run_concurrently, records_to_df, union_all
from tableferry.functions.names import column
from tableferry.functions.sizing import estimate_batch_count
from tableferry.operators.slices import iter_staged_slices
from tableferry.schema.audit import MIGRATED_AT, SOURCE_SCHEMA, AuditStamp, utc_now
from tableferry.scratch import CountedRows, scratch_scope
from tableferry.sources.jdbc import JdbcTable
from tableferry.sources.tables import Table, WritableTable, WriteSettings

log = logging.getLogger(__name__)

LOW_IMPACT_WRITE_SETTINGS = WriteSettings(batch_size=500, writers=1)
PARALLEL_WRITE_SETTINGS = WriteSettings(batch_size=5_000, writers=2)

# Maximum rows written per task when the number of writers is limited.
MAX_ROWS_PER_WRITER = 250_000

# Up to this many writers read their slices directly. In a large file, each scans from the start to the end of its
# slice, half the file on average. So two cost as much as one full scan, and with more a shuffle is cheaper.
_MAX_READING_WRITERS = 2

# Maximum attempts to create a warehouse table, and the delay in seconds before the first retry.
CREATE_ATTEMPTS = 3
CREATE_RETRY_DELAY = 2.0

_FLOATS = ("float", "double")


@dataclass(frozen=True)
class LoadResult:
    """The outcome and metrics of a load. All row counts are measured in the stores and include duplicates.

    ``decision`` is EMPTY, COMPLETE or REFUSE if nothing was loaded, else APPEND, RELOAD or RESUME.
    ``status`` is SUCCESS, SKIPPED, PARTIAL, MISMATCH or REFUSED.
    """

    table_name: str
    decision: str
    status: str
    lake_rows: int
    rows_before: int
    truncated: bool
    rows_after: int
    settings: WriteSettings
    seconds: float

    @property
    def rows_per_second(self) -> float:
        return self.rows_loaded / self.seconds

    @property
    def rows_loaded(self) -> int:
        return self.rows_after - (0 if self.truncated else self.rows_before)

    @property
    def pct_before(self) -> float | None:
        return 100 * self.rows_before / self.lake_rows if self.lake_rows else None

    @property
    def est_batches(self) -> int | None:
        """Estimated batch count for the whole lake table; None unless both batch size and writers are set."""
        batch_size = self.settings.batch_size
        writers = self.settings.writers
        return (
            estimate_batch_count(self.lake_rows, batch_size, writers)
            if batch_size and writers
            else None
        )

    def require_success(self) -> None:
        """Raise :class:`VerificationError` unless the load succeeded or was skipped."""
        if self.status not in ("SUCCESS", "SKIPPED"):
            raise VerificationError(
                f"load of {self.table_name} ended {self.status}: {self}"
            )


class TableLoader:
    """Loads a lake table into a warehouse table, creating it if it does not exist. Shared by the load jobs.

    Each load gets its own ``migrated_at``, so it can be distinguished from other loads of the same extract and rolled
    back independently. A ``stamp`` sets both audit columns. Rows that do not fit the target schema are rejected before
    any data is modified.
    """

    def __init__(
        self,
        lake: Table,
        warehouse: WritableTable,
        settings: WriteSettings,
        stamp: AuditStamp | None = None,
        origin: Table | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self._began = time.perf_counter()
        self.lake = lake
        self.warehouse = warehouse
        self.settings = settings
        self.rows = lake.read()
        _create_table_with_retry(
            warehouse,
            stamp.apply(self.rows) if stamp else self.rows,
            lake,
            keys,
            origin,
        )
        self._stamped = stamp.apply if stamp else _make_timestamp_transform(warehouse)
        warehouse.check_fit(self._stamped(self.rows))
        self.lake_rows, self.rows_before = run_concurrently(
            lake.spark, lambda table: table.count(), [lake, warehouse]
        )
        self.rows_held = self.rows_before
        self.truncated = False
        log.info(
            "%s: %d rows in the lake, %d loaded, %d missing, %.1f%% complete",
            warehouse,
            self.lake_rows,
            self.rows_before,
            self.lake_rows - self.rows_before,
            100 * self.rows_before / self.lake_rows if self.lake_rows else 100,
        )

    def empty_warehouse(self) -> None:
        """Truncate the warehouse table if it has any rows."""
        if self.rows_held:
            self.warehouse.truncate()
            self.rows_held, self.truncated = 0, True

    def send(self, df: DataFrame) -> None:
        """Append ``df`` and refresh the warehouse row count. Raise :class:`LoadError` if the write fails."""
        self._counted(
            lambda: write_rows(self.warehouse, self._stamped(df), self.settings)
        )

    def send_all(self) -> None:
        """Like :meth:`send`, but append the whole lake table."""
        self._counted(
            lambda: write_table(self.warehouse, self.lake, self.settings, self._stamped)
        )

    def result(self, decision: str, status: str | None = None) -> LoadResult:
        """Build and log the result. ``status`` defaults to SUCCESS if lake and warehouse counts match, else PARTIAL."""
        status = status or (
            "SUCCESS" if self.rows_held == self.lake_rows else "PARTIAL"
        )
        result = LoadResult(
            self.warehouse.name,
            decision,
            status,
            self.lake_rows,
            self.rows_before,
            self.truncated,
            self.rows_held,
            self.settings,
            time.perf_counter() - self._began,
        )
        log.info(
            "%s: %s ended %s with %d rows before, %d added, %d after, at %.0f rows a second",
            self.warehouse,
            decision,
            status,
            result.rows_before,
            result.rows_loaded,
            result.rows_after,
            result.rows_per_second,
        )
        return result

    def _counted(self, write_fn: Callable[[], None]) -> None:
        try:
            write_fn()
        except Exception as error:
            raise LoadError(str(self.warehouse), self._rows_landed(), error) from error
        self.rows_held = self.warehouse.count()

    def _rows_landed(self) -> int | None:
        previous_count = self.rows_held
        try:
            self.rows_held = self.warehouse.count()
        except Exception:
            log.exception("cannot count %s after its load failed", self.warehouse)
            return None
        return self.rows_held - previous_count


def write_table(
    target: WritableTable,
    source: Table,
    settings: WriteSettings,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a whole table, reading it in place, within the writer limit of the settings or the target store."""

    def iter_slices(max_rows: int) -> Iterable[CountedRows]:
        return (
            CountedRows(transform(df), count) for df, count in source.slices(max_rows)
        )

    _write_in_waves(target, transform(source.read()), iter_slices, settings)


def write_rows(target: WritableTable, df: DataFrame, settings: WriteSettings) -> None:
    """Like :func:`write_table`, but for a DataFrame. Rows are staged to avoid reading a database during the write."""
    _write_in_waves(
        target, df, lambda max_rows: iter_staged_slices(df, max_rows), settings
    )


def replace_extracts(
    warehouse: WritableTable,
    lake: Table,
    source_schemas: Sequence[str],
    settings: WriteSettings,
    origin: Table,
) -> None:
    """Replace all rows from the given source schemas with the lake table. On failure, existing rows are preserved.

    For a JDBC target, a staging table is loaded in waves and swapped in, avoiding a single transaction over all rows.
    """
    if not isinstance(warehouse, JdbcTable):
        keys = records_to_df(
            lake.spark,
            [{SOURCE_SCHEMA: name} for name in source_schemas],
            f"{SOURCE_SCHEMA} string",
        )
        warehouse.replace_matching(keys, lake.read(), settings)
        return
    num_retained = sum(
        count
        for name, count in warehouse.count_by(SOURCE_SCHEMA).items()
        if name not in source_schemas
    )
    with warehouse.rebuilt(warehouse.columns(), origin) as staging_table:
        if num_retained:
            is_replaced = F.coalesce(
                column(SOURCE_SCHEMA).isin(*source_schemas), F.lit(False)
            )
            write_rows(staging_table, warehouse.read().filter(~is_replaced), settings)
        write_table(staging_table, lake, settings)
        verify_row_count(staging_table, num_retained + lake.count())


def verify_row_count(table: Table, expected: int) -> None:
    """Raise :class:`VerificationError` unless the table has exactly ``expected`` rows."""
    if (actual := table.count()) != expected:
        raise VerificationError(
            f"{table} holds {actual} rows after the load instead of {expected}"
        )


def append_table(
    lake: Table,
    warehouse: WritableTable,
    settings: WriteSettings = LOW_IMPACT_WRITE_SETTINGS,
    origin: Table | None = None,
) -> LoadResult:
    """Append a whole lake table, keeping any existing rows. The default settings suit a low-capacity warehouse."""
    loader = TableLoader(lake, warehouse, settings, origin=origin)
    if not loader.lake_rows:
        return loader.result("EMPTY", "SKIPPED")
    loader.send_all()
    return loader.result(
        "APPEND",
        (
            "SUCCESS"
            if loader.rows_held == loader.rows_before + loader.lake_rows
            else "MISMATCH"
        ),
    )


def reload_table(
    lake: Table,
    warehouse: WritableTable,
    settings: WriteSettings = PARALLEL_WRITE_SETTINGS,
) -> LoadResult:
    """Truncate a warehouse table, keeping its definition, and reload it from the lake."""
    loader = TableLoader(lake, warehouse, settings)
    loader.empty_warehouse()
    if not loader.lake_rows:
        return loader.result("EMPTY", "SKIPPED")
    loader.send_all()
    return loader.result("RELOAD")


def bulk_load(
    df: DataFrame,
    table: JdbcTable,
    mode: str = "append",
    settings: WriteSettings = WriteSettings(),
    floats_as_text: bool = False,
) -> None:
    """Load a DataFrame into a JDBC table, creating it if needed. ``mode`` 'overwrite' truncates the table first.

    Most databases do not support NaN, infinity or negative zero, so a load containing them is rejected.
    ``floats_as_text`` preserves them by casting every floating-point column to string.
    """
    if mode not in ("append", "overwrite"):
        raise RequestError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    if floats_as_text:
        df = df.withColumns(
            {
                name: column(name).cast("string")
                for name, dtype in df.dtypes
                if dtype in _FLOATS
            }
        )
    table.create(df.schema)
    table.check_fit(df)
    if mode == "overwrite":
        table.truncate()
    expected = table.count() + df.count()
    write_rows(table, df, settings)
    verify_row_count(table, expected)


def _write_in_waves(
    target: WritableTable,
    df: DataFrame,
    iter_slices: Callable[[int], Iterable[CountedRows]],
    settings: WriteSettings,
) -> None:
    """When writers are limited, write in waves of bounded tasks so that a failed task cannot lose hours of work."""
    num_writers = settings.writers or target.default_writers
    if num_writers is None:
        target.append(df, settings)
        return
    with scratch_scope(), target.loading():
        for wave in _partition_for_writers(iter_slices, num_writers):
            target.append(wave.rows, settings, wave.row_count)


def _partition_for_writers(
    iter_slices: Callable[[int], Iterable[CountedRows]], num_writers: int
) -> Iterator[CountedRows]:
    """Yield waves with one partition per writer. A wave is shuffled only if its writers have to share a slice."""
    slices_per_wave = num_writers if num_writers <= _MAX_READING_WRITERS else 1
    remaining_slices = iter(
        iter_slices(num_writers * MAX_ROWS_PER_WRITER // slices_per_wave)
    )
    while wave := list(islice(remaining_slices, slices_per_wave)):
        if len(wave) == num_writers:
            # The limit equals the slice's row count, so the scan stops at its last row. Without the second coalesce,
            # Spark would merge the union's single-partition inputs into one partition.
            partitioned_df = union_all(
                df.coalesce(1).limit(count).coalesce(num_writers) for df, count in wave
            )
        else:
            partitioned_df = union_all(df for df, _ in wave).repartition(num_writers)
        yield CountedRows(partitioned_df, sum(count for _, count in wave))


def _create_table_with_retry(
    warehouse: WritableTable,
    df: DataFrame,
    lake: Table,
    keys: Sequence[str],
    origin: Table | None,
) -> None:
    for attempt in range(1, CREATE_ATTEMPTS + 1):
        try:
            if not warehouse.exists():
                warehouse.create(df.schema, layout=lake.key_layout(keys), origin=origin)
            return
        except Exception as error:
            if isinstance(error, RequestError) or attempt == CREATE_ATTEMPTS:
                raise
            log.warning(
                "attempt %d at creating %s failed: %s", attempt, warehouse, error
            )
            time.sleep(CREATE_RETRY_DELAY * attempt)


def _make_timestamp_transform(warehouse: Table) -> Callable[[DataFrame], DataFrame]:
    has_migrated_at = MIGRATED_AT in map(str.lower, warehouse.columns().names)
    audit_cols = {MIGRATED_AT: F.lit(utc_now().isoformat())} if has_migrated_at else {}
    return lambda df: df.withColumns(audit_cols)
