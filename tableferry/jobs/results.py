"""Per-table results and summary reports for migration jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import VerificationError
from tableferry.frames import prepend_literal_columns, records_to_df
from tableferry.schema.audit import utc_now

RESULT_COLUMNS = (
    "source_schema string, table_name string, target_schema string, lake_only boolean, list_position int,"
    " status string, attempts int, error_text string, split_column string, lower_bound bigint, upper_bound bigint,"
    " num_splits int, connections int, day_column string, source_rows bigint, lake_rows bigint, warehouse_rows bigint,"
    " source_moved boolean, load_seconds double, load_rows_per_second double, started_at timestamp_ntz,"
    " ended_at timestamp_ntz"
)


@dataclass
class TableResult:
    """Migration result for one table, with row counts measured in each store.

    ``status`` is 'success', 'failed', or 'skipped' for a table before the restart point. ``source_moved`` marks an
    extract that was accepted even though the source row count changed during extraction. The last error is kept
    even if a retry succeeded.
    """

    source_schema: str
    table_name: str
    target_schema: str
    lake_only: bool
    list_position: int = 1
    status: str = "failed"
    attempts: int = 0
    error_text: str | None = None
    split_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_splits: int | None = None
    connections: int | None = None
    day_column: str | None = None
    source_rows: int | None = None
    lake_rows: int | None = None
    warehouse_rows: int | None = None
    source_moved: bool = False
    load_seconds: float | None = None
    started_at: datetime = field(default_factory=utc_now)
    ended_at: datetime | None = None

    @property
    def load_rows_per_second(self) -> float | None:
        """Warehouse load throughput, or None if the load did not complete."""
        return self.lake_rows / self.load_seconds if self.load_seconds else None

    def require_success(self) -> None:
        """Raise :class:`VerificationError` if the table failed."""
        if self.status == "failed":
            raise VerificationError(
                f"migration of {self.table_name} failed: {self.error_text}"
            )


@dataclass(frozen=True)
class MigrationReport:
    """Results of a migration job, in table list order."""

    job_id: int
    results: Sequence[TableResult]
    duration_seconds: float

    def summary(self) -> dict[str, float]:
        """Return the total table count, the count per status and the job duration."""
        counts = Counter(result.status for result in self.results)
        return {
            "total_tables": len(self.results),
            "successful": counts["success"],
            "failed": counts["failed"],
            "skipped": counts["skipped"],
            "duration_seconds": self.duration_seconds,
        }

    def require_success(self) -> None:
        """Raise :class:`VerificationError` if any table failed."""
        if failed_tables := [
            result.table_name for result in self.results if result.status == "failed"
        ]:
            raise VerificationError(f"tables not migrated: {failed_tables}")


def results_to_df(
    spark: SparkSession, job_id: int, results: Sequence[TableResult]
) -> DataFrame:
    """Return a DataFrame with one row per result and all the columns that :mod:`tableferry.history` reads."""
    return prepend_literal_columns(
        records_to_df(spark, results, RESULT_COLUMNS), job_id=job_id
    )
