"""Load multiple tables from a lake namespace into the warehouse. A failed table does not stop the others."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from tableferry.errors import VerificationError
from tableferry.frames import MAX_CONCURRENT_TABLES, run_concurrently
from tableferry.functions.sizing import RETRY_ROW_LIMIT
from tableferry.history.reports import SHORT_ERROR_LENGTH
from tableferry.jobs.loading import append_table
from tableferry.jobs.stores import Stores
from tableferry.plans.worklists import LoadRequest
from tableferry.sources.tables import WriteSettings

log = logging.getLogger(__name__)


@dataclass
class TableLoadResult:
    """Load result for a single table. ``status`` is 'success', 'partial', 'failed', 'skipped' or 'deferred'."""

    table_name: str
    load_position: int
    status: str = "deferred"
    lake_rows: int | None = None
    rows_before: int | None = None
    rows_after: int | None = None
    size_class: str | None = None
    error_text: str | None = None


@dataclass(frozen=True)
class NamespaceReport:
    """Results of a namespace load, in table order."""

    results: Sequence[TableLoadResult]

    def summary(self) -> dict[str, int]:
        """Return the number of tables per status."""
        counts = Counter(result.status for result in self.results)
        return {
            status: counts[status]
            for status in ("success", "partial", "failed", "skipped", "deferred")
        }

    def require_success(self) -> None:
        """Raise :class:`VerificationError` if any table failed or was only partially loaded."""
        if incomplete_tables := [
            result.table_name
            for result in self.results
            if result.status in ("partial", "failed")
        ]:
            raise VerificationError(f"tables not loaded in full: {incomplete_tables}")


def load_namespace(
    stores: Stores,
    target_schema: str,
    request: LoadRequest = LoadRequest(),
    settings: WriteSettings = WriteSettings(),
    source_schema: str | None = None,
    max_concurrency: int = MAX_CONCURRENT_TABLES,
) -> NamespaceReport:
    """Append each requested table in a schema's lake namespace to its warehouse table, regardless of existing rows.

    If ``source_schema`` is given, columns of newly created tables are sized from the source's declared types.
    """
    names = request.choose(stores.list_lake(target_schema))
    results = [
        TableLoadResult(name, position) for position, name in enumerate(names, 1)
    ]
    run_concurrently(
        stores.spark,
        lambda result: _append_and_record(
            stores, target_schema, result, settings, source_schema
        ),
        results,
        max_concurrency,
    )
    return _build_report(results)


def retry_empty_tables(
    stores: Stores,
    target_schema: str,
    row_limit: int = RETRY_ROW_LIMIT,
    settings: WriteSettings = WriteSettings(),
    max_concurrency: int = MAX_CONCURRENT_TABLES,
) -> NamespaceReport:
    """Retry loading tables that are empty in the warehouse but have rows in the lake.

    Tables with more than ``row_limit`` rows probably failed because of their size. They are reported as
    'deferred' so they can be loaded separately. A table whose row count query fails is reported as 'failed'.
    """
    lake_tables = set(stores.list_lake(target_schema))
    # If table names differ only in case, use the last one, consistent with reconciliation.
    warehouse_names = {
        name.lower(): name for name in stores.warehouse.list_tables(target_schema)
    }
    common_tables = [
        name
        for lower_name, name in sorted(warehouse_names.items())
        if lower_name in lake_tables
    ]

    def check_row_counts(name: str) -> TableLoadResult | None:
        try:
            warehouse_count = stores.warehouse_table(target_schema, name).count()
            missing_count = (
                0 if warehouse_count else stores.lake_table(target_schema, name).count()
            )
        except Exception as error:
            log.exception("cannot count %s", name)
            return TableLoadResult(
                name, 0, "failed", error_text=str(error)[:SHORT_ERROR_LENGTH]
            )
        size_class = "small" if missing_count <= row_limit else "large"
        return (
            TableLoadResult(
                name, 0, lake_rows=missing_count, rows_after=0, size_class=size_class
            )
            if missing_count
            else None
        )

    candidates = filter(
        None,
        run_concurrently(
            stores.spark, check_row_counts, common_tables, max_concurrency
        ),
    )
    results = [
        replace(result, load_position=position)
        for position, result in enumerate(candidates, 1)
    ]

    def retry_load(result: TableLoadResult) -> None:
        _append_and_record(stores, target_schema, result, settings)
        if result.lake_rows == 0:
            result.status = "skipped"

    run_concurrently(
        stores.spark,
        retry_load,
        [result for result in results if result.size_class == "small"],
        max_concurrency,
    )
    return _build_report(results)


def _append_and_record(
    stores: Stores,
    target_schema: str,
    result: TableLoadResult,
    settings: WriteSettings,
    source_schema: str | None = None,
) -> None:
    """Append one table and record the outcome in ``result``."""
    name = result.table_name
    try:
        source = stores.source.table(source_schema, name) if source_schema else None
        lake = stores.lake_table(target_schema, name)
        warehouse = stores.warehouse_table(target_schema, name)
        append_result = append_table(lake, warehouse, settings, source)
    except Exception as error:
        log.exception("load of %s failed", name)
        result.status, result.rows_after, result.error_text = (
            "failed",
            None,
            str(error)[:SHORT_ERROR_LENGTH],
        )
        return
    result.status = "partial" if append_result.status == "MISMATCH" else "success"
    result.lake_rows, result.rows_before, result.rows_after = (
        append_result.lake_rows,
        append_result.rows_before,
        append_result.rows_after,
    )


def _build_report(results: Sequence[TableLoadResult]) -> NamespaceReport:
    report = NamespaceReport(results)
    log.info("tables by status: %s", report.summary())
    return report
