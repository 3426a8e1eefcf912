"""Migrate tables from the source through the lake into the warehouse."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tableferry.errors import (
    NameClashError,
    RequestError,
    UnknownTableError,
    VerificationError,
)
from tableferry.frames import MAX_CONCURRENT_TABLES, records_to_df, started_side_by_side
from tableferry.functions.sizing import MAX_SPLITS
from tableferry.history.reports import save_reports
from tableferry.jobs.loading import replace_extracts, write_rows, write_table
from tableferry.jobs.results import MigrationReport, TableResult, results_to_df
from tableferry.jobs.stores import Stores
from tableferry.operators.multisets import multiset_difference
from tableferry.plans.splits import SplitPlan, plan_splits
from tableferry.schema.audit import (
    AUDIT_COLUMNS,
    MIGRATED_AT,
    SOURCE_SCHEMA,
    AuditStamp,
    prepare_extract,
    utc_now,
)
from tableferry.scratch import scratch_scope
from tableferry.sources.lake import write_lake_table
from tableferry.sources.tables import LakeTable, Table, WritableTable, WriteSettings

log = logging.getLogger(__name__)

# Interval in seconds between saves of completed table results while a job is running.
REPORT_INTERVAL = 60.0

_NAME_COLLISION_MESSAGE = (
    "its name differs from another's only in case, so they would overwrite each other"
)


@dataclass(frozen=True)
class MigrationOptions:
    """Migration settings. ``retry_pause`` is the base delay in seconds for linear retry backoff.

    ``balance_splits`` requires an extra scan of the split column and helps when its keys have large gaps.
    ``allow_moving_source`` accepts an extract whose row count is between the source counts before and after extraction.
    """

    create_table: bool = True
    plan_splits: bool = True
    balance_splits: bool = False
    lake_only: bool = False
    allow_moving_source: bool = False
    attempts: int = 3
    retry_pause: float = 5.0
    max_splits: int = MAX_SPLITS
    write: WriteSettings = WriteSettings()
    tables_at_once: int = MAX_CONCURRENT_TABLES


def migrate_table(
    stores: Stores,
    source_schema: str,
    table_name: str,
    target_schema: str,
    options: MigrationOptions = MigrationOptions(),
    *,
    split_column: str | None = None,
    plan: SplitPlan | None = None,
) -> TableResult:
    """Extract the source table to the lake in splits, create the warehouse table, and load it from the lake.

    Errors are recorded in the result instead of being raised. Retries resume from the failed step, and neither
    retries nor reruns duplicate rows. Passing a ``plan`` skips querying the source for split statistics.
    """
    result = TableResult(source_schema, table_name, target_schema, options.lake_only)
    migration = _TableMigration(stores, result, options, split_column, plan)
    for attempt in range(1, options.attempts + 1):
        time.sleep(options.retry_pause * (attempt - 1))
        result.attempts = attempt
        try:
            with scratch_scope():
                migration.run()
        except Exception as error:
            log.warning(
                "attempt %d at %s.%s failed: %s",
                attempt,
                source_schema,
                table_name,
                error,
            )
            result.error_text = str(error)
            if isinstance(error, RequestError):
                break
        else:
            result.status = "success"
            break
    result.ended_at = utc_now()
    counts = {
        "source": result.source_rows,
        "lake": result.lake_rows,
        "warehouse": result.warehouse_rows,
    }
    log.info(
        "%s.%s: %s at attempt %d, with rows %s",
        source_schema,
        table_name,
        result.status,
        result.attempts,
        counts,
    )
    return result


def migrate_schema(
    stores: Stores,
    source_schema: str,
    target_schema: str,
    options: MigrationOptions = MigrationOptions(),
    *,
    tables: Sequence[str] | None = None,
    plans: Mapping[str, SplitPlan | None] | None = None,
    resume_from: str | None = None,
    report_folder: str | None = None,
) -> MigrationReport:
    """Migrate the listed tables, or all tables in a schema in name order. A failed table does not stop the others.

    ``plans`` maps table names to custom split plans; a value of None means an unpartitioned read.
    ``resume_from`` restarts an interrupted job at that table (case-sensitive) and skips the earlier ones.
    Results for processed tables are appended to ``report_folder`` as JSON while the job runs, so progress can be
    monitored and a record remains if the job is killed.
    """
    job_id = time.time_ns() // 1000
    start_time = time.monotonic()
    names = list(
        dict.fromkeys(
            stores.source.list_tables(source_schema) if tables is None else tables
        )
    )
    if resume_from is not None and resume_from not in names:
        raise UnknownTableError(
            f"cannot restart from {resume_from!r}: it is not in the table list"
        )
    start_index = 0 if resume_from is None else names.index(resume_from)
    plans = plans or {}
    name_counts = Counter(name.lower() for name in names)

    def process_table(index: int) -> TableResult:
        name = names[index]
        result = TableResult(source_schema, name, target_schema, options.lake_only)
        if index < start_index:
            result.status = "skipped"
        elif name_counts[name.lower()] > 1:
            result.error_text = _NAME_COLLISION_MESSAGE
        else:
            table_options = replace(
                options, plan_splits=options.plan_splits and name not in plans
            )
            result = migrate_table(
                stores,
                source_schema,
                name,
                target_schema,
                table_options,
                plan=plans.get(name),
            )
        return replace(result, list_position=index + 1)

    with started_side_by_side(
        stores.spark, process_table, range(len(names)), options.tables_at_once
    ) as futures:
        _report_progress(stores.spark, job_id, futures, report_folder)
    report = MigrationReport(
        job_id, [future.result() for future in futures], time.monotonic() - start_time
    )
    log.info("job %d: %s", job_id, report.summary())
    return report


def migrate_missing(
    stores: Stores,
    source_schema: str,
    target_schema: str,
    options: MigrationOptions = MigrationOptions(),
    report_folder: str | None = None,
) -> MigrationReport:
    """Extract the source tables that are missing from the lake, without loading the warehouse."""
    lake_tables = set(stores.list_lake(target_schema))
    missing = [
        name
        for name in stores.source.list_tables(source_schema)
        if name.lower() not in lake_tables
    ]
    options = replace(options, lake_only=True)
    return migrate_schema(
        stores,
        source_schema,
        target_schema,
        options,
        tables=missing,
        report_folder=report_folder,
    )


def _report_progress(
    spark: SparkSession,
    job_id: int,
    futures: Sequence[Future[TableResult]],
    report_folder: str | None,
) -> None:
    """Wait for all table migrations, periodically logging progress and saving completed results."""
    pending = set(futures)
    while pending:
        done, pending = wait(pending, timeout=REPORT_INTERVAL)
        log.info(
            "job %d: %d of %d tables done",
            job_id,
            len(futures) - len(pending),
            len(futures),
        )
        results = [
            future.result() for future in done if future.result().status != "skipped"
        ]
        if results and report_folder:
            save_reports(results_to_df(spark, job_id, results), report_folder)


@dataclass
class _TableMigration:
    """Migration steps for a single table. ``stamp`` is set once the extract is written to the lake and verified."""

    stores: Stores
    result: TableResult
    options: MigrationOptions
    split_column: str | None
    given_plan: SplitPlan | None
    stamp: AuditStamp | None = None

    def run(self) -> None:
        result, options = self.result, self.options
        source = self.stores.source.table(
            result.source_schema, result.table_name
        ).existing()
        if (
            len(self.stores.source.spellings(result.source_schema, result.table_name))
            > 1
        ):
            raise NameClashError(_NAME_COLLISION_MESSAGE)
        lake = self.stores.lake_table(result.target_schema, result.table_name)
        warehouse = (
            None
            if options.lake_only
            else self.stores.warehouse_table(result.target_schema, result.table_name)
        )
        if warehouse and not options.create_table:
            warehouse.existing()
        if self.stamp is None:
            self.stamp = self._extract(source, lake)
        if warehouse:
            start_time = time.perf_counter()
            if not warehouse.exists():
                layout = lake.key_layout(
                    [result.split_column] if result.split_column else []
                )
                warehouse.create(lake.columns(), layout=layout, origin=source)
            self._load(source, lake, warehouse, self.stamp)
            result.load_seconds = time.perf_counter() - start_time

    def _plan(self, source: Table) -> SplitPlan | None:
        options = self.options
        result = self.result
        plan = self.given_plan
        if plan is None and options.plan_splits:
            try:
                plan = plan_splits(
                    source,
                    self.split_column,
                    options.max_splits,
                    options.balance_splits,
                )
            except Exception as error:
                log.warning(
                    "%s is read unsplit because planning failed: %s", source, error
                )
        result.connections = len(plan.cuts()) + 1 if plan else 1
        if plan:
            result.split_column, result.num_splits = plan.column, plan.num_splits
            result.lower_bound, result.upper_bound = plan.lower_bound, plan.upper_bound
        return plan

    def _extract(self, source: Table, lake: LakeTable) -> AuditStamp:
        result, plan = self.result, self._plan(source)
        result.source_rows = (
            source.count() if plan is None or plan.row_count is None else plan.row_count
        )
        stamp = AuditStamp.now(result.source_schema)
        result.day_column = write_lake_table(
            lake, prepare_extract(source.extract(plan), stamp), result.source_rows
        )
        result.lake_rows = lake.count()
        if result.lake_rows != result.source_rows:
            min_count, max_count = sorted([result.source_rows, source.count()])
            if not (
                self.options.allow_moving_source
                and min_count <= result.lake_rows <= max_count
            ):
                raise VerificationError(
                    f"the lake got {result.lake_rows} rows of the source's {min_count} to {max_count}"
                )
            result.source_moved = True
        return stamp

    def _load(
        self, source: Table, lake: Table, warehouse: WritableTable, stamp: AuditStamp
    ) -> None:
        """Load the extract into the warehouse idempotently, preserving rows from other source schemas."""
        result = self.result
        settings = self.options.write
        lake_df = lake.read()
        warehouse.check_fit(lake_df)
        counts_by_schema = warehouse.count_by(SOURCE_SCHEMA)
        matching_schemas = [
            name
            for name in counts_by_schema
            if name and name.lower() == stamp.source_schema.lower()
        ]
        existing_count = sum(counts_by_schema[name] for name in matching_schemas)

        if not existing_count:
            write_table(warehouse, lake, settings)
        elif existing_count <= result.lake_rows and existing_count == warehouse.count(
            **{MIGRATED_AT: stamp.migrated_at}
        ):
            # A previous attempt partially loaded this same extract, so write only the remaining rows.
            loaded_df = warehouse.read().filter(F.col(MIGRATED_AT) == stamp.migrated_at)
            extract_df = lake_df.drop(*AUDIT_COLUMNS)
            write_rows(
                warehouse,
                stamp.apply(
                    multiset_difference(extract_df, loaded_df, extract_df.columns)
                ),
                settings,
            )
        else:
            replace_extracts(warehouse, lake, matching_schemas, settings, origin=source)

        result.warehouse_rows = warehouse.count()
        if result.warehouse_rows != (
            expected := sum(counts_by_schema.values())
            - existing_count
            + result.lake_rows
        ):
            raise VerificationError(
                f"{warehouse} holds {result.warehouse_rows} rows instead of {expected}"
            )
