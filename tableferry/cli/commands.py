"""CLI command handlers. Each passes its arguments to one job and raises an error if that job does not succeed."""

from __future__ import annotations

import csv
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tableferry.errors import RequestError, VerificationError
from tableferry.history import reports, runs
from tableferry.jobs import (
    catalogs,
    evolve,
    loading,
    migrate,
    namespace,
    repair,
    resume,
)
from tableferry.jobs.stores import Stores
from tableferry.operators.versions import ChangeTimeColumns
from tableferry.plans.splits import SplitPlan
from tableferry.plans.worklists import LoadRequest
from tableferry.reconcile import counts
from tableferry.reconcile.rows import differing_copies, differing_keys
from tableferry.reconcile.tables import check_counts
from tableferry.registry import QUERIES
from tableferry.schema.audit import AUDIT_COLUMNS, AuditStamp
from tableferry.scratch import scratch_scope, stage_counted
from tableferry.sources.catalog import CatalogTable
from tableferry.sources.tables import Table, WritableTable, WriteSettings
from tableferry.streaming.feeds import StreamConfig, read_parquet_stream
from tableferry.streaming.loads import ingest_to_lake
from tableferry.streaming.monitors import monitor_job_progress

_WRITE_ARGS = ("--batch-size", "--writers")
_SPLIT_ARGS = ("--no-splits", "--balance-splits", "--max-splits")
_RETRY_ARGS = ("--attempts", "--retry-pause")
_MIGRATION_ARGS = (
    "--lake-only",
    "--no-create",
    "--allow-moving-source",
    *_RETRY_ARGS,
    *_SPLIT_ARGS,
    *_WRITE_ARGS,
)

Command = Callable[[Stores, Namespace], None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name that accepts the given arguments."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arg_names
        return handler

    return register


@command(
    "source_schema",
    "table",
    "target_schema",
    *_MIGRATION_ARGS,
    "--split-column",
    "--bounds",
    "--splits",
)
def migrate_table(stores: Stores, args: Namespace) -> None:
    """Copy one source table through the lake into the warehouse."""
    if args.bounds and not args.split_column:
        raise RequestError("--bounds needs a --split-column")
    plan = (
        SplitPlan(args.split_column, *args.bounds, args.splits) if args.bounds else None
    )
    identifiers = args.source_schema, args.table, args.target_schema
    migrate.migrate_table(
        stores,
        *identifiers,
        _build_migration_options(args),
        split_column=args.split_column,
        plan=plan,
    ).require_success()


@command(
    "source_schema",
    "target_schema",
    *_MIGRATION_ARGS,
    "--tables",
    "--resume-from",
    "--tables-at-once",
    "--report-folder",
)
def migrate_schema(stores: Stores, args: Namespace) -> None:
    """Copy a source schema's tables through the lake into the warehouse."""
    migrate.migrate_schema(
        stores,
        args.source_schema,
        args.target_schema,
        _build_migration_options(args, args.tables_at_once),
        tables=args.tables,
        resume_from=args.resume_from,
        report_folder=args.report_folder,
    ).require_success()


@command("source_schema", "target_schema", "--report-folder")
def migrate_missing(stores: Stores, args: Namespace) -> None:
    """Copy source tables into the lake if they are not there yet."""
    report = migrate.migrate_missing(
        stores, args.source_schema, args.target_schema, report_folder=args.report_folder
    )
    report.require_success()


@command(
    "target_schema",
    "--tables",
    "--exclude",
    "--start-after",
    "--source-schema",
    "--tables-at-once",
    *_WRITE_ARGS,
)
def load_schema(stores: Stores, args: Namespace) -> None:
    """Append a schema's lake tables to the warehouse."""
    request = LoadRequest(args.tables, args.exclude, args.start_after)
    namespace.load_namespace(
        stores,
        args.target_schema,
        request,
        _build_write_settings(args),
        args.source_schema,
        args.tables_at_once,
    ).require_success()


@command("target_schema", "--row-limit", "--tables-at-once", *_WRITE_ARGS)
def retry_failed(stores: Stores, args: Namespace) -> None:
    """Retry small tables that are empty in the warehouse after a load, and list the large ones."""
    settings = _build_write_settings(args)
    report = namespace.retry_empty_tables(
        stores, args.target_schema, args.row_limit, settings, args.tables_at_once
    )
    print(*report.results, sep="\n")
    report.require_success()


@command("target_schema", "table", *_WRITE_ARGS)
def append(stores: Stores, args: Namespace) -> None:
    """Append a full lake table to the warehouse with low-impact write settings, keeping existing rows."""
    loading.append_table(
        *_get_load_tables(stores, args),
        _build_write_settings(args, loading.LOW_IMPACT_WRITE_SETTINGS),
    ).require_success()


@command("target_schema", "table", *_WRITE_ARGS)
def reload(stores: Stores, args: Namespace) -> None:
    """Truncate a warehouse table and reload it from the lake."""
    loading.reload_table(
        *_get_load_tables(stores, args),
        _build_write_settings(args, loading.PARALLEL_WRITE_SETTINGS),
    ).require_success()


@command("target_schema", "table", "keys", *_WRITE_ARGS)
def resume_by_key(stores: Stores, args: Namespace) -> None:
    """Append the lake rows whose key is missing from the warehouse."""
    resume.resume_table(
        *_get_load_tables(stores, args),
        args.keys,
        _build_write_settings(args, resume.SMALL_BATCH_WRITE_SETTINGS),
    ).require_success()


@command("target_schema", "table", *_WRITE_ARGS)
def resume_keyless(stores: Stores, args: Namespace) -> None:
    """Append the lake rows missing from the warehouse, comparing whole rows and preserving duplicates."""
    resume.top_up_copies(
        *_get_load_tables(stores, args),
        _build_write_settings(args, resume.SMALL_BATCH_WRITE_SETTINGS),
    ).require_success()


@command("target_schema", "table", "keys", "--max-rounds", *_WRITE_ARGS)
def resume_by_rounds(stores: Stores, args: Namespace) -> None:
    """Append the rows whose key is missing from the warehouse, in rounds of one twentieth of the table."""
    if len(args.keys) != 1:
        raise RequestError("this job goes by a single key column")
    settings = _build_write_settings(args, resume.SMALL_BATCH_WRITE_SETTINGS)
    print(
        *resume.resume_by_rounds(
            *_get_load_tables(stores, args),
            *args.keys,
            settings,
            max_rounds=args.max_rounds,
        ),
        sep="\n",
    )


@command("target_schema", "table", "keys", "--truncate", *_WRITE_ARGS)
def recover(stores: Stores, args: Namespace) -> None:
    """Resume a failed load, aborting if the warehouse has extra rows."""
    settings = _build_write_settings(args, resume.SMALL_BATCH_WRITE_SETTINGS)
    resume.recover_table(
        *_get_load_tables(stores, args), args.keys, settings, args.truncate
    ).require_success()


@command("target_schema", "table", "keys")
def dedupe(stores: Stores, args: Namespace) -> None:
    """Deduplicate a warehouse table, keeping the most recently loaded row for each key."""
    repair.remove_repeats(_get_warehouse_table(stores, args), args.keys)


@command("source_schema", "table", "target_schema", "keys", "--change-columns")
def upsert(stores: Stores, args: Namespace) -> None:
    """Upsert recent source changes into a warehouse table."""
    source = _get_source_table(stores, args)
    warehouse = _get_warehouse_table(stores, args)
    audit_stamp = AuditStamp.now(args.source_schema)
    repair.upsert_changes(
        source,
        warehouse,
        args.keys,
        audit_stamp,
        ChangeTimeColumns(*args.change_columns),
    )


@command("source_schema", "table", "target_schema", "keys")
def mirror(stores: Stores, args: Namespace) -> None:
    """Sync a warehouse table to match its lake table, row by row."""
    repair.mirror(
        _get_lake_table(stores, args),
        _get_warehouse_table(stores, args),
        args.keys,
        AuditStamp.now(args.source_schema),
    )


@command("source_schema", "table", "target_schema", "keys", *_WRITE_ARGS)
def follow_columns(stores: Stores, args: Namespace) -> None:
    """Evolve a warehouse table's schema to match the lake: add, widen and backfill columns, and load new keys."""
    audit_stamp = AuditStamp.now(args.source_schema)
    evolve.evolve_table(
        _get_lake_table(stores, args),
        _get_warehouse_table(stores, args),
        args.keys,
        audit_stamp,
        _build_write_settings(args),
    )


@command("target_schema", "table", "date_column")
def reload_days(stores: Stores, args: Namespace) -> None:
    """Reload the days on which a warehouse table differs from its lake table."""
    repair.reload_differing_days(
        _get_lake_table(stores, args),
        _get_warehouse_table(stores, args),
        args.date_column,
    )


@command("target_schema", "table", "--stamp")
def rollback(stores: Stores, args: Namespace) -> None:
    """Roll back one load by deleting its rows from a warehouse table."""
    repair.roll_back(_get_warehouse_table(stores, args), args.stamp)


@command(
    "source_schema", "table", "target_schema", "arrivals", "checkpoint", "--interval"
)
def ingest(stores: Stores, args: Namespace) -> None:
    """Stream a source table's new rows from incoming Parquet files into the lake."""
    lake = _require_catalog_table(stores.lake_table(args.target_schema, args.table))
    stream_df = read_parquet_stream(
        stores.spark, args.arrivals, _get_source_table(stores, args).columns().toDDL()
    )
    ingest_to_lake(
        stream_df,
        lake,
        args.source_schema,
        StreamConfig(args.checkpoint, args.interval),
    ).awaitTermination()


@command("target_schema", "table", "--file-bytes")
def compact(stores: Stores, args: Namespace) -> None:
    """Compact the small files of a lake table partitioned by day."""
    _require_catalog_table(_get_lake_table(stores, args)).compact(args.file_bytes)


@command("target_schema")
def unused_folders(stores: Stores, args: Namespace) -> None:
    """List the orphaned lake folders left by superseded or failed loads."""
    for table_name in stores.list_lake(args.target_schema):
        for folder in _require_catalog_table(
            stores.lake_table(args.target_schema, table_name)
        ).superseded_folders():
            print(folder)


@command("source_schema", "table", "target_schema")
def validate(stores: Stores, args: Namespace) -> None:
    """Compare a table's exact row counts in the source and the warehouse."""
    count_check = check_counts(
        _get_source_table(stores, args), _get_warehouse_table(stores, args)
    )
    print(count_check)
    if not count_check.is_valid:
        raise VerificationError(
            f"the counts of {args.table} differ by {count_check.difference}"
        )


@command("target_schema", "table", "--keys", "--output")
def diff(stores: Stores, args: Namespace) -> None:
    """Compare a warehouse table with its lake table, row by row."""
    lake_df = _get_lake_table(stores, args).read().drop(*AUDIT_COLUMNS)
    warehouse_df = _get_warehouse_table(stores, args).read()
    diff_df = (
        differing_keys(lake_df, warehouse_df, args.keys)
        if args.keys
        else differing_copies(lake_df, warehouse_df)
    )
    staged_diff_df, diff_count = stage_counted(diff_df)
    _output_result(staged_diff_df, args)
    if diff_count:
        raise VerificationError(f"{args.table} has {diff_count} differences")


@command(
    "hop",
    "source_schema",
    "target_schema",
    "--tables",
    "--show-matches",
    "--approximate",
    "--output",
)
def reconcile(stores: Stores, args: Namespace) -> None:
    """Compare the row counts of a schema's tables between two stores, listing the worst mismatches first."""
    scope = counts.Scope(args.target_schema, args.tables, args.show_matches)
    result = catalogs.reconcile_stores(
        stores, args.hop, args.source_schema, scope, exact=not args.approximate
    )
    _output_result(result.worst_first(), args)
    result.summary().show()
    result.require_agreement()


@command("source_schema", "target_schema", "--output")
def missing_tables(stores: Stores, args: Namespace) -> None:
    """List the tables that exist only in the source or only in the lake."""
    coverage = catalogs.get_lake_coverage(
        stores, args.source_schema, args.target_schema
    )
    print(coverage.totals())
    _output_result(coverage.findings(), args)


@command("target_schema", "snapshot", "--report-folder")
def export_catalogs(stores: Stores, args: Namespace) -> None:
    """Export the source, lake and warehouse catalogs and the run history to a new snapshot folder."""
    catalogs.export_catalogs(
        stores, [args.target_schema], args.snapshot, args.report_folder
    )


@command("report_folder", "--job", "--output")
def history(stores: Stores, args: Namespace) -> None:
    """Summarize past jobs, or list one job's results."""
    if args.job is None:
        _output_result(
            runs.summarize_jobs(reports.read_reports(stores.spark, args.report_folder)),
            args,
        )
    else:
        _output_result(
            reports.read_job_results(stores.spark, args.report_folder, args.job), args
        )


@command(
    "report_folder",
    "source_schema",
    "target_schema",
    "table",
    "checkpoint",
    "--interval",
)
def follow(stores: Stores, args: Namespace) -> None:
    """Stream the progress of a source schema's jobs into a warehouse table."""
    results_df = reports.stream_reports(stores.spark, args.report_folder)
    schema_results_df = results_df.filter(
        results_df.source_schema == args.source_schema
    )
    source_tables = catalogs.list_source_tables(stores, args.source_schema)
    progress_table = stores.warehouse_table(args.target_schema, args.table)
    monitor_job_progress(
        schema_results_df,
        source_tables,
        progress_table,
        StreamConfig(args.checkpoint, args.interval),
    ).awaitTermination()
    _print_rows(progress_table.read())


@command("name", "snapshot", "--output")
def query(stores: Stores, args: Namespace) -> None:
    """Run a named query, or simulate a job, against a snapshot folder."""
    with scratch_scope():
        _output_result(QUERIES[args.name](stores.spark, args.snapshot), args)


def _get_source_table(stores: Stores, args: Namespace) -> Table:
    return stores.source.table(args.source_schema, args.table).existing()


def _get_lake_table(stores: Stores, args: Namespace) -> Table:
    return stores.lake_table(args.target_schema, args.table).existing()


def _get_warehouse_table(stores: Stores, args: Namespace) -> WritableTable:
    return stores.warehouse_table(args.target_schema, args.table).existing()


def _get_load_tables(stores: Stores, args: Namespace) -> tuple[Table, WritableTable]:
    """Return the lake and warehouse tables for a load. The warehouse table need not exist yet."""
    return _get_lake_table(stores, args), stores.warehouse_table(
        args.target_schema, args.table
    )


def _require_catalog_table(table: Table) -> CatalogTable:
    if not isinstance(table, CatalogTable):
        raise RequestError("this command needs a lake of the kind 'catalog'")
    return table


def _build_write_settings(
    args: Namespace, default: WriteSettings = WriteSettings()
) -> WriteSettings:
    return WriteSettings(
        args.batch_size or default.batch_size, args.writers or default.writers
    )


def _build_migration_options(
    args: Namespace, max_concurrent_tables: int = 1
) -> migrate.MigrationOptions:
    return migrate.MigrationOptions(
        create_table=not args.no_create,
        plan_splits=not args.no_splits,
        balance_splits=args.balance_splits,
        lake_only=args.lake_only,
        attempts=args.attempts,
        retry_pause=args.retry_pause,
        max_splits=args.max_splits,
        write=_build_write_settings(args),
        tables_at_once=max_concurrent_tables,
    )


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
