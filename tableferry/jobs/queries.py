"""Trial runs of the jobs against a snapshot folder.

Each query runs the real job against a :class:`WorkingCopy` and returns the resulting state of the stores. The snapshot
is read-only: its source tables act as the source or lake, and its warehouse copies seed the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import (
    prepend_literal_columns,
    run_concurrently,
    records_to_df,
    union_all,
)
from tableferry.functions.numbers import control_total
from tableferry.history.reports import read_job_results
from tableferry.jobs import loading, migrate, resume
from tableferry.jobs.results import TableResult
from tableferry.jobs.stores import Stores
from tableferry.operators.joins import join_lookup
from tableferry.plans.splits import SplitPlan
from tableferry.schema.audit import AUDIT_COLUMNS, MIGRATED_AT, AuditStamp
from tableferry.scratch import create_scratch_folder
from tableferry.sources.catalog import CatalogTable
from tableferry.sources.embedded import trial_table
from tableferry.sources.snapshot import (
    SOURCE_SCHEMA,
    TARGET_SCHEMA,
    open_source_store,
    read_table,
)
from tableferry.sources.tables import PartitionSpec, Table, align_to_schema
from tableferry.sources.working_copy import WorkingCopy

MERGE_TIME = datetime(2025, 7, 1, 3, 15)


def migrate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the ledger through the lake into the warehouse, and return the warehouse table."""
    stores = _create_empty_stores(spark, folder)
    migrate.migrate_table(
        stores, SOURCE_SCHEMA, "src_ledger", TARGET_SCHEMA
    ).require_success()
    return stores.warehouse_table(TARGET_SCHEMA, "src_ledger").read()


def migrate_table_lake_only(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the papers table to the lake only, and return the lake table with each row's day partition."""
    stores = Stores(spark, open_source_store(spark, folder), WorkingCopy(spark))
    options = migrate.MigrationOptions(lake_only=True)
    migrate.migrate_table(
        stores, SOURCE_SCHEMA, "src_papers", TARGET_SCHEMA, options
    ).require_success()
    return stores.lake_table(TARGET_SCHEMA, "src_papers").read_with_day()


def migrate_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the whole source schema, and return each table's result with its number of day partitions in the lake."""
    stores = _create_empty_stores(spark, folder)
    report_folder = create_scratch_folder(spark, "reports")
    report = migrate.migrate_schema(
        stores, SOURCE_SCHEMA, TARGET_SCHEMA, report_folder=report_folder
    )

    def add_partition_count(result: TableResult) -> dict[str, object]:
        days = (
            stores.lake_table(TARGET_SCHEMA, result.table_name).stored_days()
            if result.day_column
            else []
        )
        return {**vars(result), "lake_days": len(days)}

    return records_to_df(
        spark,
        map(add_partition_count, report.results),
        "table_name string, status string, attempts int, source_rows bigint, lake_rows bigint, warehouse_rows bigint,"
        " split_column string, day_column string, lake_days bigint",
    )


def migration_job_result(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the source schema using split plans from the older warehouse copies, and return the saved results."""

    def build_split_plan(table_name: str, key: str, **plan_kwargs: int) -> SplitPlan:
        bounds = (
            read_table(spark, folder, table_name).select(F.min(key), F.max(key)).first()
        )
        return SplitPlan(
            key, *(bound for bound in bounds if bound is not None), **plan_kwargs
        )

    plans = {
        "src_activity": build_split_plan("wh_activity", "log_id"),
        "src_ledger": build_split_plan("wh_ledger", "entry_no", num_splits=8),
        "src_papers": None,
    }
    stores = _create_empty_stores(spark, folder)
    report_folder = create_scratch_folder(spark, "reports")
    report = migrate.migrate_schema(
        stores, SOURCE_SCHEMA, TARGET_SCHEMA, plans=plans, report_folder=report_folder
    )
    return read_job_results(spark, report_folder, report.job_id).select(
        *(
            "table_name",
            "status",
            "split_column",
            "lower_bound",
            "upper_bound",
            "num_splits",
        ),
        *("source_rows", "lake_rows", "warehouse_rows", "load_seconds"),
        F.col("load_rows_per_second").alias("rows_per_second"),
    )


def database_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk load the ledger into a new table in the embedded database, and return that table.

    The database does not support NaN or infinity, so exchange rates are stored as text and cast back to numbers.
    """
    ledger_df = read_table(spark, folder, "src_ledger")
    table = trial_table(spark, "ledger")
    loading.bulk_load(ledger_df, table, floats_as_text=True)
    return align_to_schema(table.read(), ledger_df.schema)


def load_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the full activity log to its warehouse copy with conservative write settings, and return the counts."""
    result = loading.append_table(*_setup_partial_load(spark, folder, "activity"))
    record = {
        **vars(result),
        "expected_rows": result.rows_before + result.lake_rows,
        "est_batches": result.est_batches,
    }
    return records_to_df(
        spark,
        [record],
        "rows_before bigint, lake_rows bigint, expected_rows bigint, rows_after bigint, est_batches bigint,"
        " status string",
    )


def load_large_table(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate and reload the partially loaded ledger, and return the row counts and warehouse control totals."""
    lake, warehouse = _setup_partial_load(spark, folder, "ledger")
    result = loading.reload_table(lake, warehouse)
    loaded_df = warehouse.read()
    # Aggregate separately: a combined aggregation would shuffle a partial sum for every distinct key.
    totals = {
        "distinct_keys": loaded_df.select(F.count_distinct("entry_no")).first()[0],
        "amount_total": loaded_df.select(control_total(F.col("amount"))).first()[0],
    }
    return records_to_df(
        spark,
        [{**vars(result), "est_batches": result.est_batches, **totals}],
        "rows_before bigint, truncated boolean, lake_rows bigint, est_batches bigint, rows_after bigint,"
        " distinct_keys bigint, amount_total decimal(38,4), status string",
    )


def resume_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the ledger load using its primary key, and return the appended rows."""
    return _run_and_get_appended_rows(
        partial(resume.resume_table, keys=["entry_no"]),
        *_setup_partial_load(spark, folder, "ledger"),
    )


def resume_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the ledger load using its composite business key, and return the appended rows."""
    job = partial(resume.append_missing_keys, keys=["voucher_no", "line_no"])
    return _run_and_get_appended_rows(
        job, *_setup_partial_load(spark, folder, "ledger")
    )


def resume_nullable_key(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the activity log load using a nullable, non-unique key, and return the appended rows."""
    job = partial(resume.append_missing_keys, keys=["log_id"])
    return _run_and_get_appended_rows(
        job, *_setup_partial_load(spark, folder, "activity")
    )


def resume_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the activity log load without a key, and return the appended rows."""
    return _run_and_get_appended_rows(
        resume.top_up_copies, *_setup_partial_load(spark, folder, "activity")
    )


def resume_from_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the ledger and the activity log, each with and without truncation, and return the four outcomes."""

    def run_recovery(case: tuple[str, str, bool]) -> DataFrame:
        name, key, force_truncate = case
        result = resume.recover_table(
            *_setup_partial_load(spark, folder, name),
            [key],
            force_truncate=force_truncate,
        )
        result_df = records_to_df(
            spark,
            [result],
            "lake_rows bigint, rows_before bigint, pct_before double, decision string, rows_loaded bigint,"
            " rows_after bigint, status string",
        )
        return prepend_literal_columns(
            result_df.withColumnRenamed("status", "outcome"),
            table_name=name,
            force_truncate=force_truncate,
        )

    cases = [
        (*table_and_key, force)
        for table_and_key in (("ledger", "entry_no"), ("activity", "log_id"))
        for force in (False, True)
    ]
    return union_all(run_concurrently(spark, run_recovery, cases))


def resume_in_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the ledger load in rounds of 5% of the table, and return the result of each round."""
    return records_to_df(
        spark,
        resume.resume_by_rounds(
            *_setup_partial_load(spark, folder, "ledger"), "entry_no"
        ),
        "round_no int, first_key bigint, last_key bigint, rows_appended bigint, rows_after bigint, keys_missing bigint",
    )


def _create_empty_stores(spark: SparkSession, folder: str) -> Stores:
    """Create stores with the snapshot's source schema, an empty lake and an empty warehouse."""
    return Stores(
        spark, open_source_store(spark, folder), WorkingCopy(spark), WorkingCopy(spark)
    )


def _setup_partial_load(
    spark: SparkSession, folder: str, name: str
) -> tuple[Table, CatalogTable]:
    """Return the snapshot's 'ledger' or 'activity' table and a warehouse table seeded from its warehouse copy."""
    warehouse = WorkingCopy(spark).adopt(
        TARGET_SCHEMA, name, read_table(spark, folder, f"wh_{name}")
    )
    return (
        open_source_store(spark, folder).table(SOURCE_SCHEMA, f"src_{name}"),
        warehouse,
    )


def _setup_range_partitioned_ledger(
    spark: SparkSession, folder: str
) -> tuple[Table, CatalogTable]:
    """Return the snapshot's ledger and its warehouse copy, range-partitioned by key as a load job would create it."""
    source = open_source_store(spark, folder).table(SOURCE_SCHEMA, "src_ledger")
    warehouse = WorkingCopy(spark).table(TARGET_SCHEMA, "ledger")
    warehouse.replace(read_table(spark, folder, "wh_ledger"), source.key_layout())
    return source, warehouse


def _run_and_get_appended_rows(
    job: Callable[..., loading.LoadResult], lake: Table, warehouse: CatalogTable
) -> DataFrame:
    """Run a load with a new audit stamp, and return the warehouse rows that have that stamp."""
    stamp = AuditStamp.now(SOURCE_SCHEMA)
    job(lake, warehouse, stamp=stamp)
    return (
        warehouse.read()
        .filter(F.col(MIGRATED_AT) == stamp.migrated_at)
        .drop(*AUDIT_COLUMNS)
    )
