"""Migration planning queries that run against a snapshot folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import (
    prepend_literal_columns,
    run_concurrently,
    records_to_df,
    union_all,
)
from tableferry.plans import dependencies, estate, profiles, recovery, splits, worklists
from tableferry.reconcile.queries import reconcile_three_way
from tableferry.schema.queries import preflight_check
from tableferry.sources.snapshot import (
    SOURCE_SCHEMA,
    open_source_store,
    read_table,
    read_tables,
)


def split_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the split column, bounds and split count of each table in the source schema from its data."""
    source = open_source_store(spark, folder)

    def build_plan_record(name: str) -> dict[str, object]:
        table = source.table(SOURCE_SCHEMA, name)
        plan = splits.plan_splits(table)
        if plan is None:
            return {"table_name": name, "row_count": table.count()}
        return {"table_name": name, "split_column": plan.column, **vars(plan)}

    return records_to_df(
        spark,
        run_concurrently(spark, build_plan_record, source.list_tables(SOURCE_SCHEMA)),
        "table_name string, row_count bigint, split_column string, lower_bound bigint, upper_bound bigint,"
        " num_splits int",
    )


def split_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count activity log rows per split to compare skew under measured and default bounds."""
    activity = open_source_store(spark, folder).table(SOURCE_SCHEMA, "src_activity")
    plans = {
        "measured": replace(splits.plan_splits(activity, "log_id"), num_splits=12),
        "default": splits.SplitPlan("log_id"),
    }
    return union_all(
        prepend_literal_columns(
            splits.count_rows_per_split(activity.read(), plans[name]), plan_name=name
        )
        for name in plans
    )


def balanced_split_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute boundaries that split the ledger and the activity log into 20 ranges with similar row counts."""
    return union_all(
        prepend_literal_columns(
            splits.compute_quantile_boundaries(
                read_table(spark, folder, table), key, splits=20
            ),
            table_name=table,
        )
        for table, key in (("src_ledger", "entry_no"), ("src_activity", "log_id"))
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and approximate distinct count of each ledger column."""
    return profiles.profile_columns(read_table(spark, folder, "src_ledger"))


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts and users that make up at least 1% of their table and would skew a split or bucket."""
    hot_keys_df = union_all(
        prepend_literal_columns(
            profiles.find_frequent_values(read_table(spark, folder, table), name),
            table_name=table,
            column_name=name,
        )
        for table, name in (
            ("src_ledger", "account_code"),
            ("src_activity", "user_name"),
        )
    )
    return hot_keys_df.withColumnRenamed("row_count", "rows_estimate")


def resume_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check which candidate keys of the ledger and the activity log are safe for resuming a load."""
    candidates = (
        ("src_ledger", ["entry_no"]),
        ("src_ledger", ["voucher_no"]),
        ("src_ledger", ["voucher_no", "line_no"]),
        ("src_activity", ["log_id"]),
        ("src_activity", ["log_id", "logged_time"]),
    )
    return union_all(
        prepend_literal_columns(
            profiles.check_key(read_table(spark, folder, table), key),
            table_name=table,
            key_columns=",".join(key),
        )
        for table, key in candidates
    )


def bucket_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure warehouse bucket skew for each table's first column and for the ledger's account code."""
    candidates = (
        ("src_ledger", "entry_no"),
        ("src_activity", "user_name"),
        ("src_papers", "paper_guid"),
        ("src_ledger", "account_code"),
    )
    return union_all(
        prepend_literal_columns(
            profiles.measure_bucket_skew(read_table(spark, folder, table), name),
            table_name=table,
            column_name=name,
        )
        for table, name in candidates
    )


def catalog_split_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the split column, split count and writer count for every source table in the catalog."""
    return estate.plan_extracts(
        *read_tables(spark, folder, "cat_tables", "cat_columns", "cat_partitions")
    )


def lake_day_column(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each source table in the catalog is partitioned by day in the lake, and on which column."""
    return estate.plan_lake_layouts(
        *read_tables(spark, folder, "cat_tables", "cat_columns", "cat_partitions")
    )


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load settings and estimated duration for every lake table."""
    return estate.plan_loads(read_table(spark, folder, "lake_tables"))


def balance_load_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute each lake namespace's tables across four loaders."""
    return estate.assign_lanes(read_table(spark, folder, "lake_tables"))


def load_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables to load per lake namespace for two requests: nearly all tables, and a short include list."""
    requests = [
        worklists.LoadRequest(
            name="all", exclude=["AuditTrail", "INVOICELINE"], start_after="Carrier"
        ),
        worklists.LoadRequest(
            name="listed",
            include=["Branch", "CARRIER", "InvoiceHead", "InvoiceLine", "ghost"],
            exclude=["carrier"],
            start_after="Carrier",
        ),
    ]
    return worklists.select_requested_tables(
        read_table(spark, folder, "lake_tables"), requests
    )


def resume_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List each source schema's tables in migration order, along with its restart point."""
    return worklists.find_restart_points(
        *read_tables(spark, folder, "cat_tables", "run_results")
    )


def table_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each table to a load wave that respects foreign key dependencies."""
    return dependencies.assign_load_waves(
        *read_tables(spark, folder, "cat_tables", "cat_keys")
    )


def cutover_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups of tables that must cut over to the warehouse together."""
    return dependencies.find_connected_groups(
        *read_tables(spark, folder, "cat_tables", "cat_keys", "cat_partitions")
    )


def cutover_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which table groups are ready for cutover, and the pending tables and rows of the rest."""
    catalog_dfs = read_tables(spark, folder, "cat_tables", "cat_keys", "cat_partitions")
    return dependencies.check_group_readiness(
        *catalog_dfs, reconcile_three_way(spark, folder)
    )


def failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find every table blocked by its own failed migration or by that of an upstream dependency."""
    return dependencies.find_affected_tables(
        *read_tables(spark, folder, "cat_tables", "cat_keys", "run_results")
    )


def recovery_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next command, or the blockers, for each table that failed reconciliation."""
    keys_df = read_table(spark, folder, "cat_keys")
    return recovery.plan_recovery_steps(
        reconcile_three_way(spark, folder), keys_df, preflight_check(spark, folder)
    )
