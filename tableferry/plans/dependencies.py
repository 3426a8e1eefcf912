"""Foreign key dependency analysis for load order, cutover readiness and failure impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.numbers import sum_or_zero
from tableferry.history.runs import get_latest_results
from tableferry.operators.graphs import (
    connected_components,
    longest_paths,
    nearest_targets,
)
from tableferry.operators.joins import join_lookup
from tableferry.schema.inventory import TABLE_ID, base_tables, tables_with_row_counts
from tableferry.scratch import stage, stage_counted


def foreign_key_edges(tables: DataFrame, keys: DataFrame) -> DataFrame:
    """Return distinct ``(child, parent)`` object ids for foreign keys between different base tables."""
    base = base_tables(tables)
    return (
        keys.select(*TABLE_ID, "ref_schema", "ref_table")
        .distinct()
        .join(base.toDF("child", *TABLE_ID), TABLE_ID)
        .join(
            base.toDF("parent", "ref_schema", "ref_table"), ["ref_schema", "ref_table"]
        )
        .filter(F.col("child") != F.col("parent"))
        .select("child", "parent")
    )


def assign_load_waves(tables: DataFrame, keys: DataFrame) -> DataFrame:
    """Assign each base table a ``wave`` later than those of all the tables it references.

    A table that is on a cycle or depends on one ``is_blocked`` and has no wave: a constraint must be dropped first.
    """
    edges = stage(foreign_key_edges(tables, keys))
    parent_counts = edges.groupBy(F.col("child").alias("object_id")).agg(
        F.count("*").alias("parent_count")
    )
    wave = (
        F.when(F.col("parent_count").isNull(), 0).otherwise(F.col("length")).cast("int")
    )
    return (
        base_tables(tables)
        .join(parent_counts, "object_id", "left")
        .join(
            longest_paths(edges).withColumnRenamed("node", "object_id"),
            "object_id",
            "left",
        )
        .select(
            *TABLE_ID,
            F.zeroifnull("parent_count").alias("parent_count"),
            wave.isNull().alias("is_blocked"),
            wave.alias("wave"),
        )
    )


def find_connected_groups(
    tables: DataFrame, keys: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return each base table with its foreign key group's id (the smallest object id), table count and row count."""
    members, count = stage_counted(_get_group_members(tables, keys, partitions))
    sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_tables"), F.sum("row_count").alias("group_rows")
    )
    return join_lookup(members.drop("row_count"), sizes, ["group_id"], row_count=count)


def check_group_readiness(
    tables: DataFrame, keys: DataFrame, partitions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Report whether each :func:`find_connected_groups` group ``is_ready`` for cutover, with its open tables and rows.

    A table counts as open unless it is marked OK in ``verdicts``, from :func:`tableferry.reconcile.counts.trace_tables`.
    """
    is_open = ~F.col("verdict").eqNullSafe("OK")
    return (
        _get_group_members(tables, keys, partitions)
        .join(verdicts, TABLE_ID, "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_tables"),
            F.count_if(is_open).alias("open_tables"),
            sum_or_zero(F.when(is_open, F.col("row_count"))).alias("open_rows"),
        )
        .withColumn("is_ready", F.col("open_tables") == 0)
    )


def find_affected_tables(
    tables: DataFrame, keys: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return tables whose latest migration failed and all their dependents, with ``hops`` to the nearest failure."""
    base = base_tables(tables).withColumnRenamed("object_id", "node")
    failed = (
        get_latest_results(runs)
        .filter(F.col("status") == "failed")
        .withColumnRenamed("source_schema", "table_schema")
    )
    failed_nodes = base.join(failed, TABLE_ID, "left_semi").select("node")
    return base.join(
        nearest_targets(foreign_key_edges(tables, keys), failed_nodes), "node"
    ).select(
        *TABLE_ID,
        F.col("length").cast("int").alias("hops"),
        F.col("target").alias("cause_object_id"),
    )


def _get_group_members(
    tables: DataFrame, keys: DataFrame, partitions: DataFrame
) -> DataFrame:
    components = connected_components(
        foreign_key_edges(tables, keys)
    ).withColumnRenamed("node", "object_id")
    members = tables_with_row_counts(tables, partitions).join(
        components, "object_id", "left"
    )
    return members.select(
        *TABLE_ID, F.coalesce("component", "object_id").alias("group_id"), "row_count"
    )
