"""Table selection, ordering and restart points for migration runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.functions.names import isin_ignore_case
from tableferry.operators.joins import join_lookup
from tableferry.operators.ordering import with_row_number
from tableferry.schema.inventory import TABLE_ID, base_tables


@dataclass(frozen=True)
class LoadRequest:
    """A selection of tables to load from a namespace. Matching is case-insensitive, and unknown names are ignored.

    Without an ``include`` list all tables are included. ``start_after`` skips the selected tables up to and including
    the named one, in name order. It has no effect if that table is not selected.
    """

    include: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    start_after: str | None = None
    name: str = "load"

    def choose(self, table_names: Iterable[str]) -> list[str]:
        """List one namespace's tables to load, in order, like :func:`select_requested_tables` but without Spark."""
        included = (
            None if self.include is None else {name.lower() for name in self.include}
        )
        excluded = {name.lower() for name in self.exclude}
        selected = [
            name
            for name in sorted(table_names)
            if included is None or name.lower() in included
        ]
        selected = [name for name in selected if name.lower() not in excluded]
        start = next(
            (
                name
                for name in selected
                if self.start_after and name.lower() == self.start_after.lower()
            ),
            None,
        )
        return [name for name in selected if start is None or name > start]

    def covers(self, table_name_col: str) -> Column:
        """Build a predicate that applies the include and exclude lists to a column of table names."""
        is_included = (
            F.lit(True)
            if self.include is None
            else isin_ignore_case(table_name_col, self.include)
        )
        return is_included & ~isin_ignore_case(table_name_col, self.exclude)


def select_requested_tables(
    lake_tables_df: DataFrame, requests: Sequence[LoadRequest]
) -> DataFrame:
    """Select the tables for each request and ``lake_schema``, numbered in name order as ``load_position``."""
    group_cols = ["request", "lake_schema"]
    selected_df = union_all(
        lake_tables_df.filter(request.covers("table_name")).select(
            F.lit(request.name).alias("request"),
            "lake_schema",
            "table_name",
            isin_ignore_case(
                "table_name", [request.start_after] if request.start_after else []
            ).alias("is_start"),
        )
        for request in requests
    )
    start_points_df = (
        selected_df.filter("is_start")
        .groupBy(group_cols)
        .agg(F.min("table_name").alias("start"))
    )
    remaining_df = join_lookup(selected_df, start_points_df, group_cols).filter(
        F.col("start").isNull() | (F.col("table_name") > F.col("start"))
    )
    return with_row_number(
        remaining_df.select(*group_cols, "table_name"),
        group_cols,
        ["table_name"],
        "load_position",
    )


def find_restart_points(tables_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """List each schema's base tables in migration order and find the first that no run has loaded to the warehouse.

    That table is the schema's ``resume_from``. ``will_run`` is true for it and all later tables, even completed ones.
    """
    completed_df = (
        runs_df.filter((F.col("status") == "success") & ~F.col("lake_only"))
        .select(
            F.col("source_schema").alias("table_schema"),
            "table_name",
            F.lit(True).alias("done"),
        )
        .distinct()
    )
    base_tables_df = base_tables(tables_df).select(TABLE_ID)
    pending_df = base_tables_df.join(completed_df, TABLE_ID, "left_anti")
    restart_points_df = pending_df.groupBy("table_schema").agg(
        F.min("table_name").alias("resume_from")
    )
    status_df = join_lookup(base_tables_df, restart_points_df, ["table_schema"]).join(
        completed_df, TABLE_ID, "left"
    )
    return with_row_number(
        status_df, ["table_schema"], ["table_name"], "list_position"
    ).select(
        *TABLE_ID,
        "list_position",
        F.col("done").isNotNull().alias("is_done"),
        "resume_from",
        F.coalesce(F.col("table_name") >= F.col("resume_from"), F.lit(False)).alias(
            "will_run"
        ),
    )
