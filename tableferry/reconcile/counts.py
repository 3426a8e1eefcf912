"""Reconcile the row counts of all tables across the source, lake and warehouse.

The functions take one DataFrame of counts per store:

* ``source_df``: ``table_schema``, ``table_name``, ``row_count``, from storage statistics or an exact count;
* ``lake_df``: ``lake_schema``, ``table_name``, ``row_count``;
* ``warehouse_df``: ``table_schema``, ``table_name``, ``table_rows``.

A null count means unknown. Source table S.T maps to its lowercase name in the lake namespace for S, and to S.T in
the warehouse, matched case-insensitively.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import VerificationError
from tableferry.functions.names import LAKE_SUFFIX, isin_ignore_case, lake_namespace_col
from tableferry.functions.numbers import percent, sum_or_zero
from tableferry.functions.rows import first_matching_label
from tableferry.functions.sizing import RETRY_ROW_LIMIT, retry_class_col
from tableferry.schema.inventory import TABLE_ID

MATCHING_STATUSES = ("MATCH", "EMPTY")
MISSING_STATUSES = ("NOT_IN_LAKE", "NOT_IN_WAREHOUSE", "MISSING_DATA")

# Expected best-case and worst-case throughput of a resumed load, in rows per minute.
RESUME_RATES = (10_000, 5_000)

# All stores are joined on the lake namespace and table name.
_LAKE_JOIN_KEYS = ["lake_schema", "lake_table"]


@dataclass(frozen=True)
class Scope:
    """The tables to compare, matched case-insensitively, and whether to also report those whose counts match."""

    schema: str | None = None
    tables: Sequence[str] | None = None
    show_matches: bool = False

    def narrow(self, counts_df: DataFrame) -> DataFrame:
        """Filter source or warehouse counts to the tables in scope."""
        if self.schema is not None:
            counts_df = counts_df.filter(
                isin_ignore_case("table_schema", [self.schema])
            )
        return (
            counts_df
            if self.tables is None
            else counts_df.filter(isin_ignore_case("table_name", self.tables))
        )


@dataclass(frozen=True)
class Reconciliation:
    """A comparison of the stores ``first`` and ``second``, with a ``status`` for every table in ``compared``."""

    compared: DataFrame
    first: str
    second: str
    show_matches: bool

    def tables(self) -> DataFrame:
        """Return the tables with discrepancies, or all tables if ``show_matches`` is set."""
        return (
            self.compared
            if self.show_matches
            else self.compared.filter(~F.col("status").isin(*MATCHING_STATUSES))
        )

    def worst_first(self) -> DataFrame:
        """Return :meth:`tables` sorted by the number of affected rows, descending."""
        affected_rows = F.coalesce(
            F.abs("diff"), f"{self.first}_rows", f"{self.second}_rows"
        )
        return self.tables().orderBy(affected_rows.desc(), *TABLE_ID)

    def summary(self, *group_cols: Column | str) -> DataFrame:
        """Summarize table counts by status, row totals per store and the success rate, overall or per group.

        Tables found only in the second store count as ``extra`` and affect neither the totals nor ``has_issues``.
        Tables that are empty on both sides or could not be counted are excluded from the success rate.
        """
        status = F.col("status")
        is_expected = status != "EXTRA"
        totals = [
            sum_or_zero(F.when(is_expected, F.col(f"{side}_rows"))).alias(
                f"{side}_total"
            )
            for side in (self.first, self.second)
        ]
        summary_df = self.compared.groupBy(*group_cols).agg(
            F.count_if(is_expected).alias("checked"),
            F.count_if(status == "MATCH").alias("matches"),
            F.count_if(status == "EMPTY").alias("both_empty"),
            F.count_if(status == "MISMATCH").alias("mismatches"),
            F.count_if(status.isin(*MISSING_STATUSES)).alias("missing"),
            F.count_if(status == "ERROR").alias("errors"),
            F.count_if(~is_expected).alias("extra"),
            *totals,
        )
        failed_count = F.col("mismatches") + F.col("missing")
        return summary_df.withColumns(
            {
                "diff": F.col(f"{self.first}_total") - F.col(f"{self.second}_total"),
                "success_pct": percent(
                    F.col("matches"), F.col("matches") + failed_count
                ),
                "has_issues": failed_count + F.col("errors") > 0,
            }
        )

    def require_agreement(self) -> None:
        """Raise :class:`VerificationError` if any table is mismatched, missing or could not be counted."""
        summary = self.summary().first()
        if summary.has_issues:
            raise VerificationError(
                f"{self.first} and {self.second} differ: {summary.asDict()}"
            )


def compare_source_lake(
    source_df: DataFrame, lake_df: DataFrame, scope: Scope = Scope()
) -> Reconciliation:
    """Compare each source table with its lake table, giving NOT_IN_LAKE, ERROR, EMPTY, MATCH or MISMATCH."""
    source_rows = F.col("source_rows")
    lake_rows = F.col("lake_rows")
    status = first_matching_label(
        ("NOT_IN_LAKE", F.col("in_lake").isNull()),
        otherwise=_count_status(source_rows, lake_rows),
    )
    comparison_df = _prepare_source_counts(scope.narrow(source_df)).join(
        _lake(lake_df), _LAKE_JOIN_KEYS, "left"
    )
    comparison_df = comparison_df.select(
        *TABLE_ID,
        source_rows,
        lake_rows,
        (source_rows - lake_rows).alias("diff"),
        status.alias("status"),
    )
    return Reconciliation(comparison_df, "source", "lake", scope.show_matches)


def compare_lake_warehouse(
    lake_df: DataFrame,
    warehouse_df: DataFrame,
    scope: Scope = Scope(),
    include_unloaded: bool = True,
) -> Reconciliation:
    """Compare every case variant of each warehouse table with its lake table. MISSING_DATA marks an empty load.

    ``include_unloaded`` adds the lake tables that are NOT_IN_WAREHOUSE, with lowercase names.
    """
    lake_rows = F.col("lake_rows")
    warehouse_rows = F.col("table_rows")
    status = first_matching_label(
        ("MISSING_DATA", (warehouse_rows == 0) & (lake_rows > 0)),
        otherwise=_count_status(lake_rows, warehouse_rows),
    )
    keyed_warehouse_df = _with_lake_join_keys(scope.narrow(warehouse_df))
    comparison_df = keyed_warehouse_df.join(
        _lake(lake_df), _LAKE_JOIN_KEYS, "left"
    ).withColumn("status", status)
    if include_unloaded:
        schema = F.left("lake_schema", F.length("lake_schema") - len(LAKE_SUFFIX))
        unloaded_cols = {
            "table_schema": schema,
            "table_name": F.col("lake_table"),
            "status": F.lit("NOT_IN_WAREHOUSE"),
        }
        unloaded_df = (
            _lake(lake_df)
            .filter(F.col("lake_schema").endswith(LAKE_SUFFIX))
            .join(keyed_warehouse_df, _LAKE_JOIN_KEYS, "left_anti")
        )
        comparison_df = comparison_df.unionByName(
            scope.narrow(unloaded_df.withColumns(unloaded_cols)),
            allowMissingColumns=True,
        )
    comparison_df = comparison_df.select(
        *TABLE_ID,
        lake_rows,
        warehouse_rows.alias("warehouse_rows"),
        (lake_rows - warehouse_rows).alias("diff"),
        "status",
    )
    return Reconciliation(comparison_df, "lake", "warehouse", scope.show_matches)


def compare_source_warehouse(
    source_df: DataFrame, warehouse_df: DataFrame, scope: Scope = Scope()
) -> Reconciliation:
    """Compare source and warehouse tables, reporting warehouse-only tables as EXTRA with lowercase names."""
    source_rows = F.col("source_rows")
    warehouse_rows = F.col("warehouse_rows")
    diff = source_rows - warehouse_rows
    status = first_matching_label(
        ("EXTRA", F.col("table_name").isNull()),
        ("NOT_IN_WAREHOUSE", F.col("warehouse_schema").isNull()),
        otherwise=_count_status(source_rows, warehouse_rows),
    )
    comparison_df = _prepare_source_counts(scope.narrow(source_df)).join(
        _prepare_warehouse_counts(scope.narrow(warehouse_df)), _LAKE_JOIN_KEYS, "full"
    )
    comparison_df = comparison_df.select(
        F.coalesce("table_schema", "warehouse_schema").alias("table_schema"),
        F.coalesce("table_name", "lake_table").alias("table_name"),
        source_rows,
        warehouse_rows,
        diff.alias("diff"),
        F.when(source_rows > 0, percent(diff, source_rows))
        .when(diff.isNotNull(), 0.0)
        .alias("pct_diff"),
        status.alias("status"),
    )
    return Reconciliation(comparison_df, "source", "warehouse", scope.show_matches)


def trace_tables(
    source_df: DataFrame, lake_df: DataFrame, warehouse_df: DataFrame
) -> DataFrame:
    """Return each source table's row count in all three stores, with a ``verdict`` naming the first failed stage."""
    source_rows = F.col("source_rows")
    lake_rows = F.col("lake_rows")
    warehouse_rows = F.col("warehouse_rows")
    verdict = first_matching_label(
        ("NOT_EXTRACTED", F.col("in_lake").isNull()),
        ("LAKE_UNKNOWN", lake_rows.isNull()),
        ("EXTRACT_DIFFERS", ~lake_rows.eqNullSafe(source_rows)),
        ("NOT_LOADED", F.col("warehouse_schema").isNull()),
        ("WAREHOUSE_UNKNOWN", warehouse_rows.isNull()),
        ("LOAD_SHORT", warehouse_rows < lake_rows),
        ("LOAD_SURPLUS", warehouse_rows > lake_rows),
        otherwise="OK",
    )
    joined_df = (
        _prepare_source_counts(source_df)
        .join(_lake(lake_df), _LAKE_JOIN_KEYS, "left")
        .join(_prepare_warehouse_counts(warehouse_df), _LAKE_JOIN_KEYS, "left")
    )
    return joined_df.select(
        *TABLE_ID, source_rows, lake_rows, warehouse_rows, verdict.alias("verdict")
    )


def find_empty_loads(
    lake_df: DataFrame, warehouse_df: DataFrame, row_limit: int = RETRY_ROW_LIMIT
) -> DataFrame:
    """Find non-empty lake tables whose warehouse table exists but is empty, and classify them by size for retry."""
    empty_loads_df = (
        _lake(lake_df)
        .join(_prepare_warehouse_counts(warehouse_df), _LAKE_JOIN_KEYS)
        .filter("lake_rows > 0 AND warehouse_rows = 0")
    )
    return empty_loads_df.select(
        "lake_schema",
        F.col("lake_table").alias("table_name"),
        "lake_rows",
        retry_class_col(F.col("lake_rows"), row_limit).alias("size_class"),
    )


def compute_load_progress(lake_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Compute the load progress and estimated minutes remaining for each non-empty lake table."""
    total_rows = F.col("lake_rows")
    loaded_rows = F.when(F.col("warehouse_schema").isNull(), 0).otherwise(
        F.col("warehouse_rows")
    )
    missing_rows = total_rows - loaded_rows
    rows_to_load = F.when(missing_rows < 0, 0).otherwise(missing_rows)
    state = first_matching_label(
        ("UNKNOWN", loaded_rows.isNull()),
        ("NOT_STARTED", loaded_rows == 0),
        ("COMPLETE", missing_rows == 0),
        ("SURPLUS", missing_rows < 0),
        otherwise="PARTIAL",
    )
    max_rate, min_rate = RESUME_RATES
    return (
        _lake(lake_df)
        .filter(F.col("lake_schema").endswith(LAKE_SUFFIX) & (total_rows > 0))
        .join(_prepare_warehouse_counts(warehouse_df), _LAKE_JOIN_KEYS, "left")
        .select(
            "lake_schema",
            F.col("lake_table").alias("table_name"),
            total_rows,
            loaded_rows.alias("loaded_rows"),
            missing_rows.alias("missing_rows"),
            percent(loaded_rows, total_rows).alias("pct_complete"),
            state.alias("load_state"),
            (rows_to_load / max_rate).alias("min_minutes"),
            (rows_to_load / min_rate).alias("max_minutes"),
        )
    )


def _count_status(left_count: Column, right_count: Column) -> Column:
    return first_matching_label(
        ("ERROR", left_count.isNull() | right_count.isNull()),
        ("EMPTY", (left_count == 0) & (right_count == 0)),
        ("MATCH", left_count == right_count),
        otherwise="MISMATCH",
    )


def _with_lake_join_keys(tables_df: DataFrame) -> DataFrame:
    return tables_df.withColumns(
        {
            "lake_schema": lake_namespace_col("table_schema"),
            "lake_table": F.lower("table_name"),
        }
    )


def _prepare_source_counts(source_df: DataFrame) -> DataFrame:
    return _with_lake_join_keys(
        source_df.select(*TABLE_ID, F.col("row_count").alias("source_rows"))
    )


def _lake(lake_df: DataFrame) -> DataFrame:
    return lake_df.select(
        "lake_schema",
        F.col("table_name").alias("lake_table"),
        F.col("row_count").alias("lake_rows"),
        F.lit(True).alias("in_lake"),
    )


def _prepare_warehouse_counts(warehouse_df: DataFrame) -> DataFrame:
    """Deduplicate by lake join key. Among names that differ only in case, keep the last in code point order."""
    deduplicated_df = (
        _with_lake_join_keys(warehouse_df)
        .groupBy(_LAKE_JOIN_KEYS)
        .agg(F.max(F.struct(*TABLE_ID, "table_rows")).alias("last"))
    )
    return deduplicated_df.select(
        *_LAKE_JOIN_KEYS,
        F.lower("last.table_schema").alias("warehouse_schema"),
        F.col("last.table_rows").alias("warehouse_rows"),
    )
