"""Table-level reconciliation: find tables missing from the lake and rank row count discrepancies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import run_concurrently
from tableferry.functions.names import LAKE_SUFFIX, lake_namespace_col
from tableferry.functions.rows import first_matching_label
from tableferry.operators.ordering import with_row_number
from tableferry.reconcile.counts import MISSING_STATUSES, Reconciliation
from tableferry.schema.inventory import TABLE_ID
from tableferry.scratch import stage
from tableferry.sources.tables import Table


@dataclass(frozen=True)
class CountCheck:
    """Exact source and warehouse row counts for one table."""

    table_name: str
    source_rows: int
    warehouse_rows: int

    @property
    def difference(self) -> int:
        return abs(self.source_rows - self.warehouse_rows)

    @property
    def is_valid(self) -> bool:
        return self.difference == 0


def check_counts(source: Table, warehouse: Table) -> CountCheck:
    """Count a migrated table's rows in the source and the warehouse concurrently."""
    return CountCheck(
        source.name,
        *run_concurrently(
            source.spark, lambda table: table.count(), [source, warehouse]
        ),
    )


class LakeCoverage:
    """Comparison of source tables (``table_schema``, ``table_name``) with lake tables, ignoring row counts."""

    def __init__(self, source: DataFrame, lake: DataFrame) -> None:
        expected_df = source.select(
            *TABLE_ID,
            lake_namespace_col("table_schema").alias("lake_schema"),
            F.lower("table_name").alias("lake_table"),
        )
        actual_df = lake.filter(F.col("lake_schema").endswith(LAKE_SUFFIX)).select(
            "lake_schema",
            F.col("table_name").alias("lake_table"),
            F.lit(True).alias("in_lake"),
        )
        finding = first_matching_label(
            ("MISSING", F.col("in_lake").isNull()),
            ("EXTRA", F.col("table_name").isNull()),
        )
        joined_df = expected_df.join(actual_df, ["lake_schema", "lake_table"], "full")
        self._matched = stage(joined_df.withColumn("finding", finding))

    def findings(self) -> DataFrame:
        """Return MISSING tables under their source names and EXTRA tables under their lake names."""
        return self._matched.filter(F.col("finding").isNotNull()).select(
            "finding",
            F.coalesce("table_schema", "lake_schema").alias("schema_name"),
            F.coalesce("table_name", "lake_table").alias("table_name"),
        )

    def totals(self) -> dict[str, int]:
        """Return the counts of source, lake, missing and extra tables."""
        totals_df = self._matched.select(
            F.count("table_name").alias("source"),
            F.count_distinct("in_lake", "lake_schema", "lake_table").alias("lake"),
            F.count_if(F.col("finding") == "MISSING").alias("missing"),
            F.count_if(F.col("finding") == "EXTRA").alias("extra"),
        )
        return totals_df.first().asDict()

    def save_missing(self, folder: str) -> None:
        """Write the missing tables to a new folder as text, one ``schema.table`` per line."""
        missing_df = self._matched.filter(F.col("in_lake").isNull())
        missing_df.select(
            F.concat_ws(".", *TABLE_ID).alias("name")
        ).sortWithinPartitions("name").write.text(folder)


def rank_issues(reconciliation: Reconciliation) -> DataFrame:
    """Rank MISSING and MISMATCH tables by descending ``rows_off`` within each schema and issue type."""
    expected_rows_col = f"{reconciliation.first}_rows"
    issue = first_matching_label(
        ("MISSING", F.col("status").isin(*MISSING_STATUSES)),
        ("MISMATCH", F.col("status") == "MISMATCH"),
    )
    issues_df = reconciliation.compared.select(
        *TABLE_ID,
        issue.alias("issue"),
        expected_rows_col,
        F.coalesce(F.abs("diff"), expected_rows_col).alias("rows_off"),
    ).filter(F.col("issue").isNotNull())
    return with_row_number(
        issues_df,
        ["table_schema", "issue"],
        [F.desc("rows_off"), "table_name"],
        "issue_rank",
    )
