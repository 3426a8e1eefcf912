"""Build a recovery plan from reconciliation results, choosing the cheapest next job for each incomplete table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.rows import first_matching_label
from tableferry.functions.sizing import RETRY_ROW_LIMIT
from tableferry.schema.inventory import TABLE_ID, primary_keys

# Verdicts that mean the lake table is unreliable and should not be used as a load source.
FAILED_EXTRACT_VERDICTS = ("NOT_EXTRACTED", "LAKE_UNKNOWN", "EXTRACT_DIFFERS")


def plan_recovery_steps(
    reconciliation_df: DataFrame, keys: DataFrame, preflight_df: DataFrame
) -> DataFrame:
    """Choose a ``command`` for each non-OK table reported by :func:`tableferry.reconcile.counts.trace_tables`.

    ``key_columns`` is the table's narrowest primary key, if any, and ``rows_to_move`` is the minimum number of rows
    the command must write or delete. A table with ``blockers`` in ``preflight_df``, the result of
    :func:`tableferry.schema.preflight.check_tables`, gets no command: running one could overwrite another table.
    The low-impact ``append`` is used only for small tables; large ones are loaded in parallel by ``reload``.
    """
    narrowest_key = F.min_by("key_columns", F.struct("key_width", "constraint_name"))
    table_keys_df = (
        primary_keys(keys).groupBy(TABLE_ID).agg(narrowest_key.alias("key_columns"))
    )

    verdict = F.col("verdict")
    has_key = F.col("key_columns").isNotNull()
    loaded_rows = F.zeroifnull("warehouse_rows")
    command = first_matching_label(
        (None, F.col("blockers") != ""),
        ("migrate-table", verdict.isin(*FAILED_EXTRACT_VERDICTS)),
        ("validate", verdict == "WAREHOUSE_UNKNOWN"),
        ("append", (loaded_rows == 0) & (F.col("lake_rows") <= RETRY_ROW_LIMIT)),
        ("reload", loaded_rows == 0),
        ("resume-by-key", (verdict == "LOAD_SHORT") & has_key),
        ("resume-keyless", verdict == "LOAD_SHORT"),
        ("mirror", has_key),
        otherwise="reload",
    )
    rows_to_move = (
        F.when(F.col("command") == "migrate-table", F.col("source_rows"))
        .when(F.col("command") == "validate", 0)
        .when(F.col("command") == "reload", F.col("lake_rows"))
        .when(F.col("command").isNotNull(), F.abs(F.col("lake_rows") - loaded_rows))
    )
    return (
        reconciliation_df.filter(verdict != "OK")
        .join(table_keys_df, TABLE_ID, "left")
        .join(preflight_df.select(*TABLE_ID, "blockers"), TABLE_ID)
        .withColumn("command", command)
        .select(
            *TABLE_ID,
            verdict,
            "command",
            "key_columns",
            rows_to_move.alias("rows_to_move"),
            "blockers",
        )
    )
