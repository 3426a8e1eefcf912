"""Analyze a warehouse table's load history from its audit timestamps. Rows with a null timestamp count as one load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.functions.names import columns
from tableferry.functions.rows import first_matching_label
from tableferry.operators.joins import join_lookup
from tableferry.operators.ordering import with_running_totals
from tableferry.schema.audit import MIGRATED_AT, get_source_columns
from tableferry.scratch import stage


def find_duplicate_keys(warehouse_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count as ``copies``. Only the key columns are read."""
    return (
        warehouse_df.groupBy(columns(keys))
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def classify_duplicates(warehouse_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``copies``, distinct ``loads`` and row ``versions`` of each duplicate key, and classify the ``cause``.

    CHANGED_ROW: the copies differ. REPEATED_LOAD: several loads wrote the same row. REPEATED_BATCH: one load did.
    Duplicates are usually rare, so the table is filtered to the duplicate keys before full rows are compared.
    """
    duplicate_keys_df = stage(find_duplicate_keys(warehouse_df, keys))
    cause = first_matching_label(
        ("CHANGED_ROW", F.col("versions") > 1),
        ("REPEATED_LOAD", F.col("loads") > 1),
        otherwise="REPEATED_BATCH",
    )
    return (
        join_lookup(
            warehouse_df, duplicate_keys_df, keys, "left_semi", match_nulls=True
        )
        .groupBy(columns(keys))
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(MIGRATED_AT)).alias("loads"),
            F.count_distinct(
                F.struct(*columns(get_source_columns(warehouse_df)))
            ).alias("versions"),
        )
        .withColumn("cause", cause)
    )


def trace_loads(warehouse_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """List loads chronologically with their counts of rows, distinct keys, new keys and cumulative keys."""
    key_loads_df = warehouse_df.groupBy(*columns(keys), MIGRATED_AT).agg(
        F.count("*").alias("_rows")
    )
    # Use a struct so that a null timestamp sorts first; a plain min would ignore it.
    first_loads_df = key_loads_df.groupBy(columns(keys)).agg(
        F.min(F.struct(MIGRATED_AT, "_rows"))[MIGRATED_AT].alias(MIGRATED_AT)
    )
    loads_df = (
        union_all([key_loads_df, first_loads_df])
        .groupBy(MIGRATED_AT)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count("_rows").alias("loaded_keys"),
            F.count_if(F.col("_rows").isNull()).alias("new_keys"),
        )
        .withColumn("wasted_rows", F.col("row_count") - F.col("new_keys"))
    )
    numbered_df = with_running_totals(
        loads_df,
        [],
        [MIGRATED_AT],
        {"load_no": F.lit(1), "keys_so_far": F.col("new_keys")},
    )
    return numbered_df.select("load_no", *loads_df.columns, "keys_so_far")
