"""Resume an interrupted load by appending only the rows missing from the warehouse.

Missing rows are recomputed on each run with a distributed join of the two tables. There is no external checkpoint, so
these jobs can themselves be interrupted and rerun without duplicating rows. Existing warehouse rows are left
unchanged; :mod:`tableferry.jobs.repair` handles stale and duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.functions.numbers import floor_div
from tableferry.jobs.loading import TableLoader, LoadResult
from tableferry.operators.joins import anti_join
from tableferry.operators.multisets import count_occurrences, multiset_difference
from tableferry.operators.ordering import with_running_totals
from tableferry.schema.audit import AuditStamp, get_source_columns
from tableferry.scratch import scratch_scope, stage
from tableferry.sources.tables import Table, WritableTable, WriteSettings

SMALL_BATCH_WRITE_SETTINGS = WriteSettings(batch_size=100)
DEFAULT_ROUNDS = 20


@dataclass(frozen=True)
class RoundResult:
    """Result of one round of :func:`resume_by_rounds`: the appended key range and the resulting counts."""

    round_no: int
    first_key: object
    last_key: object
    rows_appended: int
    rows_after: int
    keys_missing: int


def append_missing_keys(
    lake: Table,
    warehouse: WritableTable,
    keys: Sequence[str],
    settings: WriteSettings = SMALL_BATCH_WRITE_SETTINGS,
    stamp: AuditStamp | None = None,
) -> LoadResult:
    """Append every lake row whose key is missing from the warehouse, even if the row counts match.

    Key comparison is null-safe. Rows with a duplicate key are all appended if the key is missing, and all skipped
    if it exists; if that matters, use :func:`top_up_copies`.
    """
    return _resume_load(TableLoader(lake, warehouse, settings, stamp, keys=keys), keys)


def resume_table(
    lake: Table,
    warehouse: WritableTable,
    keys: Sequence[str],
    settings: WriteSettings = SMALL_BATCH_WRITE_SETTINGS,
    stamp: AuditStamp | None = None,
) -> LoadResult:
    """Like :func:`append_missing_keys`, but treat the load as complete if the row counts already match."""
    loader = TableLoader(lake, warehouse, settings, stamp, keys=keys)
    return (
        loader.result("COMPLETE")
        if loader.rows_before == loader.lake_rows
        else _resume_load(loader, keys)
    )


def recover_table(
    lake: Table,
    warehouse: WritableTable,
    keys: Sequence[str],
    settings: WriteSettings = SMALL_BATCH_WRITE_SETTINGS,
    force_truncate: bool = False,
) -> LoadResult:
    """Resume a failed load, or truncate and reload the table if ``force_truncate`` is set.

    A warehouse table with more rows than the lake has duplicate or orphaned rows that appending cannot fix, so it is
    rejected and left unchanged unless truncation is requested. A table with matching row counts is never truncated.
    """
    loader = TableLoader(lake, warehouse, settings, keys=keys)
    if not loader.lake_rows:
        return loader.result("EMPTY", "SUCCESS")
    if loader.rows_before == loader.lake_rows:
        return loader.result("COMPLETE")
    if force_truncate:
        loader.empty_warehouse()
        loader.send_all()
        return loader.result("RELOAD")
    return (
        loader.result("REFUSE", "REFUSED")
        if loader.rows_before > loader.lake_rows
        else _resume_load(loader, keys)
    )


def top_up_copies(
    lake: Table,
    warehouse: WritableTable,
    settings: WriteSettings = SMALL_BATCH_WRITE_SETTINGS,
    stamp: AuditStamp | None = None,
) -> LoadResult:
    """Resume a keyless load by appending rows until each occurs at least as often in the warehouse as in the lake."""
    loader = TableLoader(lake, warehouse, settings, stamp)
    compare_columns = get_source_columns(loader.rows)
    loader.send(multiset_difference(loader.rows, warehouse.read(), compare_columns))
    missing_df = count_occurrences(
        loader.rows, warehouse.read(), compare_columns
    ).filter("first_copies > second_copies")
    return loader.result("RESUME", "SUCCESS" if missing_df.isEmpty() else "PARTIAL")


def resume_by_rounds(
    lake: Table,
    warehouse: WritableTable,
    key: str,
    settings: WriteSettings = SMALL_BATCH_WRITE_SETTINGS,
    rows_per_round: int | None = None,
    max_rounds: int | None = None,
) -> list[RoundResult]:
    """Append rows with missing keys in ascending key order, committing each round before starting the next.

    Each round targets ``rows_per_round`` rows (default: 5% of the lake table). Rows with the same key are loaded in
    the same round; otherwise a restart between rounds would skip that key's remaining rows. ``max_rounds`` stops the
    load early, e.g. at the end of a load window; the next call resumes from the current warehouse state.
    """
    loader = TableLoader(lake, warehouse, settings, keys=[key])
    if not loader.lake_rows:
        return []
    with scratch_scope():
        return list(
            islice(
                _run_rounds(
                    loader,
                    key,
                    rows_per_round or math.ceil(loader.lake_rows / DEFAULT_ROUNDS),
                ),
                max_rounds,
            )
        )


def _resume_load(loader: TableLoader, keys: Sequence[str]) -> LoadResult:
    loader.send(
        anti_join(loader.rows, loader.warehouse.read_by(keys), keys, loader.lake_rows)
    )
    return loader.result("RESUME")


def _run_rounds(
    loader: TableLoader, key: str, rows_per_round: int
) -> Iterator[RoundResult]:
    """Compute the missing rows once, then lazily load one round per iteration and yield its result."""
    key_col = column(key)
    missing_df = anti_join(
        loader.rows, loader.warehouse.read_by([key]), [key], loader.lake_rows
    )
    # Cluster the staged rows by key so each round can skip files outside its key range.
    staged_df = stage(
        missing_df.repartitionByRange(key_col).sortWithinPartitions(key_col)
    )
    round_plans = _plan_rounds(staged_df, key, rows_per_round)

    keys_missing = sum(plan.key_count for plan in round_plans)
    for round_no, plan in enumerate(round_plans, 1):
        in_round = key_col.between(plan.first_key, plan.last_key) | (
            key_col.isNull() & F.lit(plan.has_null)
        )
        rows_before = loader.rows_held
        loader.send(staged_df.filter(in_round))
        keys_missing -= plan.key_count
        yield RoundResult(
            round_no,
            plan.first_key,
            plan.last_key,
            loader.rows_held - rows_before,
            loader.rows_held,
            keys_missing,
        )


def _plan_rounds(missing_df: DataFrame, key: str, rows_per_round: int) -> list[Row]:
    """Return each round's key bounds and key count, in order. A key is assigned to the round of its first row."""
    key_counts_df = missing_df.groupBy(column(key).alias("key")).agg(
        F.count("*").alias("rows")
    )
    running_totals_df = with_running_totals(
        key_counts_df, [], ["key"], {"rows_so_far": F.col("rows")}
    )
    rounds_df = running_totals_df.groupBy(
        floor_div(F.col("rows_so_far") - F.col("rows"), rows_per_round).alias("place")
    ).agg(
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        F.bool_or(F.col("key").isNull()).alias("has_null"),
        F.count("*").alias("key_count"),
    )
    return sorted(rounds_df.collect(), key=lambda plan: plan.place)
