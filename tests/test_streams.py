"""Streaming tests covering late and duplicate rows, a restart after each input batch, and batch replay."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tableferry.errors import RequestError
from tableferry.schema.audit import utc_now
from tableferry.sources.snapshot import COLUMNS
from tableferry.sources.working_copy import WorkingCopy
from tableferry.streaming import loads, monitors
from tableferry.streaming.feeds import StreamConfig, read_parquet_stream
from tests.snapshots import DST_GAP_TIMESTAMP
from tests.support import assert_same_rows, create_df


class FileStreamSource:
    """A Parquet input folder that tests append rows to, and the stream that reads from it."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.columns = schema
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def deliver(self, *rows: tuple) -> None:
        create_df(self.spark, self.columns, rows).write.mode("append").parquet(
            self.folder
        )


def run_and_replay(start_query, tmp_path: Path) -> None:
    """Process the available input, then replay the last batch as if the query had crashed just before committing it."""
    config = StreamConfig(str(tmp_path / "progress"))
    start_query(config).awaitTermination()
    commits_dir = tmp_path / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for commit_file in commits_dir.iterdir():
        if commit_file.name.strip(".").split(".")[0] == str(last_batch_id):
            commit_file.unlink()
    replay = start_query(config)
    replay.awaitTermination()
    assert (
        replay.recentProgress[0].batchId == last_batch_id
        and "addBatch" in replay.recentProgress[0].durationMs
    )


def result(
    table: str, status: str, offset_minutes: int, row_count: int | None = None
) -> tuple:
    started_at = DST_GAP_TIMESTAMP + timedelta(minutes=offset_minutes)
    return (
        1,
        "dbo",
        table,
        False,
        status,
        1,
        None,
        row_count,
        1,
        started_at,
        None if status == "pending" else started_at,
    )


def test_lake_ingest_writes_each_row_exactly_once_to_its_date_partition(
    spark, tmp_path
):
    source = FileStreamSource(
        spark, tmp_path / "in", "Who string, Logged_Time timestamp_ntz"
    )
    table = WorkingCopy(spark).table("finance_glue", "log")
    started_at = utc_now() - timedelta(seconds=1)
    expected = []
    for rows in (
        [("ann", DST_GAP_TIMESTAMP)] * 2,
        [("ann", DST_GAP_TIMESTAMP), ("late", datetime(1999, 1, 1)), (None, None)],
    ):
        source.deliver(*rows)
        run_and_replay(
            lambda config: loads.ingest_to_lake(source.stream, table, "erp", config),
            tmp_path,
        )
        expected += [
            (user, logged_at, "erp", logged_at and logged_at.date())
            for user, logged_at in rows
        ]
        assert_same_rows(table.read_with_day().drop("migrated_at"), expected)
    assert all(
        started_at <= datetime.fromisoformat(row.migrated_at) <= utc_now()
        for row in table.read().collect()
    )


def test_lake_ingest_rejects_different_checkpoint_for_same_table(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "at timestamp_ntz")
    table = WorkingCopy(spark).table("finance_glue", "log")
    source.deliver((DST_GAP_TIMESTAMP,))
    loads.ingest_to_lake(
        source.stream, table, "erp", StreamConfig(str(tmp_path / "own"))
    ).awaitTermination()
    with pytest.raises(RequestError, match="checkpoint"):
        loads.ingest_to_lake(
            source.stream, table, "erp", StreamConfig(str(tmp_path / "other"))
        )


def test_upsert_does_not_read_or_rewrite_unaffected_key_ranges(spark, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "id bigint, created_at int, updated_at int, migrated_at string",
    )
    table = WorkingCopy(spark).table("finance", "lines")
    config = StreamConfig(str(tmp_path / "progress"))
    source.deliver(*((key, 1, None, "a") for key in (0, 10, 20)))
    loads.upsert_latest_records(
        source.stream, table, "id", config, keys_per_range=10
    ).awaitTermination()

    (unaffected_file,) = [
        path for path in table.read().inputFiles() if "ferry_key_range=1" in path
    ]
    # Corrupt the file so that any attempt to read it fails.
    Path(urlparse(unaffected_file).path).write_text("junk")
    source.deliver((0, 1, 2, "b"), (20, 1, 2, "b"))
    loads.upsert_latest_records(
        source.stream, table, "id", config, keys_per_range=10
    ).awaitTermination()
    assert unaffected_file in table.read().inputFiles()
    assert_same_rows(
        table.read_near(create_df(spark, "id bigint", [(0,), (20,)])),
        [(0, 1, 2, "b"), (20, 1, 2, "b")],
    )


def test_job_progress_counts_duplicate_result_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", COLUMNS["run_results"])
    table = WorkingCopy(spark).table("ops", "progress")
    catalogue_df = create_df(
        spark,
        COLUMNS["cat_tables"],
        [(n, "dbo", name, "BASE TABLE") for n, name in enumerate("abc")],
    )
    duplicate = result("b", "success", 5)
    for rows, expected in (
        ([duplicate], (1, 0, 3, 33, "b", "success")),
        (
            [duplicate, result("a", "failed", 0), result("c", "pending", 5)],
            (1, 1, 3, 33, "c", "pending"),
        ),
    ):
        source.deliver(*rows)
        run_and_replay(
            lambda config: monitors.monitor_job_progress(
                source.stream, catalogue_df, table, config
            ),
            tmp_path,
        )
        assert_same_rows(table.read(), [(1, "dbo", *expected)])


def test_pending_key_is_removed_once_loaded_into_warehouse(spark, tmp_path):
    source, target = (
        FileStreamSource(spark, tmp_path / side, "id bigint")
        for side in ("source", "warehouse")
    )
    table = WorkingCopy(spark).table("ops", "unpaired")
    for source_keys, target_keys, expected in (
        ([1, 2], [2, 3], [(1, True, 0, "PENDING"), (3, False, 1, "UNEXPECTED")]),
        ([3], [1, 2], [(2, True, 2, "REPEATED")]),
    ):
        source.deliver(*zip(source_keys))
        target.deliver(*zip(target_keys))
        run_and_replay(
            partial(
                monitors.watch_unpaired_keys, source.stream, target.stream, "id", table
            ),
            tmp_path,
        )
        assert_same_rows(table.read(), expected)
