"""Tests for Spark catalog tables and the lake partitioning rules built on them."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import NameClashError, RequestError, UnknownTableError
from tableferry.sources.catalog import CatalogStore
from tableferry.sources.lake import choose_day_column, scan_days, write_lake_table
from tableferry.sources.queries import compact_lake_table
from tableferry.sources.tables import PartitionSpec
from tableferry.sources.working_copy import WorkingCopy
from tests.support import assert_same_rows, create_df, fetch_sql_rows

COLUMNS = "id bigint, day date, note string"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS = [(1, MONDAY, "a"), (2, MONDAY, ""), (3, TUESDAY, None), (4, None, "d")]


@pytest.fixture
def store(spark):
    return WorkingCopy(spark)


@pytest.fixture
def by_day(spark, store):
    table = store.table("sales", "orders")
    table.replace(create_df(spark, COLUMNS, ROWS), PartitionSpec("day"))
    return table


@pytest.mark.parametrize(
    "name",
    ["Order Lines", "a.b", "Écluse", "_staged_x", "_x0020_", "_x0020 ", "1`\U0001f4e6"],
)
def test_names_are_lowercased_and_preserve_special_characters(spark, store, name):
    store.table(name, name).replace(create_df(spark, "`a b.c` int", [(1,)]))
    assert store.list_tables(name.upper()) == [name.lower()]
    assert_same_rows(store.table(name.upper(), name.upper()).read(), [(1,)])


def test_missing_schemas_and_tables(store):
    assert store.list_tables("nowhere") == []
    assert not store.table("nowhere", "nothing").exists()
    with pytest.raises(UnknownTableError):
        store.table("nowhere", "nothing").read()


def test_replace_overwrites_rows_partitions_and_schema(spark, by_day):
    by_day.replace(
        create_df(spark, "other int, at date", [(7, TUESDAY)]), PartitionSpec("at")
    )
    assert_same_rows(by_day.read(), [(7, TUESDAY)])
    assert by_day.read().columns == ["other", "at"]
    assert by_day.stored_days() == ["2025-03-04"]
    assert len(by_day.superseded_folders()) == 1


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, by_day, write):
    failing_expr = F.when(F.col("id") < 99, "fine").otherwise(F.raise_error("broken"))
    df = spark.range(100, numPartitions=4).select(
        "id", F.lit(MONDAY).alias("day"), failing_expr.alias("note")
    )
    with pytest.raises(PySparkException, match="broken"):
        getattr(by_day, write)(df)
    assert_same_rows(by_day.read(), ROWS)


def test_replace_interrupted_between_renames_loses_no_data(
    spark, store, by_day, monkeypatch
):
    original_sql = spark.sql

    def interrupt_before_second_rename(statement):
        if statement.endswith(f"RENAME TO {by_day.identifier}"):
            raise KeyboardInterrupt
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "sql", interrupt_before_second_rename)
        by_day.truncate()

    recovered_table = store.table("sales", "orders")
    assert store.list_tables("sales") == ["orders"]
    recovered_table.append(create_df(spark, COLUMNS, ROWS))
    assert_same_rows(recovered_table.read(), ROWS * 2)
    recovered_table.truncate()
    assert (recovered_table.count(), recovered_table.layout()) == (
        0,
        PartitionSpec("day"),
    )


@pytest.mark.parametrize(
    ("key_column", "keys", "kept"),
    [
        ("day date", [(MONDAY,), (None,)], ROWS[2:3]),
        ("id bigint", [(1,), (4,), (99,)], ROWS[1:3]),
    ],
)
def test_replace_matching_does_not_rewrite_unaffected_partitions(
    spark, by_day, key_column, keys, kept
):
    (untouched_file,) = [
        path for path in by_day.read().inputFiles() if "2025-03-04" in path
    ]
    by_day.replace_matching(
        create_df(spark, key_column, keys),
        create_df(spark, COLUMNS, [(1, MONDAY, "new")]),
    )
    assert_same_rows(by_day.read(), [*kept, (1, MONDAY, "new")])
    assert untouched_file in by_day.read().inputFiles()


@pytest.mark.parametrize("survived_statements", range(5))
def test_replace_matching_is_atomic_when_interrupted(
    spark, by_day, monkeypatch, survived_statements
):
    original_sql = spark.sql
    remaining_alters = iter(range(survived_statements))

    def interrupt_after_alter_limit(statement):
        if statement.startswith("ALTER") and next(remaining_alters, None) is None:
            raise KeyboardInterrupt
        return original_sql(statement)

    keys_df = create_df(spark, "id bigint", [(1,)])
    new_rows = [(1, MONDAY, "new")]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "sql", interrupt_after_alter_limit)
        by_day.replace_matching(keys_df, create_df(spark, COLUMNS, new_rows))
    assert_same_rows(
        by_day.read(), ROWS if survived_statements < 3 else new_rows + ROWS[1:]
    )
    by_day.replace_matching(keys_df, create_df(spark, COLUMNS, new_rows))
    assert_same_rows(
        spark.table(by_day.identifier).select("id", "day", "note"), new_rows + ROWS[1:]
    )


@pytest.mark.parametrize("written_by_this_store", [True, False])
def test_compaction_merges_small_files_and_deletes_only_files_owned_by_store(
    spark, store, by_day, written_by_this_store
):
    by_day.append(create_df(spark, COLUMNS, [ROWS[0], ROWS[3]]))
    (untouched_file,) = [
        path for path in by_day.read().inputFiles() if "2025-03-04" in path
    ]
    table = (
        store
        if written_by_this_store
        else CatalogStore(spark, store.root, store.prefix)
    ).table("sales", "orders")
    assert [table.compact(file_bytes=1), table.compact(), table.compact()] == [0, 2, 0]
    assert_same_rows(table.read(), [*ROWS, ROWS[0], ROWS[3]])
    assert (
        untouched_file in table.read().inputFiles()
        and len(table.read().inputFiles()) == 3
    )
    files_on_disk = list(Path(unquote(urlparse(table.folder).path)).rglob("*.parquet"))
    assert len(files_on_disk) == (3 if written_by_this_store else 7)


def test_compaction_dry_run_preserves_totals_with_one_file_per_partition(
    spark, snapshot
):
    compacted_df = compact_lake_table(spark, snapshot).filter(
        "files_before >= loads AND bytes_before > 0 AND files_after = 1"
    )
    totals_sql = "posting_date, count(*), count(DISTINCT [migrated_at]), coalesce(sum(amount), 0)"
    assert_same_rows(
        compacted_df.select(compacted_df.columns[:4]),
        fetch_sql_rows(snapshot, f"SELECT {totals_sql} FROM wh_ledger GROUP BY 1"),
    )


def test_writes_resolve_columns_by_name_and_reject_incompatible_schemas(spark, store):
    table = store.table("sales", "orders")
    table.create(StructType.fromDDL("id bigint, note string, migrated_at string"))
    table.append(create_df(spark, "NOTE string, Id int", [("a", 1)]))
    assert_same_rows(table.read(), [(1, "a", None)])
    for schema_ddl in ("id int, note string, added int", "id int"):
        with pytest.raises(RequestError, match="do not fit"):
            table.append(create_df(spark, schema_ddl, []))
    with pytest.raises(NameClashError):
        table.replace(create_df(spark, "Ferry_Load int", []))


def test_working_copy_retains_initial_rows_until_replaced(spark, store):
    table = store.adopt("sales", "orders", create_df(spark, COLUMNS, ROWS))
    table.append(create_df(spark, COLUMNS, [(5, None, "e"), (6, None, "f")]))
    table.replace_matching(create_df(spark, "id bigint", [(5,)]))
    assert_same_rows(
        table.read_with_novelty("new"),
        [*((*row, False) for row in ROWS), (6, None, "f", True)],
    )
    table.replace_matching(create_df(spark, "id bigint", [(1,)]))
    assert_same_rows(store.table("Sales", "ORDERS").read(), [*ROWS[1:], (6, None, "f")])


@pytest.mark.parametrize(
    ("columns", "chosen"),
    [
        ("due date, LastUpdated timestamp_ntz, created timestamp", "LastUpdated"),
        ("create_user string, shipped timestamp, due date", "shipped"),
        ("date_text string", None),
    ],
)
def test_selects_date_partition_column(spark, columns, chosen):
    assert choose_day_column(StructType.fromDDL(columns)) == chosen


@pytest.mark.parametrize(
    ("row_count", "day_column"), [(1000, None), (1001, "logged_time")]
)
def test_scan_days_prunes_partitions_outside_date_range(
    spark, store, row_count, day_column
):
    timestamps = [
        datetime(2025, 3, 1) + timedelta(minutes=10 * step) for step in range(row_count)
    ]
    table = store.table("logs", "activity")
    assert (
        write_lake_table(
            table, create_df(spark, "logged_time timestamp_ntz", zip(timestamps))
        )
        == day_column
    )

    # Corrupt the files in out-of-range partitions so the scan fails if it reads any of them.
    for path in Path(unquote(urlparse(table.folder).path)).glob(
        "*/ferry_day=*/*.parquet"
    ):
        if path.parent.name not in ("ferry_day=2025-03-03", "ferry_day=2025-03-04"):
            path.write_text("junk")
    expected = [
        (timestamp,)
        for timestamp in timestamps
        if MONDAY <= timestamp.date() <= TUESDAY
    ]
    assert_same_rows(scan_days(table, MONDAY, TUESDAY), expected)


def test_scan_days_excludes_null_dates(by_day):
    assert_same_rows(scan_days(by_day, date(1900, 1, 1), MONDAY), ROWS[:2])


def test_skewed_partition_is_written_by_multiple_tasks(spark, store):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        table = store.table("sales", "orders")
        write_lake_table(
            table,
            spark.range(200_000, numPartitions=8).withColumn("day", F.lit(MONDAY)),
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(table.read().inputFiles()) >= 4
