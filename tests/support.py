"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.frames import records_to_df
from tableferry.sources.tables import WritableTable, WriteSettings
from tableferry.sqlfiles import get_query_sql

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "binary": "BLOB",
}


def get_sample_path(name: str) -> str:
    """Return the path of a sample snapshot."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    column_names = StructType.fromDDL(schema_ddl).names
    return records_to_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema_ddl
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, treating NaN values as equal."""

    def normalize(value: object) -> object:
        if isinstance(value, float) and math.isnan(value):
            return "NaN"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (unexpected[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(unexpected)} unexpected and {len(missing)} absent rows"


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB with each snapshot table registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection.sql(sql)


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run a statement with :func:`run_sql` and return all rows."""
    return run_sql(folder, sql).fetchall()


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, folder: str
) -> DataFrame:
    """Assert that a query's columns, types and rows match its reference SQL, and return its DataFrame."""
    actual_df = query(spark, folder)
    expected = run_sql(folder, get_query_sql(query))
    actual_types = [
        (name, DUCKDB_TYPES.get(data_type, data_type.upper()))
        for name, data_type in actual_df.dtypes
    ]
    assert actual_types == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(actual_df, expected.fetchall())
    return actual_df


def inject_append_timeouts(
    monkeypatch: pytest.MonkeyPatch,
    table_class: type,
    num_failures: int,
    after_rows: int,
) -> None:
    """Make the next ``num_failures`` appends on a table class time out after writing up to ``after_rows`` rows each."""
    original_append = table_class.append
    remaining_failures = iter(range(num_failures))

    def flaky_append(
        table: WritableTable,
        df: DataFrame,
        settings: WriteSettings,
        row_count: int | None = None,
    ):
        if next(remaining_failures, None) is None:
            original_append(table, df, settings, row_count)
            return
        original_append(table, df.limit(after_rows), settings)
        raise TimeoutError("Timeout")

    monkeypatch.setattr(table_class, "append", flaky_append)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, broadcast nested loop joins or Python operators."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python", get_executed_plan(df)
    )
