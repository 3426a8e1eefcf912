"""Helpers for creating and combining DataFrames and for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_TABLES = 4


def records_to_df(
    spark: SparkSession, records: Iterable[Any], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as a job's results, and a DDL schema string.

    Each record is a mapping or an object whose attributes match the column names. Converting through Arrow produces
    a local relation, which can be read without Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows = [
        (
            record
            if isinstance(record, Mapping)
            else {name: getattr(record, name) for name in schema.names}
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns to ``rows`` so that they can be identified after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


@contextmanager
def started_side_by_side(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_TABLES,
) -> Iterator[list[Future[Result]]]:
    """Run ``work`` on the items concurrently and yield the futures, so small tables do not leave the cluster idle.

    The Spark jobs inherit the caller's job group and scheduler pool. Items that have not started when the context
    exits, for example on an error or an interrupt, are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_TABLES,
) -> list[Result]:
    """Run ``work`` on each item with :func:`started_side_by_side` and return the results in input order."""
    with started_side_by_side(spark, work, items, at_once) as futures:
        return [future.result() for future in futures]
