"""Scratch space in the cluster's shared folder.

Intermediate results are staged there as Parquet. Unlike cached data, they survive executor loss and give Spark
accurate size statistics, so it only broadcasts results that are actually small.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import RequestError

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Cleanup callbacks for the innermost active scratch_scope, if any.
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class CountedRows(NamedTuple):
    """A DataFrame and its row count."""

    rows: DataFrame
    row_count: int


class ManagedFolders:
    """Tracks the folders a component created during this run, so that it only deletes folders it owns."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def add(self, folders: Iterable[str]) -> None:
        """Register newly created folders."""
        self._made.update(folders)

    def remove_if_own(self, folder: str) -> None:
        """Delete a folder if it is registered; otherwise do nothing."""
        if folder in self._made:
            file_system, path = _get_fs_and_path(self._spark, folder)
            file_system.delete(path, True)
            self._made.remove(folder)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may do without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RequestError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder. It is deleted when the scope or application exits."""
    folder = f"{get_shared_folder(spark)}/tableferry-{label}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if scope := _scope.get():
        scope.callback(file_system.delete, path, True)
        scope.callback(file_system.cancelDeleteOnExit, path)
    return file_system.makeQualified(path).toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. DataFrames backed by them must not outlive it."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_scratch_cleanup(callback: Callable[[], None]) -> None:
    """Register ``callback`` to run at scope or application exit, before the existing scratch folders are deleted."""
    if scope := _scope.get():
        scope.callback(callback)
    else:
        atexit.register(callback)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block. The block must stage any results it reuses.

    Otherwise shuffle files stay on the executors' disks until the driver happens to run garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children on any Spark-supported file system. A missing folder gives an empty list."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and return a DataFrame backed by the staged files."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "stage"))


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate results it staged."""
    folder = create_scratch_folder(spark, "outcome")
    with scratch_scope():
        return _write_and_read(build_df(), folder)


def stage_observed(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def stage_counted(rows: DataFrame) -> CountedRows:
    """Like :func:`stage`, but also count the rows in the same pass."""
    staged_df, metrics = stage_observed(rows, row_count=F.count("*"))
    return CountedRows(staged_df, metrics["row_count"])


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
