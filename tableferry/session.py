"""Build a SparkSession with the library's recommended settings. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution of a database write task would commit duplicate rows.
    "spark.speculation": "false",
    # Streaming state retains every key seen, so it would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression makes plans for wide tables several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse the same few plans for every table, wave and batch, but together exceed the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_settings(cores: int | str = "*", memory: str = "6g") -> dict[str, str]:
    """Return settings for local mode, where Spark's defaults create far too many tasks."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    }


def build_session(
    app_name: str = "tableferry", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and the shared folder come from the cluster config or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
