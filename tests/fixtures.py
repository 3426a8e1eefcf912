"""Shared pytest fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tableferry.operators.joins import HOT_KEY_ROWS_SETTING
from tableferry.session import build_session, local_settings
from tests.snapshots import make_edge_case_tables, write_snapshot
from tests.support import get_sample_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        **local_settings(),
        # Without native libraries, Hadoop spawns a process for every checksum file and every checked rename.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tableferry-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def snapshot(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a snapshot folder, parametrized over sample data, edge cases and empty tables."""
    if request.param == "sample":
        return get_sample_path("sf0.01")
    tables = make_edge_case_tables() if request.param == "awkward" else {}
    return write_snapshot(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: many partitions, shuffle joins and a low hot-key threshold."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
