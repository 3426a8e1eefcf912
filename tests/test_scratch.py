"""Tests for scratch storage in the shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tableferry import scratch
from tableferry.errors import RequestError
from tableferry.operators.slices import iter_staged_slices
from tableferry.sources.working_copy import WorkingCopy
from tests.support import assert_same_rows, create_df


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_uses_shared_folder_without_local_fallback():
    assert (
        scratch.get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RequestError):
        scratch.get_shared_folder(make_fake_cluster_session({}))


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope():
        scoped_folder = scratch.create_scratch_folder(spark, "test")
        spark.range(3).write.parquet(f"{scoped_folder}/rows")
        assert scratch.list_folder(spark, scoped_folder) == ["rows"]
    assert scratch.list_folder(spark, scoped_folder) == []
    assert unscoped_df.count() == 3


def test_working_copy_namespace_is_dropped_on_scope_exit(spark):
    with scratch.scratch_scope():
        store = WorkingCopy(spark)
        store.adopt("sales", "orders", spark.range(3))
    assert not spark.catalog.databaseExists(store.namespace("sales"))


@pytest.mark.parametrize(("count", "files"), [(0, 2), (1, 2), (100, 2), (100, 9)])
def test_slices_respect_max_rows_and_cover_all_rows(spark, count, files):
    rows = [(None,)] * count
    slices = list(
        iter_staged_slices(
            create_df(spark, "a int", rows).repartition(files), max_rows=30
        )
    )
    assert all(0 < part.row_count == part.rows.count() <= 30 for part in slices)
    assert_same_rows([row for part in slices for row in part.rows.collect()], rows)
