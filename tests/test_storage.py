"""Tests for scratch storage, releases and recovery from task failures."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.tables import write_tables
from tillbook.loading.retention import (
    delete_superseded_outputs,
    list_superseded_outputs,
)
from tillbook.plans.baskets import frequent_product_sets
from tillbook.sources.releases import ConcurrentWriteError, new_release
from tillbook.sources.scratch import (
    IterationCheckpoint,
    materialize,
    shared_folder,
    workspace,
)
from tillbook.sources.tables import Tables


def get_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_input_files(materialize(spark.range(1)))[0].is_relative_to(
        checkpoint_dir
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scratch_files_are_deleted_after_use(spark):
    with workspace(spark) as scratch_dir:
        temp_files = get_input_files(materialize(spark.range(1), scratch_dir))
    checkpoint = IterationCheckpoint(spark)
    first, second = (
        get_input_files(checkpoint.store(spark.range(1))) for _ in range(2)
    )
    assert [files[0].exists() for files in (temp_files, first, second)] == [
        False,
        False,
        True,
    ]


def test_failed_release_rolls_back_only_its_own_files(spark, target):
    with new_release(spark, target) as release:
        release.write("numbers", spark.range(1))
    paths_before = set(Path(target).rglob("*"))

    with pytest.raises(InterruptedError), new_release(spark, target) as release:
        release.write("numbers", spark.range(5))
        assert rows_of(Tables(spark, target)["numbers"]) == [(0,)]
        raise InterruptedError

    assert set(Path(target).rglob("*")) == paths_before


def test_concurrent_writes_to_different_tables_succeed(spark, target):
    with new_release(spark, target) as slow_release, new_release(
        spark, target
    ) as fast_release:
        slow_release.write("odd", spark.range(1, 2))
        fast_release.write("even", spark.range(2, 3))

    snapshot = Tables(spark, Tables(spark, target).folder)
    assert rows_of(snapshot["odd"].union(snapshot["even"])) == [(1,), (2,)]


def test_concurrent_writes_to_same_table_fail_on_later_commit(spark, target):
    with pytest.raises(ConcurrentWriteError, match="numbers"):
        with new_release(spark, target) as slow_release, new_release(
            spark, target
        ) as fast_release:
            slow_release.write("numbers", spark.range(1, 2))
            fast_release.write("numbers", spark.range(2, 3))

    assert rows_of(Tables(spark, target)["numbers"]) == [(2,)]


def test_cleanup_deletes_only_superseded_tables_from_current_run(
    spark, tmp_path, monkeypatch
):
    warehouse = write_tables(tmp_path, brands=[(0, "Original")])

    def publish(**row_counts: int) -> str:
        with new_release(spark, warehouse) as release:
            release.write_all(
                {name: spark.range(count) for name, count in row_counts.items()}
            )
        return release.path

    with monkeypatch.context() as earlier_run:
        earlier_run.setattr("tillbook.sources.releases._own", {})
        earlier_run_path = publish(brands=1)
    current_run_path = publish(brands=2, stores=3, rejects=4)
    publish(brands=5, rejects=6)
    assert list_superseded_outputs(spark, warehouse).filter("bytes > 0").count() == 3

    with new_release(spark, warehouse) as pending_release:
        pending_release.write("stores", spark.range(7))
        cleanup_df, rerun_df = (
            delete_superseded_outputs(spark, warehouse) for _ in range(2)
        )

    select_exprs = ["table_name", "rows_freed", "rows_kept", "bytes_freed > 0"]
    expected = [("brands", 2, 5, True), ("stores", 0, 3, False)]
    assert_rows_equal(
        cleanup_df.filter("rows_kept > 0").selectExpr(*select_exprs), expected
    )
    assert cleanup_df.count() == 9 and rerun_df.filter("bytes_freed > 0").isEmpty()
    assert [path.name for path in Path(current_run_path).glob("*.parquet")] == [
        "stores.parquet"
    ]
    assert (
        Path(earlier_run_path, "brands.parquet").exists()
        and (tmp_path / "brands.parquet").exists()
    )
