"""Tests for atomic directory publishing and the shared checkpoint directory."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tarmac import runtime
from tarmac.sources.folders import Folder, VersionedFolder, write_parquet


def publish_version(versioned_folder: VersionedFolder, text: str) -> None:
    with versioned_folder.publishing() as staging_path:
        Folder(versioned_folder.folder.spark, staging_path).write_note("note", text)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(100, numPartitions=4).select(
        F.assert_true(F.col("id") < 99).cast("int")
    )
    with pytest.raises(Exception, match="is not true"):
        write_parquet(failing_df, str(tmp_path / "table"))
    assert Folder(spark, str(tmp_path)).names() == []


def test_staged_output_is_hidden_until_published(spark, tmp_path):
    parent = Folder(spark, f"{tmp_path}/a b/")
    with (parent / "result").publishing() as staging_path:
        Folder(spark, staging_path).write_note("note", "Ö")
        assert parent.names() == []
    assert parent.names() == ["result"]
    assert (parent / "result").read_note("note") == "Ö"


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("note", "first")
    with pytest.raises(FileExistsError):
        folder.write_note("note", "second")
    assert folder.read_note("note") == "first"


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    publish_version(VersionedFolder(Folder(spark, str(tmp_path))), "earlier run")
    versioned_folder = VersionedFolder(Folder(spark, str(tmp_path)), keep=2)
    for text in "abcd":
        publish_version(versioned_folder, text)
    assert versioned_folder.numbers() == [0, 3, 4]


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(runtime.CHECKPOINT_DIR_KEY, str(tmp_path))
    first, second = (Path(runtime.make_scratch_path(session, "job")) for _ in range(2))
    assert first != second and first.parent == second.parent == tmp_path


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(5), 5, "numbers").num_rows == 5
    with pytest.raises(runtime.ResultTooLargeError, match="more than 4 numbers"):
        runtime.collect_bounded(spark.range(5), 4, "numbers")


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=60)
    assert sorted(runtime.run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
