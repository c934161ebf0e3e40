"""Tests for output publishing, versioned tables and the shared work folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from listinglake.runtime import (
    new_work_folder,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    create_small_frame,
    materialize,
)
from listinglake.sources import csv_sink, task_files
from listinglake.sources.csv_sink import write_combined
from listinglake.sources.storage import Folder
from listinglake.sources.versioned_table import VersionedTable
from tests.support.files import read_csv, write_file

SCHEMA = "key string, value int"


def test_overwrite_archives_previous_output(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id", "old")
    write_combined(spark.range(1), str(tmp_path / "a.csv"))
    assert read_csv(tmp_path / "a.csv") == (["id"], [["0"]])
    [archived_path] = tmp_path.glob("_superseded/*/a.csv")
    assert read_csv(archived_path) == (["id"], [["old"]])
    assert not list(tmp_path.glob("_staging*"))


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id", "old")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_combined(failing_df, str(tmp_path / "a.csv"))
    assert read_csv(tmp_path / "a.csv") == (["id"], [["old"]])


def test_failed_rename_restores_previous_output(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id", "old")
    with Folder(spark, str(tmp_path)).staging() as staging, pytest.raises(
        Exception, match="none"
    ):
        staging.publish("none", "a.csv")
    assert read_csv(tmp_path / "a.csv") == (["id"], [["old"]])


def test_concatenates_part_files_in_order_without_range_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_sink, "takes_range_writes", lambda path: False)
    write_combined(
        spark.range(50, numPartitions=12), str(tmp_path / "a.csv"), single_file=True
    )
    assert (tmp_path / "a.csv").is_file()
    assert read_csv(tmp_path / "a.csv") == (
        ["id"],
        [[str(number)] for number in range(50)],
    )


def test_upload_retry_overwrites_previous_attempt(tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "takes_range_writes", lambda path: False)
    for name, content in {
        "a": b"1\r\n",
        "b": b"2\r\n",
        "joined": b"a longer attempt",
    }.items():
        (tmp_path / name).write_bytes(content)
    task_files.copy_into(
        f"file:{tmp_path}/joined", 0, [f"file:{tmp_path}/{n}" for n in "ab"]
    )
    assert (tmp_path / "joined").read_bytes() == b"1\r\n2\r\n"


def test_upserts_merge_by_key_and_trigger_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=3)
    assert table.read().collect() == []
    expected = {}
    for version, keys in enumerate(
        [["a", "b", None], ["b"], ["b", None], ["c"], ["a"]], 1
    ):
        previous_snapshot = dict(expected)
        expected.update(dict.fromkeys(keys, version))
        table.upsert(
            create_small_frame(spark, [(key, version) for key in keys], SCHEMA)
        )
        rows = table.read().collect()
        assert len(rows) == len(expected) and dict(rows) == expected
        assert dict(table.read(before=version).collect()) == previous_snapshot
    assert (tmp_path / "00000004-full").is_dir()
    with pytest.raises(ValueError, match="already at version 5"):
        table.upsert(table.read(), version=5)


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.replace(create_small_frame(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "int(raise_error('stopped')) AS value"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df)
    assert table.read().collect() == [("a", 1)]


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = Folder(spark, scoped_df.inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_folder(session, "job").startswith("hdfs:///shared/job-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))
