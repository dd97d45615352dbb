import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from recordflow import storage
from recordflow.schemas import INT, TEXT, struct_of
from recordflow.sinks.commits import CommitFolder, VersionedFolder
from recordflow.sinks.files import write_table
from recordflow.sinks.keyed_table import KeyedTable
from recordflow.workspace import (
    materialize,
    materialize_step,
    new_temp_path,
    drop_materialized,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

ROW_SCHEMA = struct_of(key=TEXT, time=INT, value=TEXT)


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_temp_path_uses_configured_checkpoint_dir():
    temp_path = new_temp_path(make_stub_session("yarn", "hdfs:///shared/"), "x")
    assert temp_path.startswith("hdfs:///shared/recordflow/x-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(make_stub_session(master, None), "x")


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path / "a [b]"))
    rows = [("k", 1, "v")]

    def write(commit):
        create_df(spark, rows, ROW_SCHEMA).write.parquet(commit.path)

    def write_and_crash(commit):
        write(commit)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        folder.commit("first", write_and_crash)
    assert_same_rows(folder.read(ROW_SCHEMA, "parquet"), [])
    assert folder.commit("first", write) and folder.commit("first", write) is None
    assert_same_rows(folder.read(ROW_SCHEMA, "parquet"), rows)


def test_commit_retry_completes_interrupted_move(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    with mock.patch.object(storage, "move"):
        commit = folder.commit(
            "a", lambda pending: spark.range(0, 9, 1, 3).write.parquet(pending.path)
        )
    Path(commit.path).mkdir()
    shutil.copy(next(tmp_path.rglob("part-*")), commit.path)
    assert folder.commit("a", lambda pending: pytest.fail("written again")) is None
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(n, "a") for n in range(9)])


def test_versioned_folder_recovers_from_truncated_marker_and_version_conflict(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))

    def increment(pending, previous):
        return previous.note + 1 if previous else 1

    assert [folder.append(increment, once=f"n{n}").note for n in range(12)] == list(
        range(1, 13)
    )
    (tmp_path / "_commits/.12.crc").unlink()
    (tmp_path / "_commits/12").write_text('["')
    assert (
        folder.latest().note == 11 and folder.append(increment, once="other").note == 12
    )
    assert (
        folder.append(increment, once="n11").note == 13
        and folder.append(increment, once="n3") is None
    )


def test_drop_materialized_deletes_only_materialized_tables(spark, tmp_path):
    materialized_df = materialize(spark.range(3), "own")
    external_df = write_table(spark.range(3), f"{tmp_path}/t")
    file = materialized_df.inputFiles()[0]
    drop_materialized(external_df, materialized_df.select("id"))
    assert external_df.count() == materialized_df.count() == 3
    drop_materialized(materialized_df)
    assert not storage.exists(spark, file)


def test_materialize_step_drops_intermediate_tables_and_keeps_input(spark):
    input_df = materialize(spark.range(3), "given")
    files = []

    def step():
        doubled_df = materialize(input_df.union(input_df), "doubled")
        files.extend(doubled_df.inputFiles())
        return doubled_df

    assert materialize_step(step, "result").count() == 2 * input_df.count()
    assert files and not any(storage.exists(spark, file) for file in files)


def test_upsert_keeps_latest_row_per_key_and_ignores_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], newest_by=["time"])
    table.upsert(
        create_df(
            spark, [("a", 5, "old"), ("b", 5, "kept"), (None, None, "old")], ROW_SCHEMA
        ),
        "one",
    )
    table.upsert(
        create_df(
            spark, [("a", 5, "tie"), ("b", 4, "late"), (None, 1, "new")], ROW_SCHEMA
        ),
        "two",
    )
    expected = [("a", 5, "tie"), ("b", 5, "kept"), (None, 1, "new")]
    assert_same_rows(table.read(), expected)
    assert not table.upsert(create_df(spark, [("a", 9, "replayed")], ROW_SCHEMA), "two")
    table.upsert(create_df(spark, [("c", 0, None)], ROW_SCHEMA), "three")
    assert_same_rows(table.read(), [*expected, ("c", 0, None)])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.upsert(
        create_df(spark, [(str(i), 0, str(i**3)) for i in range(5000)], ROW_SCHEMA),
        "load",
    )
    initial_files = set(table.read().inputFiles())
    for step in range(1, 201):
        table.upsert(
            create_df(spark, [(str(step % 150), step, "x")], ROW_SCHEMA), f"step-{step}"
        )
    files = set(table.read().inputFiles())
    assert (
        initial_files < files and len({file.rpartition("/")[0] for file in files}) < 20
    )
    assert table.superseded() and not any(
        f"{p}/" in f for p in table.superseded() for f in files
    )
    updated_rows = [(str(step % 150), step, "x") for step in range(51, 201)]
    assert_same_rows(table.read().where("time > 0"), updated_rows)
    assert table.read().count() == 5000


def test_keyed_table_read_prunes_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key", "time"], partition_by="time"
    )
    for label, days in {"old": (1, 2, 3), "new": (2, 4)}.items():
        table.upsert(
            create_df(
                spark, [(k, day, label) for k in "ab" for day in days], ROW_SCHEMA
            ),
            label,
        )
    actual_df = table.read({2, 9}, among=create_df(spark, [("a", 2, None)], ROW_SCHEMA))
    assert_same_rows(actual_df, [("a", 2, "new")])
    assert all("/time=2/" in file for file in actual_df.inputFiles())
