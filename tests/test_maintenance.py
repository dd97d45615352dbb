"""Tests for the output and idempotency of the maintenance jobs."""

import os
import re
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordflow.maintenance.backfill import DailyTable, land_missing
from recordflow.maintenance.cleanup import drop_replays
from recordflow.maintenance.compaction import CompactionError, compact
from recordflow.maintenance.recovery import Recovery
from recordflow.monitoring.topics import gaps
from recordflow.operators.codec import encode
from recordflow.sources.landed import filter_data_lines, read_landed_lines
from recordflow.sources.tables import read_table
from tests.support.brute_force import upkeep as expected
from tests.support.compare import assert_same_rows
from tests.support.fixtures import settings
from tests.support.tables import create_df, collect_rows


@pytest.fixture
def lines(spark, built_tables):
    return read_table(spark, built_tables.folder, "landed_lines")


@pytest.fixture
def messages(spark, built_tables):
    return read_table(spark, built_tables.folder, "topic_messages")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_read_landed_lines_returns_one_row_per_line(spark, either_size, tmp_path):
    files = {
        "plain/a b+%41.json": ("plain", 3000),
        "topic=x~2Fy/deep/b.json": ("x/y", 2),
    }
    files |= {
        "plain/_temporary/c.json": ("plain", 1),
        "_temporary/0/t/topic=z/d.json": ("z", 1),
    }
    for path, (_, count) in {**files, "checkpoints/plain/offsets/0": ("", 1)}.items():
        (tmp_path / "out put" / path).parent.mkdir(parents=True)
        (tmp_path / "out put" / path).write_text(
            "".join(f"{i + 1}\n" for i in range(count))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual_rows = collect_rows(
            read_landed_lines(spark, str(tmp_path / "out put")).drop("modified_at")
        )
    expected_rows = [
        (p, i, str(i), topic)
        for p, (topic, n) in files.items()
        for i in range(1, n + 1)
    ]
    assert_same_rows(actual_rows, expected_rows)


def test_compaction_preserves_content_and_is_idempotent(built_tables, lines, target):
    assert_same_rows(compact(lines, target), collect_rows(compact(lines, target)))
    actual_lines = [
        x
        for file in Path(target).rglob("*.txt")
        for x in file.read_bytes().splitlines()
    ]
    source_lines = expected.parse_data_lines(built_tables)
    expected_lines = [
        re.sub("[\r\n]", " ", line.text).encode() for line in source_lines
    ]
    assert sorted(actual_lines) == sorted(expected_lines)


def test_compaction_raises_on_missing_lines(lines, target):
    compact(lines.where("line_no > 1"), target)
    with pytest.raises(CompactionError):
        compact(lines, target)


def test_compaction_splits_large_folder_across_tasks(spark, target):
    modified_at = datetime(2025, 3, 3, tzinfo=timezone.utc)
    lines_df = create_df(
        spark, [("t/a.json", i, modified_at, "{}") for i in range(5000)], "landed_lines"
    )
    assert 1 < compact(lines_df, target, file_bytes=100).first().output_files <= 5


def test_drop_replays_keeps_only_lines_from_original_files(
    spark, built_tables, lines, target
):
    replay_paths = {
        file.file_path
        for file in collect_rows(drop_replays(lines, target))
        if file.is_replay
    }
    expected_rows = [
        line[:5]
        for line in expected.parse_data_lines(built_tables)
        if line.path not in replay_paths
    ]
    assert replay_paths
    assert_same_rows(spark.read.parquet(f"{target}/lines"), expected_rows)


def test_reloading_a_day_overwrites_only_that_partition(
    spark, built_tables, messages, target
):
    table = DailyTable(spark, target)
    reload_day = date(2025, 3, 9)
    table.load(messages)
    original_paths = table.days()
    table.load(
        messages.where(F.col("topic") == "main"),
        first_day=reload_day,
        last_day=reload_day,
    )
    assert [
        day for day, path in table.days().items() if path != original_paths[day]
    ] == [reload_day]
    rows = expected.backfill_daily_table(built_tables)
    assert_same_rows(
        table.read(), [row for row in rows if row[4] != reload_day or row[0] == "main"]
    )


def test_backfill_skips_already_backfilled_messages(spark, messages, lines, target):
    missing_count = land_missing(messages, lines, target).count()
    assert missing_count == read_landed_lines(spark, target).count() > 0
    all_lines_df = filter_data_lines(lines).unionByName(
        read_landed_lines(spark, target)
    )
    assert land_missing(messages, all_lines_df, target).isEmpty()
    assert read_landed_lines(spark, target).count() == missing_count


def test_recovery_keeps_unrecoverable_payloads_and_is_idempotent(
    built_tables, messages, target
):
    for _ in range(2):
        Recovery(target).run(messages)
    actual_rows = collect_rows(Recovery(target).read(messages.sparkSession))
    payloads = {
        message[:3]: message.msg_value for message in built_tables.topic_messages
    }
    assert len(actual_rows) == len(list(expected.recover_dead_letters(built_tables)))
    assert all(
        row.msg_value == (None if row.user_no else payloads[row[:3]])
        for row in actual_rows
    )
