"""Tests that streaming tables stay correct after late data, restarts and batch replays."""

import random
from collections import Counter, namedtuple
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from recordflow.operators.codec import decode
from recordflow.sources.tables import read_table
from recordflow.sources.topics import FolderTopic
from recordflow.streaming import monitors
from recordflow.streaming.directory import UserDirectory
from recordflow.streaming.frequent import FrequentValues
from recordflow.streaming.nation_table import NationTable
from recordflow.streaming.producing import publish_raw_users
from tests.support.brute_force import following as expected
from tests.support.brute_force.producing import normalize_users
from tests.support.compare import assert_same_rows
from tests.support.streams import StreamInputFolder, deliver_with_replay


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "root")


@pytest.fixture
def follow(spark, built_tables, tmp_path, root):
    def run_with_replay(table_name, start_query, rows=None):
        source = StreamInputFolder(spark, tmp_path / "inbox", table_name)
        deliver_with_replay(
            source,
            rows or getattr(built_tables, table_name),
            lambda: start_query(source.stream()).awaitTermination(),
            f"{root}/checkpoint",
        )
        return source

    return run_with_replay


@pytest.mark.parametrize(
    "table, monitor, brute_force",
    [
        ("topic_messages", monitors.throughput, expected.stream_throughput_windows),
        (
            "topic_messages",
            monitors.bad_message_alerts,
            expected.stream_bad_message_alerts,
        ),
        (
            "topic_messages",
            monitors.producer_sessions,
            expected.stream_producer_sessions,
        ),
        ("batch_log", monitors.write_progress, expected.stream_unfinished_writes),
    ],
)
def test_monitors(built_tables, follow, root, table, monitor, brute_force):
    source = follow(table, lambda stream: monitor(stream, root).start())
    assert_same_rows(monitor(source.stream(), root).read(), brute_force(built_tables))


def test_area_totals(spark, built_tables, follow, root):
    areas_df = read_table(spark, built_tables.folder, "postal_areas")
    source = follow(
        "topic_messages", lambda df: monitors.area_totals(df, areas_df, root).start()
    )
    totals_df = monitors.area_totals(source.stream(), areas_df, root).read()
    assert_same_rows(totals_df, expected.stream_area_totals(built_tables))


def test_area_totals_do_not_replicate_large_lookup_table(
    spark, as_if_large, built_tables, follow, root, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    test_area_totals(spark, built_tables, follow, root)
    join_plans = [plan for plan in plans if "Join LeftOuter" in plan]
    assert join_plans and not any("_salt" in plan for plan in join_plans)
    assert all(
        "Aggregate [nation" in plan.partition("Join LeftOuter")[2]
        for plan in join_plans
    )


def test_late_valid_messages_retract_alert(spark, built_tables, tmp_path, root):
    source = StreamInputFolder(spark, tmp_path / "inbox", "topic_messages")
    message = built_tables.topic_messages[0]
    alerts = monitors.bad_message_alerts(source.stream(), root)
    valid = message._replace(msg_value=b'{"name":"a"}')
    malformed = message._replace(msg_value=b"")
    source.add([valid] * 8 + [malformed] * 2)
    assert alerts.refresh().count() == 3
    source.add([valid])
    assert alerts.refresh().count() == 0


@pytest.mark.parametrize("monitor", [monitors.throughput, monitors.producer_sessions])
def test_watermark_evicts_state_but_keeps_output_rows(
    spark, built_tables, tmp_path, root, monitor
):
    source = StreamInputFolder(spark, tmp_path / "inbox", "topic_messages")
    message = built_tables.topic_messages[0]
    source.add(
        [
            message._replace(msg_time=message.msg_time + timedelta(days))
            for days in range(9)
        ]
    )
    table = monitor(source.stream(), root, max_lateness="36 hours")
    query = table.start()
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert table.read().count() == 9


def test_watermark_evicts_old_write_progress_state(spark, built_tables, tmp_path, root):
    source = StreamInputFolder(spark, tmp_path / "inbox", "batch_log")
    entry = built_tables.batch_log[0]._replace(phase="start")
    source.add(
        [entry._replace(batch_at=entry.batch_at + timedelta(days)) for days in range(9)]
    )
    table = monitors.write_progress(source.stream(), root, max_lateness="36 hours")
    query = table.start()
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert table.read().where("status = 'unfinished'").count() == 9


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, built_tables, tmp_path, root
):
    source = StreamInputFolder(spark, tmp_path / "inbox", "topic_messages")
    original_conf = spark.conf.getAll
    source.add(built_tables.topic_messages)
    query = monitors.throughput(source.stream(), root).start()
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.getAll == original_conf


def test_user_directory(spark, built_tables, follow, root):
    directory = UserDirectory(spark, root)
    directory.load_archive(read_table(spark, built_tables.folder, "flat_users"))
    follow("topic_messages", directory.follow)
    assert_same_rows(directory.read(), expected.upsert_user_directory(built_tables))


def test_nation_table(spark, built_tables, follow, root):
    table = NationTable(root)
    expected_rows = expected.stream_landed_to_table(built_tables)
    follow("landed_lines", table.follow)
    assert_same_rows(table.read(spark), expected_rows)
    nations = ["norland", "", "N" * 300]
    assert_same_rows(
        table.read(spark, nations), [row for row in expected_rows if row[7] in nations]
    )


def test_frequent_values_stay_within_error_bound_when_capacity_is_exceeded(
    spark, follow, root
):
    rng = random.Random(1)
    user_type = namedtuple("User", "zip")
    rows = [user_type(str(int(rng.paretovariate(0.4)))) for _ in range(6000)]
    counts = Counter(row.zip for row in rows)
    sketch = FrequentValues(root, counters=99)
    follow(
        "flat_users",
        lambda stream: sketch.start(stream, "zip"),
        rows + [user_type(None)] * 50,
    )
    actual = sketch.read(spark, share=0.03).collect()
    assert len(counts) > 300
    assert {value for value in counts if counts[value] >= 180} <= {
        row.value for row in actual
    }
    assert all(
        row.total == 6000 and 0 <= counts[row.value] - row.estimate <= 60
        for row in actual
    )
    assert spark.read.parquet(f"{root}/summaries").count() <= 3 * 100


def test_streaming_producer_resumes_and_quarantines_rejects(
    spark, built_tables, tmp_path, root
):
    source = StreamInputFolder(spark, tmp_path / "inbox", "raw_users")
    topic = FolderTopic(f"{root}/topic")
    for batch_index in range(2):
        source.add(built_tables.raw_users[batch_index::2])
        query = publish_raw_users(
            source.stream(), topic, f"{root}/rejects", f"{root}/state"
        )
        query.awaitTermination()
    users = [row[1:] for row in normalize_users(built_tables)]
    assert_same_rows(decode(topic.read(spark)), users)
    assert spark.read.parquet(f"{root}/rejects").count() == len(
        built_tables.raw_users
    ) - len(users)
