"""Tests for the landing jobs across shutdowns, crashes and restarts."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from recordflow import storage
from recordflow.schemas import POSITION_COLUMNS
from recordflow.sinks.files import read_topic_folders
from recordflow.sources.landed import filter_data_lines
from recordflow.sources.tables import read_table
from recordflow.streaming import routing
from recordflow.streaming.monitors import write_progress
from recordflow.streaming.runner import stop_when_caught_up
from tests.support import records
from tests.support.brute_force import landing as expected
from tests.support.compare import assert_same_rows
from tests.support.streams import StreamInputFolder, deliver_with_replay


@pytest.fixture
def messages(built_tables):
    return built_tables.topic_messages


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox", "topic_messages")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "root")


def crash_before_commit(landing_job, input_folder):
    def inject_failure(report):
        raise ConnectionError("lost on purpose")

    with pytest.raises(StreamingQueryException, match="lost on purpose"):
        landing_job.start(
            input_folder.stream(), on_batch=inject_failure
        ).awaitTermination()


def crash_at(landing_job, input_folder, operation_name, path_fragment):
    """Fail the job before the named ``storage`` call on a path containing ``path_fragment``."""
    original_operation = getattr(storage, operation_name)

    def inject_failure(spark, path, *args):
        if path_fragment in path:
            raise ConnectionError("lost on purpose")
        original_operation(spark, path, *args)

    with mock.patch.object(storage, operation_name, inject_failure):
        with pytest.raises(StreamingQueryException, match="lost on purpose"):
            landing_job.drain(input_folder.stream())


def test_running_job_ingests_new_messages_in_size_limited_batches(
    spark, inbox, messages, root
):
    stream = inbox.stream(max_batch_bytes=1)
    query = routing.land_by_topic(
        stream, f"{root}/out", f"{root}/state", poll_seconds=0.1
    )
    for batch_index in range(3):
        inbox.add(messages[batch_index::3])
    stop_when_caught_up(query)
    assert not query.isActive and Path(root, "state/commits/2").exists()
    expected_rows = [
        (message.topic, *records.decode(message.msg_value)) for message in messages
    ]
    assert_same_rows(read_topic_folders(spark, f"{root}/out"), expected_rows)
    with pytest.raises(ValueError, match="another checkpoint"):
        routing.land_by_topic(stream, f"{root}/out", f"{root}/other-state")


def test_dead_letter_landing_is_idempotent_on_replay(
    spark, built_tables, inbox, messages, root
):
    landing_job = routing.DeadLetterLanding(root)
    deliver_with_replay(
        inbox,
        messages,
        lambda: landing_job.start(inbox.stream()).awaitTermination(),
        f"{root}/checkpoint",
    )
    expected_rows = list(expected.land_with_dead_letters(built_tables))
    assert_same_rows(
        landing_job.read_users(spark),
        [row[:3] + row[5:] for row in expected_rows if not row[3]],
    )
    dead_letters_df = landing_job.read_dead_letters(spark).selectExpr(
        *POSITION_COLUMNS, "reason", "hex(msg_value)"
    )
    assert_same_rows(dead_letters_df, [row[:5] for row in expected_rows if row[3]])
