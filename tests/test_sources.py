"""Test HTTP polling, topics and fallback lists using mocked services and responses."""

import io
import json
import sys
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest
from pyspark import cloudpickle
from recordflow.operators.codec import decode, encode
from recordflow.schemas import POSITION_COLUMNS, USER_SCHEMA
from recordflow.sources.tables import read_table
from recordflow.sources.topics import DeliveryError, FolderTopic, KafkaTopic
from tests.support.brute_force.people import flag_synthetic_users
from tests.support.compare import assert_same_rows
from tests.support.records import User
from tests.support.tables import create_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUCCESS_RESPONSE = (200, json.dumps({"results": [{"gender": "female"}]}))
RESPONSES_BY_URL = {
    "at-once": [SUCCESS_RESPONSE],
    "after-error": [(500, SUCCESS_RESPONSE[1]), SUCCESS_RESPONSE],
    "third-time": [TimeoutError("slow"), (200, '{"results":'), SUCCESS_RESPONSE],
    "no-results": [(200, '{"results":[]}')] * 3,
    "not-found": [(404, "no")] * 3,
    "down": [ConnectionResetError()] * 3 + [SUCCESS_RESPONSE],
}


class FakeHttpService:
    def __init__(self):
        self.calls = Counter()

    def __call__(self, url, timeout_s):
        response = RESPONSES_BY_URL[url][self.calls[url]]
        self.calls[url] += 1
        if isinstance(response, Exception):
            raise response
        return response


def make_producer_runs_df(spark, urls, duration_s, interval_s):
    polling_config = {"duration_s": duration_s, "interval_s": interval_s}
    runs = [
        {"run_id": run_id, "url": url, **polling_config}
        for run_id, url in enumerate(urls)
    ]
    return create_df(spark, runs, "producer_runs")


def test_folder_topic_assigns_unique_message_positions(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    users = [User(name="a")] * 20
    topic.create(spark)
    assert topic.read(spark).isEmpty()
    assert [
        topic.publish(encode(create_df(spark, users, USER_SCHEMA))) for _ in range(2)
    ] == [20, 20]
    assert topic.read(spark).select(*POSITION_COLUMNS).distinct().count() == 40
    assert_same_rows(decode(topic.read(spark)), users * 2)


def test_failed_delivery_raises_and_logs_error(spark, tmp_path, caplog):
    (tmp_path / "file").touch()
    with pytest.raises(DeliveryError):
        FolderTopic(str(tmp_path / "file" / "topic")).publish(
            encode(create_df(spark, [User()], USER_SCHEMA))
        )
    assert "delivery to topic names_topic failed" in caplog.text


def test_kafka_write_options_enable_acks_idempotence_and_compression():
    assert KafkaTopic(
        "broker:1", "t", client_settings={"linger.ms": "5"}
    ).write_options() == {
        "kafka.bootstrap.servers": "broker:1",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.compression.type": "gzip",
        "kafka.linger.ms": "5",
        "kafka.batch.size": "64000",
        "topic": "t",
    }


def test_kafka_read_options_start_at_earliest_offset_and_tolerate_data_loss():
    assert KafkaTopic("broker:1", "t", messages_per_task=9).read_options() == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "t",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "9",
    }


@pytest.mark.parametrize("exists", [True, False])
def test_kafka_topic_is_created_only_if_missing(exists):
    session = mock.Mock()
    kafka = session._jvm.org.apache.kafka.clients.admin
    admin = kafka.AdminClient.create.return_value
    admin.listTopics().names().get().contains.return_value = exists
    KafkaTopic("broker:1", "t", partitions=12, replicas=3).create(session)
    assert admin.createTopics.called != exists and admin.close.called
