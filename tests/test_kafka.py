"""End-to-end tests for ``KafkaTopic`` using a fake data source as the connector."""

import sys
import threading
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from recordflow.operators.codec import encode
from recordflow.sources.topics import KafkaTopic

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileLogStreamReader(DataSourceWriter, SimpleDataSourceStreamReader):
    """Read and write one partition as a text file, using the Kafka connector's offset format."""

    def __init__(self, folder, topic):
        self.file, self.topic = Path(folder, topic), topic

    def write(self, records):
        with self.file.open("ab") as log:
            log.writelines(
                record.value + b"\n" for record in records if record.key is None
            )
        return WriterCommitMessage()

    def initialOffset(self):
        return {self.topic: {"0": 0}}

    def read(self, start):
        values = self.file.read_bytes().splitlines()
        records = [
            (None, value, self.topic, 0, offset, None, 0)
            for offset, value in enumerate(values)
        ]
        return iter(records[start[self.topic]["0"] :]), {self.topic: {"0": len(values)}}

    def readBetweenOffsets(self, start, end):
        return iter(
            list(self.read(start)[0])[: end[self.topic]["0"] - start[self.topic]["0"]]
        )


class FileLogDataSource(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def writer(self, schema, overwrite):
        return FileLogStreamReader(
            self.options["kafka.bootstrap.servers"], self.options["topic"]
        )

    def simpleStreamReader(self, schema):
        return FileLogStreamReader(
            self.options["kafka.bootstrap.servers"], self.options["subscribe"]
        )


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FileLogDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", FileLogDataSource.name())
    return KafkaTopic(str(tmp_path), "people")


# Like the Kafka connector, this sink uses the DataSource V1 API and executes its input as an RDD.
LEGACY_SINK_SOURCE = """
import org.apache.spark.sql.*;
import org.apache.spark.sql.sources.*;

public class OlderSink extends BaseRelation implements CreatableRelationProvider {
    public BaseRelation createRelation(
        SQLContext context, SaveMode mode, scala.collection.immutable.Map options, Dataset rows) {
        long count = rows.queryExecution().toRdd().count();
        System.setProperty("older.sink", count + " to " + options.get("topic"));
        return this;
    }
    public SQLContext sqlContext() { return null; }
    public org.apache.spark.sql.types.StructType schema() {
        return new org.apache.spark.sql.types.StructType();
    }
}
"""


@pytest.mark.parametrize(
    "route_by, sent", [(None, "250 to Some(people)"), ("to", "250 to None")]
)
def test_publish_to_v1_sink_does_not_hang(spark, monkeypatch, route_by, sent):
    monkeypatch.setattr(KafkaTopic, "connector", "OlderSink")
    jvm, counts = spark._jvm, []
    messages_df = spark.range(250).selectExpr(
        "binary('') msg_key", "binary('{}') msg_value", "'b' to"
    )

    def publish():
        compiler = jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(LEGACY_SINK_SOURCE)
        jvm.Thread.currentThread().setContextClassLoader(compiler.getClassLoader())
        counts.append(KafkaTopic("broker:1", "people").publish(messages_df, route_by))

    publisher = threading.Thread(target=publish, daemon=True)
    publisher.start()
    publisher.join(timeout=60)
    assert counts == [250] and jvm.System.getProperty("older.sink") == sent
