"""Topics backed by Kafka, or by Parquet files with the same schema when no broker is available."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.operators.lookup import lookup
from recordflow.operators.ordered import scan, preceding_sum
from recordflow.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    TOPIC_PARTITION_COLUMNS,
    concat_schemas,
    select_fields,
    struct_of,
)
from recordflow.sinks.commits import Commit, VersionedFolder
from recordflow.sinks.files import write_and_count
from recordflow.sources.tables import DEFAULT_BATCH_BYTES, stream_parquet
from recordflow.workspace import create_local_df

log = logging.getLogger(__name__)

DEFAULT_TOPIC = "names_topic"

# Acknowledged, idempotent, compressed and lightly batched delivery.
KAFKA_PRODUCER_CONFIG = {
    "acks": "all",
    "enable.idempotence": "true",
    "compression.type": "gzip",
    "linger.ms": "20",
    "batch.size": "64000",
}

# Maps Kafka connector column names to MESSAGE_SCHEMA column names.
_KAFKA_COLUMN_MAPPING = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
    "key": "msg_key",
    "value": "msg_value",
}

_END_OFFSETS_SCHEMA = concat_schemas(
    select_fields(MESSAGE_SCHEMA, *TOPIC_PARTITION_COLUMNS), struct_of(next_offset=LONG)
)
_END_OFFSETS_DIR = "_ends/table"


class DeliveryError(RuntimeError):
    """Raised when delivery fails. Some messages may still have reached the topic."""


class Topic(ABC):
    """An append-only log of messages conforming to ``schemas.MESSAGE_SCHEMA``."""

    name: str

    @abstractmethod
    def create(self, spark: SparkSession) -> None:
        """Create the topic if it does not exist. Raise if it is unreachable."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""

    @abstractmethod
    def _append(self, messages: DataFrame) -> int:
        """Write the messages and return the message count. Raise on failure."""

    def named(self, name: str) -> "Topic":
        """Return a topic with the given name on the same broker or in the same folder."""
        return replace(self, name=name)

    def publish(self, messages: DataFrame, route_by: str | None = None) -> int:
        """Append ``(msg_key, msg_value)`` rows and return the message count.

        If ``route_by`` is set, that column supplies each message's destination topic.
        """
        topic_columns = [F.col(route_by).alias("topic")] if route_by else []
        try:
            delivered_count = self._append(
                messages.select("msg_key", "msg_value", *topic_columns)
            )
        except (PySparkException, Py4JJavaError) as error:
            log.error("delivery to topic %s failed", self.name)
            raise DeliveryError(f"delivery to topic {self.name} failed") from error
        log.info("delivered %d messages to topic %s", delivered_count, self.name)
        return delivered_count


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet files, using each task's partition ID as the topic partition.

    Appends are atomic and keep each partition's offsets contiguous.
    Multiple topics can share a folder, but a folder supports only one writer at a time.
    """

    path: str
    name: str = DEFAULT_TOPIC
    max_batch_bytes: int = DEFAULT_BATCH_BYTES

    def create(self, spark: SparkSession) -> None:
        storage.make_folder(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_all(spark).where(F.col("topic") == self.name)

    def read_all(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read messages from all topics in the folder."""
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        messages = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.max_batch_bytes
        )
        return messages.where(F.col("topic") == self.name)

    def append_placed(self, messages: DataFrame) -> int:
        """Append full message rows with zero-based relative offsets, keeping any extra columns."""
        spark = messages.sparkSession

        def write_commit(commit: Commit, previous_commit: Commit | None) -> int:
            end_offsets = create_local_df(spark, [], _END_OFFSETS_SCHEMA)
            if previous_commit:
                end_offsets = spark.read.schema(_END_OFFSETS_SCHEMA).parquet(
                    storage.join(previous_commit.path, _END_OFFSETS_DIR)
                )
            offset = F.col("msg_offset") + F.zeroifnull("next_offset")
            rebased_df = lookup(
                messages, end_offsets, TOPIC_PARTITION_COLUMNS
            ).withColumn("msg_offset", offset)
            count = write_and_count(
                rebased_df.drop("next_offset"), lambda df: df.write.parquet(commit.path)
            )
            written_df = spark.read.schema(MESSAGE_SCHEMA).parquet(commit.path)
            end_offsets = end_offsets.union(
                written_df.select(*TOPIC_PARTITION_COLUMNS, F.col("msg_offset") + 1)
            )
            end_offsets = end_offsets.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
                F.max("next_offset").alias("next_offset")
            )
            end_offsets.write.parquet(storage.join(commit.path, _END_OFFSETS_DIR))
            return count

        return VersionedFolder(spark, self.path).append(write_commit).note

    def _append(self, messages: DataFrame) -> int:
        enriched_df = messages.withColumns(
            {
                "msg_partition": F.spark_partition_id(),
                "msg_offset": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1),
                "msg_time": F.current_timestamp(),
                "msg_time_type": F.lit(0),
            }
        )
        if "topic" not in messages.columns:
            return self.append_placed(enriched_df.withColumn("topic", F.lit(self.name)))
        ranked_df = scan(
            enriched_df,
            TOPIC_PARTITION_COLUMNS,
            ["msg_offset"],
            rank=preceding_sum(F.lit(1)),
        )
        return self.append_placed(
            ranked_df.drop("msg_offset").withColumnRenamed("rank", "msg_offset")
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``partitions`` and ``replicas`` apply when the topic is created. ``client_settings`` are passed
    to every Kafka client, e.g. for authentication. Reads are split into tasks of at most
    ``messages_per_task`` messages, so a single-partition topic still uses the whole cluster.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    partitions: int = 1
    replicas: int = 1
    max_batch_messages: int = 1_000_000_000
    messages_per_task: int = 500_000
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    connector = "kafka"

    def create(self, spark: SparkSession) -> None:
        java_util = spark._jvm.java.util
        kafka_admin = spark._jvm.org.apache.kafka.clients.admin
        properties = java_util.Properties()
        for name, value in self._settings().items():
            properties.setProperty(name, value)
        admin_client = kafka_admin.AdminClient.create(properties)
        try:
            if not admin_client.listTopics().names().get().contains(self.name):
                new_topic = kafka_admin.NewTopic(
                    self.name, self.partitions, self.replicas
                )
                admin_client.createTopics(
                    java_util.Collections.singletonList(new_topic)
                ).all().get()
        except Py4JJavaError as error:
            if "TopicExistsException" not in str(error):
                raise
        finally:
            admin_client.close()

    def read(self, spark: SparkSession) -> DataFrame:
        return _rename_kafka_columns(
            spark.read.format(self.connector).options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            **self.read_options(),
            "maxOffsetsPerTrigger": self.max_batch_messages,
        }
        return _rename_kafka_columns(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def read_options(self) -> dict[str, str]:
        """Return reader options that start at the earliest offset and skip expired offsets."""
        return {
            **_add_kafka_prefix(self._settings()),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def write_options(self) -> dict[str, str]:
        return {
            **_add_kafka_prefix({**KAFKA_PRODUCER_CONFIG, **self._settings()}),
            "topic": self.name,
        }

    def _append(self, messages: DataFrame) -> int:
        records = messages.withColumnsRenamed(
            {"msg_key": "key", "msg_value": "value"}
        ).persist()
        options = self.write_options()
        if "topic" in records.columns:
            del options["topic"]
        # The sink executes its input outside the write query, so an Observation never completes.
        try:
            records.write.format(self.connector).mode("append").options(
                **options
            ).save()
            return records.count()
        finally:
            records.unpersist()

    def _settings(self) -> dict[str, str]:
        return {"bootstrap.servers": self.brokers, **self.client_settings}


def _add_kafka_prefix(settings: Mapping[str, str]) -> dict[str, str]:
    return {f"kafka.{name}": value for name, value in settings.items()}


def _rename_kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(
            F.col(source).alias(target)
            for source, target in _KAFKA_COLUMN_MAPPING.items()
        )
    )
