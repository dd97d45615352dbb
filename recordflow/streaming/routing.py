"""Landing jobs that route messages by topic or to a dead-letter output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.functions.users import is_empty_user
from recordflow.operators.codec import JSON_WRITE_OPTIONS, decode
from recordflow.schemas import (
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    TEXT,
    USER_SCHEMA,
    concat_schemas,
    select_fields,
    struct_of,
)
from recordflow.sinks.commits import CommitFolder
from recordflow.sinks.files import append_json_lines, with_topic_folder
from recordflow.streaming import runner

DEAD_LETTER_SCHEMA = concat_schemas(
    select_fields(MESSAGE_SCHEMA, *POSITION_COLUMNS, "msg_value"),
    struct_of(reason=TEXT),
)
USER_WITH_POSITION_SCHEMA = concat_schemas(
    select_fields(MESSAGE_SCHEMA, *POSITION_COLUMNS), USER_SCHEMA
)


def land_by_topic(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    poll_seconds: float | None = None,
    rebalance_by_topic: bool = True,
) -> StreamingQuery:
    """Land users exactly once, partitioned by topic.

    Batch size is limited by the source. ``rebalance_by_topic`` shuffles rows so that each task need
    not write a file for every topic, and splits large topics across tasks. Kafka sources can skip
    this shuffle, as their tasks do not mix topics. Read the output with ``read_topic_folders``.
    """
    if rebalance_by_topic:
        messages = messages.hint("rebalance", "topic")
    users = with_topic_folder(decode(messages, keep=["topic"]))
    writer = (
        users.writeStream.format("json")
        .partitionBy("topic")
        .options(**JSON_WRITE_OPTIONS)
    )
    return runner.start_file_sink(
        messages.sparkSession, writer, output_path, checkpoint, poll_seconds
    )


@dataclass(frozen=True)
class DeadLetterLanding:
    """Lands parseable messages with their position and dead-letters the raw payloads of the rest.

    Each batch is split into ``users`` and ``dead_letters`` partitions in one pass and one commit.
    """

    root: str

    def start(
        self, messages: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        payload = F.col("msg_value")
        is_dead_letter = is_empty_user()
        reason = F.when(F.length(payload) > 0, "unreadable").otherwise("empty")
        routed_df = decode(messages, keep=[*POSITION_COLUMNS, "msg_value"]).withColumns(
            {
                "msg_value": F.when(is_dead_letter, payload),
                "reason": F.when(is_dead_letter, reason),
                "output": F.when(is_dead_letter, "dead_letters").otherwise("users"),
            }
        )
        writer = routed_df.writeStream.foreachBatch(self._write)
        return runner.start(writer, storage.join(self.root, "checkpoint"), poll_seconds)

    def read_users(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "users", USER_WITH_POSITION_SCHEMA)

    def read_dead_letters(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "dead_letters", DEAD_LETTER_SCHEMA)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._folder(batch_df.sparkSession).commit(
            runner.batch_label(batch_df, batch_id),
            lambda commit: append_json_lines(batch_df, commit.path, folders=["output"]),
        )

    def _read(
        self, spark: SparkSession, output_name: str, schema: StructType
    ) -> DataFrame:
        df = self._folder(spark).read(
            concat_schemas(schema, struct_of(output=TEXT)), "json"
        )
        return df.where(F.col("output") == output_name).drop("output")

    def _folder(self, spark: SparkSession) -> CommitFolder:
        return CommitFolder(spark, storage.join(self.root, "batches"))
