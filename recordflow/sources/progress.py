"""Checkpointed progress of landing jobs: one row per batch and partition, with its offset range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow import storage
from recordflow.operators.lookup import lookup
from recordflow.operators.skew import materialize_if_large
from recordflow.schemas import TOPIC_PARTITION_COLUMNS, TABLE_SCHEMAS


def read_checkpoint(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read offset ranges from the checkpoint of a query with a single Kafka source.

    The result has the ``checkpoint_offsets`` schema. A checkpoint stores only the end offsets of
    recent batches, so each partition's earliest retained range is reported as empty.
    """

    def read_log_entries(log_name: str) -> DataFrame:
        files = spark.read.text(storage.join(checkpoint_dir, log_name), wholetext=True)
        return files.select(
            F.col("_metadata.file_name").try_cast("long").alias("batch_id"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.split("value", "\n").alias("lines"),
        ).dropna()

    # An offset log entry has one line each for the version, batch metadata and end offsets.
    batch_metadata = F.from_json(F.get("lines", 1), "batchTimestampMs long")
    end_offsets = F.from_json(F.get("lines", 2), "map<string, map<string, long>>")
    planned = (
        read_log_entries("offsets")
        .withColumn(
            "planned_at", F.timestamp_millis(batch_metadata["batchTimestampMs"])
        )
        .select(
            "batch_id",
            "planned_at",
            F.explode(end_offsets).alias("topic", "partitions"),
        )
        .select("*", F.explode("partitions").alias("msg_partition", "end_offset"))
        .withColumn("msg_partition", F.col("msg_partition").cast("int"))
    )
    start_offsets = planned.selectExpr(
        "batch_id + 1 AS batch_id", *TOPIC_PARTITION_COLUMNS, "end_offset AS ended"
    )
    commits = read_log_entries("commits").select(
        "batch_id", F.col("written_at").alias("committed_at")
    )
    return (
        planned.join(start_offsets, ["batch_id", *TOPIC_PARTITION_COLUMNS], "left")
        .join(commits, "batch_id", "left")
        .withColumn("start_offset", F.coalesce("ended", "end_offset"))
        .select(TABLE_SCHEMAS["checkpoint_offsets"].names)
    )


def saved_offsets(progress: DataFrame) -> DataFrame:
    """Return each partition's highest committed end offset as ``saved_offset``, or null if none."""
    committed_end = F.when(F.col("committed_at").isNotNull(), F.col("end_offset"))
    offsets = progress.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.max(committed_end).alias("saved_offset")
    )
    return materialize_if_large(offsets, "saved-offsets")


def is_pending() -> Column:
    """Match messages that have yet to be landed. Requires a prior join to ``saved_offsets``."""
    return F.col("saved_offset").isNull() | (
        F.col("msg_offset") >= F.col("saved_offset")
    )


def pending_messages(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Filter a batch or stream to the messages that their landing job has not committed.

    Partitions with no commit start from the earliest message, and expired offsets are silently
    skipped. Land the result with a new checkpoint to resume a stopped job.
    """
    joined = lookup(messages, saved_offsets(progress), TOPIC_PARTITION_COLUMNS)
    return joined.where(is_pending()).select(messages.columns)
