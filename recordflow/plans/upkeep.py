"""Plans that read, clean up and repair landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.maintenance.backfill import DailyTable, land_missing
from recordflow.maintenance.cleanup import (
    drop_replays,
    purge_synthetic,
    triage_hidden_files,
)
from recordflow.maintenance.compaction import compact
from recordflow.maintenance.erasure import Erasure
from recordflow.maintenance.recovery import Recovery
from recordflow.maintenance.rekeying import REKEYED_MESSAGE, rekey_by_email
from recordflow.plans.inputs import fallback_lists, new_topic, user_directory
from recordflow.sources.landed import parse_landed_users
from recordflow.sources.tables import read_table
from recordflow.workspace import new_temp_path


def read_landed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed lines into typed users, skipping markers, temporary files and blank lines."""
    lines = read_table(spark, data_dir, "landed_lines")
    return parse_landed_users(lines, keep=["file_path", "line_no", "topic"])


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed files by topic and day, and return counts for each partition."""
    return compact(
        read_table(spark, data_dir, "landed_lines"), new_temp_path(spark, "compacted")
    )


def drop_replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed files and map each file to its original."""
    return drop_replays(
        read_table(spark, data_dir, "landed_lines"), new_temp_path(spark, "originals")
    )


def triage_leftover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files from failed writes as safe to delete or containing lines that never landed."""
    return triage_hidden_files(read_table(spark, data_dir, "landed_lines"))


def purge_synthetic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge synthetic users from the landed files and report the effect on each file."""
    lines = read_table(spark, data_dir, "landed_lines")
    return purge_synthetic(
        lines, fallback_lists(spark, data_dir), new_temp_path(spark, "purged")
    )


def backfill_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages into a daily table, then reload the latest day, which may be incomplete."""
    messages = read_table(spark, data_dir, "topic_messages")
    table = DailyTable(spark, new_temp_path(spark, "daily"))
    table.load(messages)
    latest_day = max(table.days(), default=None)
    if latest_day is not None:
        table.load(messages, first_day=latest_day, last_day=latest_day)
    return table.read()


def backfill_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the retained messages that are missing from the landed data."""
    messages = read_table(spark, data_dir, "topic_messages")
    lines = read_table(spark, data_dir, "landed_lines")
    return land_missing(messages, lines, new_temp_path(spark, "backfill"))


def erase_requested_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested emails from landed data and the user directory, and return a report."""
    requests, lines = (
        read_table(spark, data_dir, name)
        for name in ("erasure_requests", "landed_lines")
    )
    erasure = Erasure(new_temp_path(spark, "erasure"))
    return erasure.run(requests, lines, user_directory(spark, data_dir))


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land users recovered from malformed messages and report the repair applied to each."""
    recovery = Recovery(new_temp_path(spark, "recovery"))
    recovery.run(read_table(spark, data_dir, "topic_messages"))
    return recovery.read(spark).drop("msg_value")


def rekey_topics(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Republish every topic keyed by email, and return each message's old and new position."""
    target_topics = new_topic(spark)
    rekey_by_email(
        read_table(spark, data_dir, "topic_messages"), target_topics, partitions
    )
    return target_topics.read_all(spark, REKEYED_MESSAGE).select(
        "topic",
        F.col("source_partition").alias("msg_partition"),
        F.col("source_offset").alias("msg_offset"),
        "msg_time",
        F.col("msg_key").cast("string").alias("new_key"),
        F.col("msg_partition").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
        F.md5("msg_value").alias("value_md5"),
    )
