"""Streaming plans that update a table incrementally and return it once the backlog is processed."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.codec import decode
from recordflow.plans.inputs import user_directory
from recordflow.schemas import USER_SCHEMA, select_fields
from recordflow.sources.tables import read_table, stream_table
from recordflow.streaming import monitors
from recordflow.streaming.frequent import FrequentValues
from recordflow.streaming.nation_table import NationTable
from recordflow.workspace import new_temp_path


def upsert_user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive and then the messages, returning the latest record per email address."""
    return user_directory(spark, data_dir).read()


def stream_landed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parseable landed lines into a Parquet table partitioned by nation."""
    table = NationTable(new_temp_path(spark, "users-by-nation"))
    table.follow(stream_table(spark, data_dir, "landed_lines")).awaitTermination()
    return table.read(spark)


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and bytes per topic in five-minute windows."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return monitors.throughput(messages, new_temp_path(spark, "throughput")).refresh()


def stream_bad_message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute windows in which at least 20% of a topic's messages were malformed."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return monitors.bad_message_alerts(
        messages, new_temp_path(spark, "alerts")
    ).refresh()


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize producer activity, splitting on inactivity gaps longer than one minute."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return monitors.producer_sessions(
        messages, new_temp_path(spark, "sessions")
    ).refresh()


def stream_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of incoming users per postal area."""
    messages = stream_table(spark, data_dir, "topic_messages")
    areas = read_table(spark, data_dir, "postal_areas")
    return monitors.area_totals(
        messages, areas, new_temp_path(spark, "area-totals")
    ).refresh()


def stream_unfinished_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing job write with its duration and whether it hung or never finished."""
    log_lines = stream_table(spark, data_dir, "batch_log")
    return monitors.write_progress(log_lines, new_temp_path(spark, "writes")).refresh()


def frequent_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcode pseudonyms that account for roughly 0.5% or more of the stream."""
    zips = decode(
        stream_table(spark, data_dir, "topic_messages"),
        select_fields(USER_SCHEMA, "zip"),
    )
    heavy_hitters = FrequentValues(new_temp_path(spark, "frequent-zips"))
    heavy_hitters.start(zips, "zip").awaitTermination()
    return heavy_hitters.read(spark, share=0.005).withColumnRenamed("value", "zip")
