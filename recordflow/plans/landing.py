"""Plans that decode messages and write them to the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.codec import decode, encode
from recordflow.plans.inputs import new_topic
from recordflow.schemas import POSITION_COLUMNS, USER_COLUMNS
from recordflow.sources.progress import pending_messages
from recordflow.sources.tables import read_table, stream_table
from recordflow.streaming.landing import Landing
from recordflow.streaming.redeliveries import land_deduplicated_messages
from recordflow.streaming.routing import DeadLetterLanding
from recordflow.workspace import new_temp_path


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into position and user columns, with nulls for unparseable values."""
    return decode(read_table(spark, data_dir, "topic_messages"), keep=POSITION_COLUMNS)


def land_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all available messages as JSON Lines and return the landed records."""
    landing = Landing(new_temp_path(spark, "landing"))
    landing.drain(stream_table(spark, data_dir, "topic_messages"))
    return landing.read(spark)


def land_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume stopped landing jobs from their committed offsets and return the landed records."""
    progress = read_table(spark, data_dir, "checkpoint_offsets")
    landing = Landing(new_temp_path(spark, "landing"), keep=POSITION_COLUMNS)
    landing.drain(
        pending_messages(stream_table(spark, data_dir, "topic_messages"), progress)
    )
    return landing.read(spark)


def land_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and land events through the same pipeline as users, and return the landed records."""
    events = read_table(spark, data_dir, "events")
    topic = new_topic(spark)
    topic.create(spark)
    topic.publish(encode(events, events.schema))
    landing = Landing(new_temp_path(spark, "landing"), "events", schema=events.schema)
    landing.drain(topic.stream(spark))
    return landing.read(spark)


def land_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land parseable messages, dead-letter the rest, and return the union of both outputs."""
    landing = DeadLetterLanding(new_temp_path(spark, "landing"))
    landing.start(stream_table(spark, data_dir, "topic_messages")).awaitTermination()
    return (
        landing.read_users(spark)
        .unionByName(landing.read_dead_letters(spark), allowMissingColumns=True)
        .select(
            *POSITION_COLUMNS,
            "reason",
            F.hex("msg_value").alias("dead_value_hex"),
            *USER_COLUMNS
        )
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stream with redelivered messages deduplicated, and return the landed records."""
    landing = Landing(
        new_temp_path(spark, "landing"),
        keep=(*POSITION_COLUMNS, "msg_time"),
        replay_safe=True,
    )
    messages = stream_table(spark, data_dir, "topic_messages")
    land_deduplicated_messages(messages, landing).awaitTermination()
    return landing.read(spark)
