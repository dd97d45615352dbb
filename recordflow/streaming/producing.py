"""Streaming version of the producer transform."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordflow.ingest.normalize import normalize
from recordflow.operators.codec import encode
from recordflow.sources.topics import Topic
from recordflow.streaming import runner


def publish_raw_users(
    raw_users: DataFrame,
    topic: Topic,
    quarantine_path: str,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Flatten and publish a stream of raw users, quarantining records that cannot be flattened.

    Delivery is at-least-once: committed batches are never republished, but a crash mid-batch
    replays that batch.
    """
    topic.create(raw_users.sparkSession)

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        with runner.cached(batch_df):
            topic.publish(encode(normalize(batch_df, quarantine_path)))

    return runner.start(
        raw_users.writeStream.foreachBatch(publish_batch), checkpoint, poll_seconds
    )
