"""Deduplicate redelivered messages so that each is landed exactly once.

Duplicates can arrive arbitrarily late, which rules out a watermark. ``dropDuplicates`` would keep a
state row for every message ever seen and shuffle all copies of a message to a single task. Offsets
are nearly contiguous, so a bitmap with one bit per offset is enough to track them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow import storage
from recordflow.functions.common import bit_mask
from recordflow.functions.times import DAY, time_bucket_index
from recordflow.operators.lookup import lookup
from recordflow.schemas import INT, LONG, POSITION_COLUMNS, TEXT, struct_of
from recordflow.sinks.keyed_table import KeyedTable
from recordflow.streaming import runner
from recordflow.streaming.landing import Landing

# Each bitmap word covers 64 offsets. Duplicates share a timestamp, so a batch only needs to read
# the partitions for the days it contains.
_OFFSET_BITMAP_SCHEMA = struct_of(
    day=LONG, topic=TEXT, msg_partition=INT, word=LONG, bits=LONG
)
_BITMAP_KEY_COLUMNS = ["day", "topic", "msg_partition", "word"]


def land_deduplicated_messages(
    messages: DataFrame, landing: Landing, poll_seconds: float | None = None
) -> StreamingQuery:
    """Land each (topic, partition, offset) exactly once, no matter how late it is redelivered.

    The bitmap is stored under the landing job's checkpoint and updated only after a batch lands.
    """
    landing.check_output(messages.sparkSession)
    bitmap_path = storage.join(landing.checkpoint, "seen")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmap_table = KeyedTable(
            batch_df.sparkSession,
            bitmap_path,
            _OFFSET_BITMAP_SCHEMA,
            _BITMAP_KEY_COLUMNS,
            partition_by="day",
        )
        batch_bitmap = batch_df.groupBy(*_BITMAP_KEY_COLUMNS).agg(
            F.bit_or(_offset_bitmask()).alias("arrived")
        )
        with (
            runner.cached(batch_df),
            runner.cached(batch_bitmap),
            runner.cached(
                _merge_bitmap_words(batch_bitmap, bitmap_table)
            ) as merged_bitmap,
        ):
            # Populate the cache so the lookup join is planned with accurate size statistics.
            merged_bitmap.count()
            joined_df = lookup(
                batch_df.distinct(),
                merged_bitmap.select(*_BITMAP_KEY_COLUMNS, "earlier"),
                _BITMAP_KEY_COLUMNS,
            )
            is_new = F.col("earlier").bitwiseAND(_offset_bitmask()) == 0
            landing.land_batch(joined_df.where(is_new), batch_id)
            bitmap_table.upsert(merged_bitmap, runner.batch_label(batch_df, batch_id))

    keyed_df = messages.select(
        *sorted({*POSITION_COLUMNS, *landing.message_columns}),
        time_bucket_index("msg_time", DAY).alias("day"),
        F.shiftright("msg_offset", 6).alias("word"),
    )
    return runner.start(
        keyed_df.writeStream.foreachBatch(process_batch),
        landing.checkpoint,
        poll_seconds,
    )


def _merge_bitmap_words(batch_bitmap: DataFrame, bitmap_table: KeyedTable) -> DataFrame:
    """Return the batch's bitmap words with previous (``earlier``) and merged (``bits``) values."""
    days = {row.day for row in batch_bitmap.select("day").distinct().collect()}
    previous_bits = F.coalesce("bits", F.lit(0))
    return batch_bitmap.join(
        bitmap_table.read(days, among=batch_bitmap), _BITMAP_KEY_COLUMNS, "left"
    ).withColumns(
        {"earlier": previous_bits, "bits": previous_bits.bitwiseOR(F.col("arrived"))}
    )


def _offset_bitmask() -> Column:
    return bit_mask(F.col("msg_offset"))
