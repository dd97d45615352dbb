"""Reports on topic contents. Every report counts duplicate deliveries of a message only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.common import evaluate_once, bit_mask
from recordflow.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, utc_date
from recordflow.operators.codec import decode
from recordflow.operators.lookup import lookup
from recordflow.operators.ordered import preceding_max, scan
from recordflow.operators.skew import materialize_if_large
from recordflow.schemas import (
    TOPIC_PARTITION_COLUMNS,
    POSITION_COLUMNS,
    USER_SCHEMA,
    USER_COLUMNS,
    select_fields,
)
from recordflow.sources.progress import is_pending, pending_messages, saved_offsets


def lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Report the landing job's consumer lag per partition, in messages, bytes and age."""
    offsets = saved_offsets(progress)
    size = F.coalesce(F.length("msg_value"), F.lit(0)).alias("size")
    pending = F.col("pending_offset").isNotNull()
    # Landed messages share the null key, so only pending ones are shuffled for deduplication.
    backlog = (
        lookup(
            messages.select(*POSITION_COLUMNS, "msg_time", size),
            offsets,
            TOPIC_PARTITION_COLUMNS,
        )
        .groupBy(
            *TOPIC_PARTITION_COLUMNS,
            F.when(is_pending(), F.col("msg_offset")).alias("pending_offset"),
        )
        .agg(*(F.max(name).alias(name) for name in ("msg_offset", "msg_time", "size")))
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.count_if(pending).alias("pending_messages"),
            F.sum(F.when(pending, F.col("size"))).alias("pending_bytes"),
            F.min(F.when(pending, F.col("msg_time"))).alias("oldest_pending_at"),
        )
    )
    partition_lag = offsets.join(backlog, list(TOPIC_PARTITION_COLUMNS), "full")
    return partition_lag.fillna(0, ["pending_messages", "pending_bytes"])


def expiring(
    messages: DataFrame, progress: DataFrame, retention_s: int = 7 * DAY
) -> DataFrame:
    """Count pending messages that will expire unless they land first, per topic and UTC day.

    ``lost_by_then`` is the running total: the messages lost if landing stays stalled through that day.
    """
    expires_at = F.timestamp_micros(
        F.unix_micros("msg_time") + retention_s * MICROS_PER_SECOND
    )
    # Window partitions stay small, with one row per topic and day.
    cumulative_window = Window.partitionBy("topic").orderBy("expiry_date")
    return (
        pending_messages(messages.select(*POSITION_COLUMNS, "msg_time"), progress)
        .select(*POSITION_COLUMNS, expires_at.alias("expires_at"))
        .distinct()
        .groupBy("topic", utc_date("expires_at").alias("expiry_date"))
        .agg(
            F.min("expires_at").alias("first_expiry_at"), F.count("*").alias("expiring")
        )
        .withColumn("lost_by_then", F.sum("expiring").over(cumulative_window))
    )


def gaps(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Find missing offset ranges that a landing job would silently skip.

    A ``hole`` lies between retained messages. An ``expired`` range lies between the saved offset
    and the oldest retained message.
    """
    range_start = F.col("begins")
    is_oldest = F.col("previous_end").isNull()
    first_missing = F.coalesce("previous_end", "saved_offset")
    return (
        lookup(
            materialize_if_large(_stretches(messages), "stretches"),
            saved_offsets(progress),
            TOPIC_PARTITION_COLUMNS,
        )
        .where(first_missing < range_start)
        .select(
            *TOPIC_PARTITION_COLUMNS,
            first_missing.alias("first_missing"),
            (range_start - 1).alias("last_missing"),
            (range_start - first_missing).alias("missing_count"),
            F.when(is_oldest, "expired").otherwise("hole").alias("kind"),
        )
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Report message lateness per topic, relative to the latest timestamp at any lower offset."""
    send_times = messages.select(
        *POSITION_COLUMNS, F.unix_micros("msg_time").alias("sent")
    ).distinct()
    send_times = scan(
        send_times,
        TOPIC_PARTITION_COLUMNS,
        ["msg_offset"],
        newest=preceding_max(F.col("sent")),
    )
    late_us = F.greatest(F.col("newest") - F.col("sent"), F.lit(0))
    thresholds = {"late": 0, "over_minute": MINUTE, "over_hour": HOUR, "over_day": DAY}
    return send_times.groupBy("topic").agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(late_us > seconds * MICROS_PER_SECOND).alias(name)
            for name, seconds in thresholds.items()
        ),
        F.max(late_us).alias("max_late_us"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report how often each JSON key occurs and how many of its values are lost in decoding."""
    deduplicated = messages.select(
        *POSITION_COLUMNS, "msg_time", "msg_value"
    ).distinct()
    # String columns accept any value, so coordinates are the only declared fields decoding can lose.
    coordinate_schema = select_fields(USER_SCHEMA, "latitude", "longitude")
    decoded = decode(
        deduplicated, coordinate_schema, keep=["topic", "msg_time", "msg_value"]
    )
    parsed = decoded.withColumn(
        "object",
        evaluate_once(
            F.from_json(F.col("msg_value").cast("string"), "map<string, string>")
        ),
    )
    field = F.col("key")
    is_null = F.col("value").isNull()
    is_declared = field.isin(*USER_COLUMNS)
    is_decoded = (
        F.when(field == "latitude", F.col("latitude").isNotNull())
        .when(field == "longitude", F.col("longitude").isNotNull())
        .otherwise(is_declared)
    )
    per_topic = (
        parsed.select(
            "topic",
            "msg_time",
            *coordinate_schema.names,
            F.inline(_deduplicate_json_keys("object")),
        )
        .groupBy(field.alias("field_name"), is_declared.alias("declared"), "topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_null).alias("null_values"),
            F.count_if(~is_null & ~is_decoded).alias("lost_values"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    return per_topic.groupBy("field_name", "declared").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("topics"),
        F.sum("null_values").alias("null_values"),
        F.sum("lost_values").alias("lost_values"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _stretches(messages: DataFrame) -> DataFrame:
    """Return each contiguous offset range's start (``begins``) and the exclusive ``previous_end``.

    Offsets are packed into 64-bit bitmaps before the shuffle.
    """
    offset = F.col("msg_offset")
    bits = F.col("bits")
    base_offset = F.col("word") * 64

    def end_offset(bitmap: Column) -> Column:
        return F.when(bitmap != 0, base_offset + F.length(F.bin(bitmap)))

    bitmaps = messages.groupBy(
        *TOPIC_PARTITION_COLUMNS, F.shiftright(offset, 6).alias("word")
    ).agg(F.bit_or(bit_mask(offset)).alias("bits"))
    start_mask = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    start_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(start_mask, bit) == 1
    )
    lower_bits = F.expr("bits & ~shiftleft(-1L, bit)")
    return (
        scan(
            bitmaps,
            TOPIC_PARTITION_COLUMNS,
            ["word"],
            earlier_end=preceding_max(end_offset(bits)),
        )
        .withColumn("bit", F.explode(start_positions))
        .select(
            *TOPIC_PARTITION_COLUMNS,
            (base_offset + F.col("bit")).alias("begins"),
            F.coalesce(end_offset(lower_bits), "earlier_end").alias("previous_end"),
        )
        .where(~F.col("previous_end").eqNullSafe(F.col("begins")))
    )


def _deduplicate_json_keys(map_column: str) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    entries = F.map_entries(map_column)
    keys = F.map_keys(map_column)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
