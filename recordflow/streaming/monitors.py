"""Monitoring reports updated incrementally from a stream.

Each report is an aggregation with small, fixed-size state per key, and map-side aggregation reduces
hot keys before the shuffle. By default, arbitrarily late rows are counted. Setting ``max_lateness``
(e.g. ``"7 days"``) adds a watermark so that old keys can be evicted from state. Evicted keys remain
in the output table but are no longer updated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.pseudonyms import postcode_pseudonym
from recordflow.functions.times import MICROS_PER_SECOND, MINUTE
from recordflow.functions.users import is_empty_user
from recordflow.operators.codec import decode
from recordflow.schemas import USER_SCHEMA, WRITE_KEY_COLUMNS, select_fields
from recordflow.streaming.runner import StreamingAggregateTable, RunningTotals
from recordflow.workspace import materialize

_TOPIC_WINDOW_COLUMNS = ("topic", "window_start")


def throughput(
    messages: DataFrame,
    root: str,
    window: str = "5 minutes",
    max_lateness: str | None = None,
) -> StreamingAggregateTable:
    """Report the delivery count, total bytes and maximum payload size per topic and window."""
    payload_size = F.coalesce(F.length("msg_value"), F.lit(0)).cast("long")
    totals = _aggregate_by_window(
        messages,
        F.window("msg_time", window),
        max_lateness,
        F.count("*").alias("deliveries"),
        F.sum(payload_size).alias("value_bytes"),
        F.max(payload_size).alias("max_bytes"),
    )
    return StreamingAggregateTable(totals, _TOPIC_WINDOW_COLUMNS, root)


def bad_message_alerts(
    messages: DataFrame,
    root: str,
    window: str = "15 minutes",
    slide: str = "5 minutes",
    min_deliveries: int = 10,
    rate_denominator: int = 5,
    max_lateness: str | None = None,
) -> StreamingAggregateTable:
    """Report sliding windows where a topic's unreadable rate is at least ``1 / rate_denominator``.

    An alert is cleared if late readable messages bring the rate back below the threshold.
    """
    deliveries = F.col("deliveries")
    unreadable = F.col("unreadable")
    counts = _aggregate_by_window(
        decode(messages, keep=["topic", "msg_time"]).withColumn(
            "is_unreadable", is_empty_user()
        ),
        F.window("msg_time", window, slide),
        max_lateness,
        F.count("*").alias("deliveries"),
        F.count_if("is_unreadable").alias("unreadable"),
    )
    # Counts only increase, so a window below these thresholds has no earlier alert to clear.
    candidates = counts.where(
        (deliveries >= min_deliveries)
        & (unreadable * rate_denominator >= min_deliveries)
    )

    def get_active_alerts(stored_df: DataFrame) -> DataFrame:
        alerts = stored_df.where(deliveries <= unreadable * rate_denominator)
        return alerts.withColumn("unreadable_share", unreadable / deliveries)

    return StreamingAggregateTable(
        candidates, _TOPIC_WINDOW_COLUMNS, root, get_active_alerts
    )


def producer_sessions(
    messages: DataFrame,
    root: str,
    max_gap_seconds: int = MINUTE,
    max_lateness: str | None = None,
) -> StreamingAggregateTable:
    """Sessionize each topic's messages, splitting on gaps longer than ``max_gap_seconds``.

    State is one row per topic and tumbling window of that length, since such a window cannot span
    two sessions. A session window would instead shuffle all of a topic's messages to one task.
    """
    window_stats = _aggregate_by_window(
        messages,
        F.window("msg_time", f"{max_gap_seconds} seconds"),
        max_lateness,
        F.min("msg_time").alias("first_at"),
        F.max("msg_time").alias("last_at"),
        F.count("*").alias("deliveries"),
    )

    def sessionize(stored_df: DataFrame) -> DataFrame:
        # Rows per topic are bounded by the time range, regardless of message volume.
        window_spec = Window.partitionBy("topic").orderBy("window_start")
        gap_us = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(window_spec)
        )
        return (
            stored_df.withColumn("is_new", gap_us > max_gap_seconds * MICROS_PER_SECOND)
            .withColumn("session", F.count_if("is_new").over(window_spec))
            .groupBy("topic", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("deliveries").alias("deliveries"),
            )
            .drop("session")
        )

    return StreamingAggregateTable(
        window_stats, _TOPIC_WINDOW_COLUMNS, root, sessionize
    )


def area_totals(messages: DataFrame, areas: DataFrame, root: str) -> RunningTotals:
    """Report running delivery totals per postal area, joined on nation and postcode pseudonym.

    If areas share a join key, the smallest area ID is used. Unmatched rows are grouped under null.
    Each batch is pre-aggregated by postcode to avoid skew in the join with the area lookup table.
    """
    area_lookup = areas.groupBy(
        F.col("country").alias("nation"),
        postcode_pseudonym(F.col("postcode")).alias("zip"),
    ).agg(F.min(F.struct("area_id", "country", "city")).alias("area"))
    area_lookup = materialize(area_lookup.select("nation", "zip", "area.*"), "areas")
    area_columns = ["area_id", "country", "city"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("nation", "zip")
            .agg(F.count("*").alias("deliveries"), F.max("msg_time").alias("last_at"))
            .join(area_lookup, ["nation", "zip"], "left")
            .select(*area_columns, "deliveries", "last_at")
        )

    users = decode(
        messages, select_fields(USER_SCHEMA, "nation", "zip"), keep=["msg_time"]
    )
    return RunningTotals(
        users,
        aggregate_batch,
        area_columns,
        root,
        deliveries=F.sum("deliveries"),
        last_at=F.max("last_at"),
    )


def write_progress(
    log_lines: DataFrame,
    root: str,
    max_duration_seconds: int = 15 * MINUTE,
    max_lateness: str | None = None,
) -> StreamingAggregateTable:
    """Match the ``start`` and ``done`` log lines of each write, regardless of arrival order."""
    if max_lateness:
        log_lines = log_lines.withWatermark("batch_at", max_lateness)

    def get_phase_time_us(phase: str) -> Column:
        return F.max(F.when(F.col("phase") == phase, F.unix_micros("logged_at")))

    writes = (
        log_lines.where(F.col("phase").isin("start", "done"))
        .groupBy(*WRITE_KEY_COLUMNS)
        .agg(
            get_phase_time_us("start").alias("began"),
            get_phase_time_us("done").alias("ended"),
        )
    )
    duration_us = F.col("ended") - F.col("began")
    status = (
        F.when(F.col("ended").isNull(), "unfinished")
        .when(F.col("began").isNull(), "start_missing")
        .when(duration_us > max_duration_seconds * MICROS_PER_SECOND, "overdue")
        .otherwise("finished")
    )
    progress_df = writes.select(
        *WRITE_KEY_COLUMNS, duration_us.alias("duration_us"), status.alias("status")
    )
    return StreamingAggregateTable(progress_df, WRITE_KEY_COLUMNS, root)


def _aggregate_by_window(
    df: DataFrame, window: Column, max_lateness: str | None, *agg_exprs: Column
) -> DataFrame:
    if max_lateness:
        df = df.withWatermark("msg_time", max_lateness)
    totals = df.groupBy("topic", window).agg(*agg_exprs)
    return totals.select(
        "topic", F.col("window.start").alias("window_start"), *totals.columns[2:]
    )
