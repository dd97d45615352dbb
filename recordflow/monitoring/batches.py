"""Reports on the batches that landing jobs have written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.intervals import count_overlaps, flatten_ranges_by_min
from recordflow.operators.ordered import as_of_join, group_sum, scan, preceding_sum
from recordflow.schemas import TOPIC_PARTITION_COLUMNS, WRITE_KEY_COLUMNS
from recordflow.sources.landed import filter_data_lines

_BATCH_KEYS = ("topic", "batch_id")


def writes_per_batch(log_lines: DataFrame) -> DataFrame:
    """Return each logged write with its record counts and ``status``, numbered from 1 per batch."""

    def logged_count(phase: str) -> Column:
        return F.max(F.when(F.col("phase") == phase, F.col("record_count"))).alias(
            f"{phase}_count"
        )

    status = F.when(F.bool_or(F.col("phase") == "done"), "finished").otherwise(
        "unfinished"
    )
    counts = logged_count("start"), logged_count("done")
    writes = log_lines.groupBy(*WRITE_KEY_COLUMNS).agg(*counts, status.alias("status"))
    with_start_time = writes.withColumn("began", F.unix_micros("batch_at"))
    numbered = scan(
        with_start_time,
        _BATCH_KEYS,
        ["began", "writer"],
        earlier=preceding_sum(F.lit(1)),
    )
    return numbered.select(
        *writes.columns, (F.col("earlier") + 1).cast("int").alias("write_no")
    )


def commit_latency(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute exact per-topic percentiles of the latency from message send to first commit."""
    committed_ranges = progress.where(F.col("committed_at").isNotNull()).select(
        *TOPIC_PARTITION_COLUMNS,
        F.col("start_offset").alias("begin"),
        F.col("end_offset").alias("end"),
        F.unix_micros("committed_at").alias("committed"),
    )
    send_times = messages.select(
        *TOPIC_PARTITION_COLUMNS,
        F.col("msg_offset").alias("at"),
        F.unix_micros("msg_time").alias("sent"),
    ).distinct()
    latency = F.coalesce(F.col("committed") - F.col("sent"), F.lit(0))
    histogram = (
        as_of_join(
            send_times,
            flatten_ranges_by_min(
                committed_ranges, TOPIC_PARTITION_COLUMNS, "committed"
            ),
            TOPIC_PARTITION_COLUMNS,
            "at",
        )
        .groupBy("topic", latency.alias("latency"))
        .agg(
            F.count("committed").alias("landed"),
            F.count_if(F.col("committed").isNull()).alias("waiting"),
        )
    )
    landed_count = F.col("landed")
    cumulative = scan(
        histogram,
        ["topic"],
        ["latency"],
        faster=preceding_sum(landed_count),
        total=group_sum(landed_count),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("faster") + landed_count) * 100 >= F.col(
            "total"
        ) * percent
        return F.min(F.when((landed_count > 0) & reaches_percentile, F.col("latency")))

    return cumulative.groupBy("topic").agg(
        F.sum("landed").alias("landed"),
        F.sum("waiting").alias("waiting"),
        percentile(50).alias("p50_us"),
        percentile(95).alias("p95_us"),
        percentile(100).alias("max_us"),
    )


def reconcile(
    progress: DataFrame, log_lines: DataFrame, landed_lines: DataFrame
) -> DataFrame:
    """Reconcile each batch's expected row count with its logged and landed row counts.

    Files carry no batch ID, so a line is attributed to the last batch planned before it was written.
    """
    batches = progress.groupBy(*_BATCH_KEYS).agg(
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("expected_rows"),
        F.bool_and(F.col("committed_at").isNotNull()).alias("committed"),
        F.unix_micros(F.min("planned_at")).alias("at"),
    )
    logged_counts = (
        _finished_writes(log_lines, "record_count")
        .groupBy(*_BATCH_KEYS)
        .agg(F.sum("record_count").alias("logged_rows"))
    )
    line_counts = (
        filter_data_lines(landed_lines)
        .groupBy("topic", F.unix_micros("modified_at").alias("at"))
        .count()
    )
    batch_starts = batches.groupBy("topic", "at").agg(
        F.max("batch_id").alias("batch_id")
    )
    landed_counts = (
        as_of_join(line_counts, batch_starts, ["topic"], "at")
        .groupBy(*_BATCH_KEYS)
        .agg(F.sum("count").alias("landed_rows"))
    )
    count_diff = F.col("landed_rows") - F.col("expected_rows")
    status = (
        F.when(count_diff > 0, "surplus").when(count_diff < 0, "short").otherwise("ok")
    )
    return (
        batches.drop("at")
        .join(logged_counts, list(_BATCH_KEYS), "left")
        .join(landed_counts, list(_BATCH_KEYS), "left")
        .fillna(0, ["logged_rows", "landed_rows"])
        .withColumn("status", status)
    )


def conflicting_writes(log_lines: DataFrame) -> DataFrame:
    """Return finished writes that overlap in time with another writer's on the same topic.

    ``clashes`` is a write's overlap count within the topic minus its same-writer overlap count.
    """
    writes = _finished_writes(log_lines, "logged_at").select(
        *WRITE_KEY_COLUMNS,
        F.col("logged_at").alias("ended_at"),
        F.unix_micros("batch_at").alias("begin"),
        F.unix_micros("logged_at").alias("end"),
        F.explode(F.array(F.lit(None), "writer")).alias("among"),
    )
    signed_overlaps = F.when(F.col("among").isNull(), F.col("overlaps")).otherwise(
        -F.col("overlaps")
    )
    return (
        count_overlaps(writes, ["topic", "among"])
        .groupBy(*WRITE_KEY_COLUMNS, "ended_at")
        .agg(F.sum(signed_overlaps).alias("clashes"))
        .where(F.col("clashes") > 0)
    )


def _finished_writes(log_lines: DataFrame, extra_column: str) -> DataFrame:
    return (
        log_lines.where(F.col("phase") == "done")
        .select(*WRITE_KEY_COLUMNS, extra_column)
        .distinct()
    )
