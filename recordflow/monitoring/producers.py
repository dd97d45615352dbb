"""Reports on producer runs and on the web services that they poll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.times import (
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
)
from recordflow.ingest.polling import planned_fetches
from recordflow.ingest.producer import (
    INVALID,
    PUBLISHED,
    classify_requests,
    end_runs_at_invalid,
)
from recordflow.ingest.responses import resolve_requests, usable_results
from recordflow.operators.lookup import lookup
from recordflow.operators.ordered import scan, preceding_sum
from recordflow.workspace import materialize


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Count first-try successes, successes after retry and failures per endpoint and UTC hour."""
    fetched = F.col("fetched")
    first_try = F.col("attempts") == 1
    hour_start = time_bucket_start(time_bucket_index("requested_at", HOUR), HOUR)
    return (
        resolve_requests(attempts)
        .groupBy("url", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(fetched & first_try).alias("first_try"),
            F.count_if(fetched & ~first_try).alias("retried"),
            F.count_if(~fetched).alias("fallbacks"),
        )
        .withColumn("fallback_rate", F.col("fallbacks") / F.col("requests"))
    )


def outages(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find periods in which at least ``min_failures`` consecutive requests to an endpoint failed.

    Requests are grouped by their count of preceding successes (gaps and islands), which is the same
    for an outage's failures and the success that ends it.
    """
    fetched = F.col("fetched")
    request_time = F.col("at")
    requests = resolve_requests(attempts).select(
        "url", "request_id", "fetched", F.unix_micros("requested_at").alias("at")
    )
    first_failure = F.min(F.when(~fetched, F.struct("at", "request_id")))
    return (
        scan(
            requests,
            ["url"],
            ["at", "request_id"],
            stretch=preceding_sum(fetched.cast("int")),
        )
        .groupBy("url", "stretch")
        .agg(
            first_failure["request_id"].alias("first_request_id"),
            F.timestamp_micros(first_failure["at"]).alias("began_at"),
            F.timestamp_micros(F.max(F.when(~fetched, request_time))).alias(
                "last_failed_at"
            ),
            F.count_if(~fetched).alias("failed_requests"),
            F.timestamp_micros(F.max(F.when(fetched, request_time))).alias(
                "recovered_at"
            ),
        )
        .where(F.col("failed_requests") >= min_failures)
        .drop("stretch")
    )


def retry_yield(attempts: DataFrame) -> DataFrame:
    """Report successes and time spent per endpoint and attempt number, to tune the retry limit.

    An attempt is ``needed`` unless an earlier attempt of the same request succeeded. Attempts beyond
    the usual limit are included because they show the effect of raising it.
    """
    attempt = F.col("attempt")
    first_success = F.col("first_success")
    succeeded = usable_results().isNotNull().alias("succeeded")
    outcomes = attempts.select("request_id", attempt, "url", "elapsed_ms", succeeded)
    outcomes = materialize(outcomes.where(attempt >= 1).distinct(), "attempts")
    successes = outcomes.where("succeeded")
    first_successes = successes.groupBy("request_id").agg(
        F.min(attempt).alias("first_success")
    )
    is_needed = first_success.isNull() | (attempt <= first_success)
    return (
        lookup(outcomes, first_successes, ["request_id"])
        .groupBy("url", "attempt")
        .agg(
            F.count_if(is_needed).alias("needed"),
            F.count_if(attempt == first_success).alias("gained"),
            F.count_if(~is_needed).alias("needless"),
            F.coalesce(F.sum("elapsed_ms"), F.lit(0)).alias("spent_ms"),
        )
        .withColumn("success_rate", F.try_divide("gained", "needed"))
    )


def response_times(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate response time percentiles per endpoint, with rank error at most n / accuracy."""
    percentiles = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        attempts.where(F.col("elapsed_ms").isNotNull())
        .select("request_id", "attempt", "url", "elapsed_ms")
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p90_ms"),
            percentiles[2].alias("p99_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def completeness(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each run's planned, requested and published fetch counts and its ``status``."""
    outcome = F.col("outcome")
    requests = classify_requests(attempts).select("request_id", "run_id", "outcome")
    run_stats = (
        end_runs_at_invalid(materialize(requests, "requests"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("requested"),
            F.count_if(outcome.isin(*PUBLISHED)).alias("published"),
            F.bool_or(outcome == INVALID).alias("aborted"),
        )
    )
    status = (
        F.when(F.col("started_at").isNull(), "not_started")
        .when(F.col("aborted"), "aborted")
        .when(F.col("published") < F.col("planned"), "short")
        .otherwise("complete")
    )
    return (
        runs.withColumn("planned", planned_fetches())
        .join(run_stats, "run_id", "left")
        .fillna(0, ["requested", "published"])
        .select(
            "run_id",
            "topic",
            "planned",
            "requested",
            "published",
            status.alias("status"),
        )
    )


def missed_slots(runs: DataFrame, period_s: int = 5 * MINUTE) -> DataFrame:
    """Find ranges of schedule slots with no started run between a topic's first and last run."""
    slot = F.col("slot")
    next_slot = F.col("following")
    # Window partition size is bounded by the time range, regardless of the number of runs.
    slot_window = Window.partitionBy("topic").orderBy("slot")
    return (
        runs.where(F.col("started_at").isNotNull())
        .select("topic", time_bucket_index("scheduled_at", period_s).alias("slot"))
        .distinct()
        .withColumn("following", F.lead(slot).over(slot_window))
        .where(next_slot > slot + 1)
        .select(
            "topic",
            time_bucket_start(slot + 1, period_s).alias("gap_start"),
            time_bucket_start(next_slot, period_s).alias("gap_end"),
            (next_slot - slot - 1).alias("missed_slots"),
        )
    )
