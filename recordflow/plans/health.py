"""Plans that report on producers, topics and landing jobs."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.monitoring import batches, forecast, producers, topics
from recordflow.sources.tables import read_table


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landing job's consumer lag for each partition."""
    return topics.lag(*_read_messages_and_offsets(spark, data_dir))


def expiring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unconsumed messages due to expire under 7-day retention, per topic and day."""
    return topics.expiring(*_read_messages_and_offsets(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that expired or were lost before ingestion."""
    return topics.gaps(*_read_messages_and_offsets(spark, data_dir))


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report send-to-commit message latency per topic."""
    return batches.commit_latency(*_read_messages_and_offsets(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order messages per topic."""
    return topics.lateness(read_table(spark, data_dir, "topic_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys that producers send and the values that the fixed schema drops."""
    return topics.schema_drift(read_table(spark, data_dir, "topic_messages"))


def forecast_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly message volume for the next 24 hours."""
    return forecast.forecast_hourly_volume(
        read_table(spark, data_dir, "topic_messages")
    )


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each past batch against its log and files to find extra or missing records."""
    table_names = ("checkpoint_offsets", "batch_log", "landed_lines")
    return batches.reconcile(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes that overlapped with another writer using the same checkpoint."""
    return batches.conflicting_writes(read_table(spark, data_dir, "batch_log"))


def fetch_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries and fallbacks per endpoint and hour."""
    return producers.hourly_health(read_table(spark, data_dir, "fetch_attempts"))


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive failed requests to an endpoint."""
    return producers.outages(read_table(spark, data_dir, "fetch_attempts"))


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the marginal benefit and cost of each retry per endpoint."""
    return producers.retry_yield(read_table(spark, data_dir, "fetch_attempts"))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-time percentiles per endpoint."""
    return producers.response_times(read_table(spark, data_dir, "fetch_attempts"))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned, requested and published counts for each producer run."""
    runs = read_table(spark, data_dir, "producer_runs")
    return producers.completeness(runs, read_table(spark, data_dir, "fetch_attempts"))


def missed_schedule_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute schedule slots in which a topic's producer did not run."""
    return producers.missed_slots(read_table(spark, data_dir, "producer_runs"))


def _read_messages_and_offsets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "checkpoint_offsets")
    ]
