"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return F.timestamp_seconds(bucket_index * bucket_seconds)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))
