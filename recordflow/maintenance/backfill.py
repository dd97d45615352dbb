"""Backfill landed data from messages still retained in the topics."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from recordflow import storage
from recordflow.functions.times import utc_date
from recordflow.operators.codec import decode
from recordflow.operators.ordered import scan, preceding_sum
from recordflow.schemas import (
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    USER_SCHEMA,
    USER_COLUMNS,
    concat_schemas,
    select_fields,
    struct_of,
)
from recordflow.sinks.commits import Commit, VersionedFolder
from recordflow.sinks.files import append_topic_folders
from recordflow.sources.landed import parse_landed_users
from recordflow.workspace import materialize

_SOURCE_COLUMNS = (*POSITION_COLUMNS, "msg_time")
_DAILY_SCHEMA = concat_schemas(
    select_fields(MESSAGE_SCHEMA, *_SOURCE_COLUMNS),
    struct_of(msg_date=DateType()),
    USER_SCHEMA,
)


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table of decoded messages, partitioned by UTC date (``msg_date``).

    Each partition is read from the latest committed load that contains it. Reloading overwrites a
    partition atomically, a failed load has no effect, and other partitions are never modified.
    """

    spark: SparkSession
    root: str

    def load(
        self,
        messages: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Deduplicate and load the messages from ``first_day`` to ``last_day``, inclusive."""
        if first_day:
            messages = messages.where(F.col("msg_time") >= _midnight(first_day))
        if last_day:
            messages = messages.where(
                F.col("msg_time") < _midnight(last_day + timedelta(days=1))
            )
        users = _distinct_users(messages).withColumn("msg_date", utc_date("msg_time"))

        def write_partitions(commit: Commit, previous: Commit | None) -> dict[str, str]:
            users.hint("rebalance", "msg_date").write.partitionBy("msg_date").parquet(
                commit.path
            )
            partitions = storage.iter_glob(self.spark, commit.path, "msg_date=*")
            return {
                **(previous.note if previous else {}),
                **dict.fromkeys(partitions, commit.label),
            }

        self._folder.append(write_partitions)

    def days(self) -> dict[date, str]:
        """Return the current partition path for each date, e.g. to register with a catalog."""
        latest_commit = self._folder.latest()
        return {
            date.fromisoformat(dir_name.partition("=")[2]): storage.join(
                self._folder.path(version), dir_name
            )
            for dir_name, version in (
                latest_commit.note if latest_commit else {}
            ).items()
        }

    def read(self) -> DataFrame:
        return self._folder.read(_DAILY_SCHEMA, "parquet", list(self.days().values()))

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)


def missing_messages(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct messages that have no matching landed line in their topic.

    Lines have no key, so they are matched by content: ``n`` identical lines match the ``n`` oldest
    messages with that content. A running balance starts at ``-n`` and increases by one per message.
    """
    content_cols = ["topic", *USER_COLUMNS]
    landed_weights = (
        parse_landed_users(lines, keep=["topic"])
        .groupBy(*content_cols)
        .agg((-F.count("*")).alias("weight"))
        .withColumns(dict.fromkeys(["sent", "msg_partition", "msg_offset"], F.lit(0)))
    )
    message_weights = (
        _distinct_users(messages)
        .withColumns({"weight": F.lit(1), "sent": F.unix_micros("msg_time")})
        .drop("msg_time")
    )
    # Adding zero normalizes -0.0 to 0.0.
    coordinate_keys = {
        f"{axis}_key": F.col(axis) + 0.0 for axis in ("latitude", "longitude")
    }
    keys = [
        f"{name}_key" if f"{name}_key" in coordinate_keys else name
        for name in content_cols
    ]
    running_balances = scan(
        message_weights.unionByName(landed_weights).withColumns(coordinate_keys),
        keys,
        ["weight", "sent", "msg_partition", "msg_offset"],
        balance=preceding_sum(F.col("weight")),
    )
    missing = running_balances.where((F.col("weight") == 1) & (F.col("balance") >= 0))
    return missing.select(*POSITION_COLUMNS, *USER_COLUMNS)


def land_missing(messages: DataFrame, lines: DataFrame, output_path: str) -> DataFrame:
    """Append the users from ``missing_messages`` to per-topic folders and return the messages."""
    missing = materialize(missing_messages(messages, lines), "missing")
    append_topic_folders(missing.select("topic", *USER_COLUMNS), output_path)
    return missing


def _distinct_users(messages: DataFrame) -> DataFrame:
    return decode(
        messages.select(*_SOURCE_COLUMNS, "msg_value").distinct(), keep=_SOURCE_COLUMNS
    )


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)
