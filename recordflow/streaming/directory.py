"""A user directory holding the latest record for each email address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow import storage
from recordflow.functions.users import email_key
from recordflow.operators.codec import decode
from recordflow.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    TEXT,
    TIME,
    USER_SCHEMA,
    concat_schemas,
    select_fields,
    struct_of,
)
from recordflow.sinks.keyed_table import KeyedTable, get_latest_per_key
from recordflow.streaming import runner

# Sort keys for the latest record. On timestamp ties, "topic" sorts after "archive" and wins.
_RECENCY_SCHEMA = concat_schemas(
    struct_of(updated_at=TIME, origin=TEXT, record_id=LONG),
    select_fields(MESSAGE_SCHEMA, *POSITION_COLUMNS),
)
_ENTRY_SCHEMA = concat_schemas(struct_of(email_key=TEXT), _RECENCY_SCHEMA, USER_SCHEMA)


class UserDirectory:
    """Stores the latest record per email, regardless of input order, batching or duplicates."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        path = storage.join(root, "table")
        self.table = KeyedTable(
            spark, path, _ENTRY_SCHEMA, ["email_key"], newest_by=_RECENCY_SCHEMA.names
        )
        self.checkpoint = storage.join(root, "checkpoint")

    def load_archive(self, users: DataFrame, label: str = "archive") -> None:
        """Upsert flattened user records, unless ``label`` has already been loaded."""
        records = users.withColumnRenamed("seen_at", "updated_at")
        self.table.upsert(_build_latest_entries(records, "archive"), label)

    def follow(
        self, messages: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch of messages."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(
                _build_latest_entries(batch_df, "topic"),
                runner.batch_label(batch_df, batch_id),
            )

        records = decode(
            messages, keep=[*POSITION_COLUMNS, F.col("msg_time").alias("updated_at")]
        )
        return runner.start(
            records.writeStream.foreachBatch(upsert_batch),
            self.checkpoint,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("record_id", *POSITION_COLUMNS)


def _build_latest_entries(records: DataFrame, origin: str) -> DataFrame:
    keyed_df = records.withColumns({"email_key": email_key(), "origin": F.lit(origin)})
    entries = keyed_df.where(F.col("email_key").isNotNull()).to(_ENTRY_SCHEMA)
    return get_latest_per_key(entries, ["email_key"], _RECENCY_SCHEMA.names)
