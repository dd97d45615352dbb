"""Migrate keyless topics to partitioned topics that preserve record order for each user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.users import email_key
from recordflow.operators.codec import decode
from recordflow.operators.ordered import scan, preceding_sum
from recordflow.operators.skew import materialize_if_large
from recordflow.schemas import (
    INT,
    LONG,
    MESSAGE_SCHEMA,
    TOPIC_PARTITION_COLUMNS,
    POSITION_COLUMNS,
    USER_SCHEMA,
    select_fields,
)
from recordflow.sources.topics import FolderTopic
from recordflow.workspace import drop_materialized

REKEYED_MESSAGE = (
    select_fields(MESSAGE_SCHEMA, *MESSAGE_SCHEMA.names)
    .add("source_partition", INT)
    .add("source_offset", LONG)
)


def rekey_by_email(
    messages: DataFrame, targets: FolderTopic, num_partitions: int = 8
) -> int:
    """Key distinct messages by email and append them to the same-named topics in ``targets``.

    Messages are partitioned by the CRC-32 of the email, or by offset if there is no email. New
    offsets are assigned in send-time order. Values and timestamps are unchanged, and the source
    partition and offset are retained (see ``REKEYED_MESSAGE``). Returns the number of messages.
    """
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    source_columns = [*POSITION_COLUMNS, "msg_time", "msg_time_type", "msg_value"]
    key = email_key().cast("binary")
    keyed = decode(
        messages.select(source_columns).distinct(),
        select_fields(USER_SCHEMA, "email"),
        keep=source_columns,
    ).withColumns(
        {
            "source_partition": F.col("msg_partition"),
            "source_offset": F.col("msg_offset"),
            "sent": F.unix_micros("msg_time"),
            "msg_key": key,
            "msg_partition": F.pmod(
                F.coalesce(F.crc32(key), "msg_offset"), num_partitions
            ).cast("int"),
        }
    )
    keyed = materialize_if_large(keyed.drop("email", "msg_offset"), "rekeyed")
    order_columns = ["sent", "source_partition", "source_offset"]
    with_offsets = scan(
        keyed,
        TOPIC_PARTITION_COLUMNS,
        order_columns,
        msg_offset=preceding_sum(F.lit(1)),
    )
    message_count = targets.append_placed(with_offsets.select(REKEYED_MESSAGE.names))
    drop_materialized(keyed)
    return message_count
