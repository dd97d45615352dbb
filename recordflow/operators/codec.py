"""Serialize records to JSON messages and deserialize them, for any schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.schemas import USER_SCHEMA

# Spark's default JSON timestamp formats only have millisecond precision.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def encode(
    records: DataFrame, schema: StructType = USER_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each record's schema fields, including nulls, as a keyless UTF-8 JSON message."""
    quoted_fields = (f"`{name.replace('`', '``')}`" for name in schema.names)
    payload = F.to_json(
        F.struct(*quoted_fields), {**JSON_WRITE_OPTIONS, "ignoreNullFields": "false"}
    )
    return records.select(
        F.lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        *keep,
    )


def decode(
    messages: DataFrame,
    schema: StructType = USER_SCHEMA,
    keep: Sequence[str | Column] = (),
    value: str = "msg_value",
) -> DataFrame:
    """Deserialize each JSON message into one row with the ``keep`` columns and the schema's fields.

    Decoding never fails. A field of the wrong type becomes null, and a value that is not a JSON
    object yields null for every field. Each value is parsed once regardless of downstream filters;
    pass a narrower schema to skip fields.
    """
    record = F.from_json(F.col(value).cast("string"), schema)
    return messages.select(*keep, F.inline(F.array(record)))
