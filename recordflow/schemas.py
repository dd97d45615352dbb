"""Explicit schemas. Inference is avoided because it costs a scan and drops all-null columns."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


USER_SCHEMA = struct_of(
    name=TEXT,
    gender=TEXT,
    address=TEXT,
    city=TEXT,
    nation=TEXT,
    zip=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    email=TEXT,
)
USER_COLUMNS = tuple(USER_SCHEMA.names)

# All leaf fields are strings so that both JSON numbers and JSON strings parse.
RAW_USER_SCHEMA = struct_of(
    gender=TEXT,
    name=struct_of(title=TEXT, first=TEXT, last=TEXT),
    location=struct_of(
        street=struct_of(number=TEXT, name=TEXT),
        city=TEXT,
        country=TEXT,
        postcode=TEXT,
        coordinates=struct_of(latitude=TEXT, longitude=TEXT),
    ),
    email=TEXT,
    login=struct_of(uuid=TEXT),
)

MESSAGE_SCHEMA = struct_of(
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIME,
    msg_time_type=INT,
    msg_key=BINARY,
    msg_value=BINARY,
)
TOPIC_PARTITION_COLUMNS = ("topic", "msg_partition")
POSITION_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "msg_offset")

FETCH_ATTEMPT_SCHEMA = struct_of(
    request_id=LONG,
    attempt=INT,
    run_id=LONG,
    url=TEXT,
    started_at=TIME,
    elapsed_ms=INT,
    http_status=INT,
    net_error=TEXT,
    body=TEXT,
)

LANDED_LINE_SCHEMA = struct_of(
    file_path=TEXT, line_no=LONG, modified_at=TIME, line_text=TEXT
)

# Composite key that identifies a single write in a landing job's log.
WRITE_KEY_COLUMNS = ("topic", "batch_id", "writer", "batch_at")

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "fetch_attempts": FETCH_ATTEMPT_SCHEMA,
    "landed_lines": LANDED_LINE_SCHEMA,
    "raw_users": concat_schemas(
        struct_of(raw_id=LONG, fetched_at=TIME), RAW_USER_SCHEMA
    ),
    "flat_users": concat_schemas(struct_of(record_id=LONG, seen_at=TIME), USER_SCHEMA),
    "checkpoint_offsets": struct_of(
        topic=TEXT,
        batch_id=LONG,
        msg_partition=INT,
        start_offset=LONG,
        end_offset=LONG,
        planned_at=TIME,
        committed_at=TIME,
    ),
    "batch_log": struct_of(
        topic=TEXT,
        batch_id=LONG,
        batch_at=TIME,
        phase=TEXT,
        record_count=LONG,
        writer=TEXT,
        logged_at=TIME,
    ),
    "producer_runs": struct_of(
        run_id=LONG,
        topic=TEXT,
        url=TEXT,
        scheduled_at=TIME,
        try_number=INT,
        started_at=TIME,
        duration_s=INT,
        interval_s=INT,
    ),
    "erasure_requests": struct_of(erasure_id=LONG, email=TEXT, requested_at=TIME),
    "fallback_names": struct_of(first_name=TEXT, title=TEXT, gender=TEXT),
    "fallback_surnames": struct_of(last_name=TEXT),
    "fallback_places": struct_of(
        city=TEXT,
        country=TEXT,
        street=TEXT,
        postcode=TEXT,
        latitude=TEXT,
        longitude=TEXT,
    ),
    "postal_areas": struct_of(
        area_id=LONG,
        country=TEXT,
        city=TEXT,
        postcode=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "events": struct_of(
        event_id=LONG,
        ts=TimestampNTZType(),
        user_id=LONG,
        event_type=TEXT,
        value=DOUBLE,
        props=TEXT,
    ),
}
