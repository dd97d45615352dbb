"""Read landed files as lines and parse them into user records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow import storage
from recordflow.functions.folders import from_folder_name
from recordflow.operators.codec import decode
from recordflow.operators.ordered import scan, preceding_sum
from recordflow.schemas import LANDED_LINE_SCHEMA
from recordflow.sinks.commits import STAGING_DIR

HEALTH_MARKER = "healthcheck/_SUCCESS"

# Metadata directories that a landing job keeps alongside its output.
CHECKPOINTS = "checkpoints"
AUDITS = "audit"
WRITE_LOGS = "write_log"

# Failed writes leave files here. Spark reads a hidden directory only if given its explicit path.
_TEMP_DIR_PATTERNS = (
    "_temporary",
    "_temporary/*/_temporary",
    STAGING_DIR,
    f"{STAGING_DIR}/*/_temporary",
    f"{STAGING_DIR}/*/_temporary/*/_temporary",
)


def read_landed_lines(
    spark: SparkSession, root: str, topic: str | None = None
) -> DataFrame:
    """Read all lines under ``root`` as ``schemas.LANDED_LINE_SCHEMA`` plus ``topic``.

    ``root`` is a single landing job's output if ``topic`` is given or it has the health marker.
    Otherwise each subdirectory, except checkpoints and logs, holds one topic and is named
    ``<topic>`` or ``topic=<topic>``. Temporary files from failed writes are included. Large files
    are split across tasks, and line numbers are assigned afterwards.
    """
    root_uri = storage.qualify_path(spark, root).rstrip("/")
    if topic is None and storage.exists(spark, storage.join(root, HEALTH_MARKER)):
        topic = root_uri.rpartition("/")[2]
    folders = [root]
    if topic is None:
        topic_folders = set(storage.iter_glob(spark, root, "[!_.]*")) - {
            CHECKPOINTS,
            AUDITS,
            WRITE_LOGS,
        }
        folders = [storage.join(root, name) for name in topic_folders]
    folders += [
        storage.join(folder, temp_dir)
        for folder in {root, *folders}
        for pattern in _TEMP_DIR_PATTERNS
        for temp_dir in storage.iter_glob(spark, folder, pattern)
    ]
    depth = root_uri.count("/") + 1
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]*/){{{depth}}}", ""
    )
    patterns = [storage.escape_glob(folder) for folder in folders]
    lines = spark.read.text(patterns, recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    partition_value = F.nullif(
        F.regexp_extract("file_path", r"(?:\A|/)topic=([^/]+)/", 1), F.lit("")
    )
    topic_from_path = F.coalesce(
        from_folder_name(partition_value), F.substring_index("file_path", "/", 1)
    )
    return (
        scan(lines, ["file_path"], ["split", "row"], earlier=preceding_sum(F.lit(1)))
        .withColumn("line_no", F.col("earlier") + 1)
        .select(
            *LANDED_LINE_SCHEMA.names,
            F.coalesce(F.lit(topic), topic_from_path).alias("topic"),
        )
    )


def with_topic(lines: DataFrame) -> DataFrame:
    """Derive ``topic`` from the first path segment unless the column already exists."""
    if "topic" in lines.columns:
        return lines
    return lines.withColumn("topic", F.substring_index("file_path", "/", 1))


def is_hidden() -> Column:
    """Match lines in marker or temporary files, where a path segment starts with ``_`` or ``.``."""
    return F.col("file_path").rlike(r"(\A|/)[_.]")


def is_blank() -> Column:
    return ~F.col("line_text").rlike(r"\S")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of non-hidden files, with their ``topic``."""
    return with_topic(lines).where(~is_hidden() & ~is_blank())


def parse_landed_users(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each data line into user columns (all null if malformed) plus the ``keep`` columns."""
    return decode(filter_data_lines(lines), keep=keep, value="line_text")
