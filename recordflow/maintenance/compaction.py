"""Compact the small files produced by frequent landing runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from recordflow import storage
from recordflow.functions.folders import from_folder_name
from recordflow.functions.times import utc_date
from recordflow.operators.lookup import lookup
from recordflow.operators.skew import get_shuffle_partitions
from recordflow.schemas import LONG, TEXT, concat_schemas, struct_of
from recordflow.sinks.commits import STAGING_DIR, Commit, CommitFolder
from recordflow.sinks.files import with_topic_folder, write_table
from recordflow.sources.landed import filter_data_lines
from recordflow.workspace import materialize, create_local_df

_PARTITION_SCHEMA = struct_of(landed_date=DateType(), topic=TEXT)
_COUNTS_SCHEMA = concat_schemas(
    _PARTITION_SCHEMA, struct_of(line_count=LONG, text_bytes=LONG, output_files=LONG)
)


class CompactionError(RuntimeError):
    """Raised when the compacted line counts do not match the source."""


def compact(
    lines: DataFrame,
    target: str,
    before: date | None = None,
    file_bytes: int = 256 * 2**20,
    min_file_lines: int = 1000,
    days_per_batch: int = 7,
) -> DataFrame:
    """Rewrite the data lines under ``target``, partitioned by UTC date and topic.

    Text is preserved, except that embedded line breaks become spaces. Each partition gets files of
    about ``file_bytes``, written by separate tasks and capped at one file per ``min_file_lines``
    lines. Returns one row of counts per partition.

    Each day is committed separately after its line counts are validated. Later runs write only new
    days and validate the rest against their stored counts without listing files. Use ``before`` to
    exclude days still receiving data: a day that has changed since its commit raises an error.
    """
    spark = lines.sparkSession
    landed_date = F.col("landed_date")
    source = filter_data_lines(lines).select(
        "topic",
        utc_date("modified_at").alias("landed_date"),
        "file_path",
        "line_no",
        F.octet_length("line_text").alias("bytes"),
        F.regexp_replace("line_text", r"[\r\n]", " ").alias("value"),
    )
    source = source.where(landed_date < before) if before else source
    n_files = F.least(
        F.ceil(F.sum("bytes") / file_bytes), F.ceil(F.count("*") / min_file_lines)
    )
    plan = source.groupBy(_PARTITION_SCHEMA.names).agg(
        F.count_distinct("file_path").alias("source_files"),
        F.count("*").alias("source_lines"),
        n_files.alias("files"),
    )
    plan = materialize(plan, "compaction")

    folder = CommitFolder(spark, target, "landed_date")
    days = sorted(row[0] for row in plan.select(landed_date).distinct().collect())
    commits = {day: folder.find(day.isoformat()) for day in days}
    pending_days = [day for day in days if not commits[day]]
    for start in range(0, len(pending_days), days_per_batch):
        batch = pending_days[start : start + days_per_batch]
        staging_path = _write(
            source.where(landed_date.isin(batch)),
            plan.where(landed_date.isin(batch)),
            folder,
        )
        for day in batch:
            partition_path = storage.join(staging_path, f"landed_date={day}")
            commits[day] = folder.adopt(
                day.isoformat(), partition_path, _counts_name(staging_path)
            )
    return _validate_counts(
        plan, _read_committed_counts(folder, list(commits.values())), target
    )


def _read_committed_counts(folder: CommitFolder, commits: list[Commit]) -> DataFrame:
    """Read each day's counts from the batch that committed it, ignoring earlier failed attempts."""
    if not commits:
        return create_local_df(folder.spark, [], _COUNTS_SCHEMA)
    paths = {
        storage.escape_glob(storage.join(folder.root, commit.note))
        for commit in commits
    }
    counts_dir = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)
    is_committed = F.concat_ws(" ", "landed_date", counts_dir).isin(
        [f"{c.label} {c.note}" for c in commits]
    )
    return (
        folder.spark.read.schema(_COUNTS_SCHEMA)
        .parquet(*paths)
        .where(is_committed)
        .select(_COUNTS_SCHEMA.names)
    )


def _write(source: DataFrame, plan: DataFrame, folder: CommitFolder) -> str:
    """Stage a batch of days, read it back to store and validate its counts, and return its path."""
    staging_path = folder.stage()
    file_number = F.pmod(F.xxhash64("file_path", "line_no"), "files")
    sharded = (
        lookup(
            source,
            plan.select(*_PARTITION_SCHEMA.names, "files"),
            _PARTITION_SCHEMA.names,
        )
        .select(*_PARTITION_SCHEMA.names, "value", file_number.alias("file"))
        .repartition(get_shuffle_partitions(source), *_PARTITION_SCHEMA.names, "file")
        .drop("file")
    )
    with_topic_folder(sharded).write.partitionBy(_PARTITION_SCHEMA.names).text(
        staging_path
    )
    reader = folder.spark.read.schema(
        concat_schemas(struct_of(value=TEXT), _PARTITION_SCHEMA)
    )
    counts = (
        reader.text(storage.escape_glob(staging_path))
        .groupBy(*_PARTITION_SCHEMA.names, "_metadata.file_name", "_metadata.file_size")
        .agg(F.count("*").alias("lines"))
        .groupBy("landed_date", from_folder_name(F.col("topic")).alias("topic"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.col("file_size") - F.col("lines")).alias("text_bytes"),
            F.count("*").alias("output_files"),
        )
    )
    _validate_counts(
        plan,
        write_table(counts, storage.join(folder.root, _counts_name(staging_path))),
        staging_path,
    )
    return staging_path


def _counts_name(staging_path: str) -> str:
    return "_counts" + staging_path.rpartition(STAGING_DIR)[2]


def _validate_counts(plan: DataFrame, counts: DataFrame, path: str) -> DataFrame:
    report = plan.join(counts, ["topic", "landed_date"], "full")
    if not report.where(
        ~F.col("source_lines").eqNullSafe(F.col("line_count"))
    ).isEmpty():
        raise CompactionError(f"the line counts in {path} differ from the source")
    return report.drop("source_lines", "files")
