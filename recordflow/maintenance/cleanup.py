"""Clean up landed data. Results are written to new tables; the source is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow import storage
from recordflow.operators.lookup import lookup
from recordflow.operators.ordered import scan, preceding_sum
from recordflow.operators.skew import materialize_if_large
from recordflow.schemas import LANDED_LINE_SCHEMA
from recordflow.sinks.files import write_table
from recordflow.sources.landed import (
    filter_data_lines,
    is_blank,
    is_hidden,
    parse_landed_users,
    with_topic,
)
from recordflow.sources.synthetic import Fallback
from recordflow.workspace import materialize


def find_replays(lines: DataFrame) -> DataFrame:
    """Match each file to the earliest file in its topic with the same sequence of data lines.

    A file's fingerprint is the sum of 240 bits of SHA-256 over each line and its rank. Sums support
    partial aggregation, so no file has to fit in a single task.
    """
    digests = filter_data_lines(lines).select(
        "topic",
        "file_path",
        "line_no",
        "modified_at",
        F.unhex(F.sha2("line_text", 256)).alias("digest"),
    )
    rank_bytes = F.col("rank").cast("string").cast("binary")
    hash_parts = [
        F.conv(F.substring("placed", start, 15), 16, 10) for start in (1, 16, 31, 46)
    ]
    files = (
        scan(digests, ["file_path"], ["line_no"], rank=preceding_sum(F.lit(1)))
        .withColumn("placed", F.sha2(F.concat("digest", rank_bytes), 256))
        .groupBy("file_path", "topic")
        .agg(
            F.count("*").alias("line_count"),
            F.min("modified_at").alias("written_at"),
            F.array(*(F.sum(part.cast("decimal(28,0)")) for part in hash_parts)).alias(
                "fingerprint"
            ),
        )
    )
    files = materialize(files, "fingerprints")
    dedup_keys = ["topic", "line_count", "fingerprint"]
    earliest_path = F.min_by("file_path", F.struct("written_at", "file_path"))
    originals = files.groupBy(*dedup_keys).agg(earliest_path.alias("original_path"))
    is_replay = F.col("original_path") != F.col("file_path")
    return lookup(files, originals, dedup_keys).select(
        "file_path",
        "topic",
        "line_count",
        "original_path",
        is_replay.alias("is_replay"),
    )


def drop_replays(lines: DataFrame, target: str) -> DataFrame:
    """Write data lines to ``<target>/lines``, excluding replayed files.

    Only whole files are deduplicated, so legitimately repeated users are preserved. Returns the
    ``find_replays`` report, which is also written to ``<target>/files``.
    """
    report = write_table(find_replays(lines), storage.join(target, "files"))
    replays = report.where("is_replay").select("file_path")
    deduplicated_lines = lookup(
        filter_data_lines(lines), replays, ["file_path"], "left_anti"
    )
    deduplicated_lines.write.parquet(storage.join(target, "lines"))
    return report


def triage_hidden_files(lines: DataFrame) -> DataFrame:
    """Classify each hidden file by whether deleting it would lose data from its topic.

    Failed writes leave such files behind. The ``verdict`` is ``marker`` for a file without text,
    ``redundant`` if all of its lines also appear in visible files, and ``salvage`` otherwise.
    """
    hashed = with_topic(lines).withColumn("digest", F.unhex(F.sha2("line_text", 256)))
    join_keys = ["topic", "digest"]
    hidden = hashed.where(is_hidden()).select(
        "file_path", *join_keys, (~is_blank()).alias("has_text")
    )
    hidden = materialize_if_large(hidden, "leftovers")
    visible = hashed.where(~is_hidden()).select(join_keys)
    landed = lookup(
        visible, hidden.select(join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    is_unique = F.col("has_text") & F.col("is_landed").isNull()
    verdict = (
        F.when(F.col("line_count") == 0, "marker")
        .when(F.col("unique_lines") == 0, "redundant")
        .otherwise("salvage")
    )
    return (
        lookup(hidden, landed.withColumn("is_landed", F.lit(True)), join_keys)
        .groupBy("file_path", "topic")
        .agg(
            F.count_if("has_text").alias("line_count"),
            F.count_if(is_unique).alias("unique_lines"),
        )
        .withColumn("verdict", verdict)
    )


def purge_synthetic(lines: DataFrame, fallback: Fallback, target: str) -> DataFrame:
    """Remove synthetic users from landed lines and return a per-file report.

    Writes three tables under ``target``: ``quarantine`` (the removed lines), ``replaced_files``
    (the files that contained them) and ``lines`` (the remaining lines of those files).
    """
    line_cols = [*LANDED_LINE_SCHEMA.names, "topic"]

    def flag_synthetic(df: DataFrame) -> DataFrame:
        return fallback.with_matches(parse_landed_users(df, line_cols), "is_synthetic")

    synthetic_lines = flag_synthetic(lines).where("is_synthetic").select(line_cols)
    synthetic_lines = write_table(synthetic_lines, storage.join(target, "quarantine"))
    affected_files = synthetic_lines.groupBy("file_path").agg(
        F.count("*").alias("lines_removed")
    )
    affected_files = write_table(affected_files, storage.join(target, "replaced_files"))

    affected_lines = lookup(lines, affected_files, ["file_path"], "left_semi")
    retained_lines = (
        flag_synthetic(affected_lines).where("NOT is_synthetic").select(line_cols)
    )
    retained_lines.write.parquet(storage.join(target, "lines"))

    n_before = F.col("lines_before")
    n_removed = F.col("lines_removed")
    action = (
        F.when(n_removed == 0, "untouched")
        .when(n_removed == n_before, "deleted")
        .otherwise("rewritten")
    )
    return (
        filter_data_lines(lines)
        .groupBy("file_path")
        .agg(F.count("*").alias("lines_before"))
        .join(affected_files, "file_path", "left")
        .fillna({"lines_removed": 0})
        .withColumns({"lines_after": n_before - n_removed, "action": action})
    )
