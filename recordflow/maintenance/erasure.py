"""Apply user erasure requests to the landed files and the user directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow import storage
from recordflow.functions.users import email_key
from recordflow.operators.codec import decode
from recordflow.operators.lookup import lookup
from recordflow.schemas import (
    LANDED_LINE_SCHEMA,
    LONG,
    TEXT,
    USER_SCHEMA,
    select_fields,
    struct_of,
)
from recordflow.sinks.files import write_table
from recordflow.streaming.directory import UserDirectory
from recordflow.workspace import materialize, create_local_df

_REPLACED_FILE_SCHEMA = struct_of(file_path=TEXT, lines_left=LONG)
_COUNT_COLUMNS = (
    "lines_before",
    "files_before",
    "directory_before",
    "lines_after",
    "directory_after",
)


@dataclass(frozen=True)
class Erasure:
    """A single erasure run, written to the new folder ``target``. No erased data is stored there.

    ``replaced_files`` lists the landed files that contained erased records, and ``lines`` holds
    their remaining lines. Erasure is complete once a retention job has deleted those files and the
    directory's ``superseded`` folders.
    """

    target: str

    def run(
        self, requests: DataFrame, lines: DataFrame, directory: UserDirectory
    ) -> DataFrame:
        """Erase the records for each requested email and return counts before and after.

        Returns one row per requested ``email_key``, plus a null-key row for all other records.
        """
        keys = requests.groupBy(email_key().alias("email_key"))
        keys = keys.agg(F.min("requested_at").alias("requested_at")).dropna(
            subset="email_key"
        )
        keys = materialize(keys, "erasure-keys")
        line_counts = (
            _mask_unrequested_keys(_with_email_key(lines), keys)
            .groupBy("email_key", "file_path")
            .count()
        )
        line_counts = materialize(line_counts, "erasure-files")
        directory_counts = materialize(
            _count_by_email_key(directory.read(), keys, "directory_before"),
            "erasure-entries",
        )

        is_erased = F.col("email_key").isNotNull()
        files = line_counts.groupBy("file_path").agg(
            F.bool_or(is_erased).alias("changes"),
            F.sum(F.when(is_erased, 0).otherwise(F.col("count"))).alias("lines_left"),
        )
        replaced_files = write_table(
            files.where("changes").drop("changes"), self._path("replaced_files")
        )
        affected_lines = _with_email_key(
            lookup(lines, replaced_files, ["file_path"], "left_semi")
        )
        retained_lines = lookup(affected_lines, keys, ["email_key"], "left_anti")
        retained_lines.select(LANDED_LINE_SCHEMA.names).write.parquet(
            self._path("lines")
        )
        directory.table.delete(keys.select("email_key"))

        metrics = line_counts.groupBy("email_key").agg(
            F.sum("count").alias("lines_before"), F.count("*").alias("files_before")
        )
        for df in (
            directory_counts,
            _count_by_email_key(
                _with_email_key(self.remaining(lines)), keys, "lines_after"
            ),
            _count_by_email_key(directory.read(), keys, "directory_after"),
            keys,
            create_local_df(lines.sparkSession, [(None,)], struct_of(email_key=TEXT)),
        ):
            metrics = metrics.unionByName(df, allowMissingColumns=True)
        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        first_requested_at = F.min("requested_at").alias("requested_at")
        return metrics.groupBy("email_key").agg(first_requested_at, *totals)

    def remaining(self, lines: DataFrame) -> DataFrame:
        """Return the landed lines left after erasure, from both unchanged and rewritten files."""
        spark = lines.sparkSession
        replaced_files = spark.read.schema(_REPLACED_FILE_SCHEMA).parquet(
            self._path("replaced_files")
        )
        unchanged = lookup(lines, replaced_files, ["file_path"], "left_anti").select(
            LANDED_LINE_SCHEMA.names
        )
        return unchanged.union(
            spark.read.schema(LANDED_LINE_SCHEMA).parquet(self._path("lines"))
        )

    def _path(self, table: str) -> str:
        return storage.join(self.target, table)


def _with_email_key(lines: DataFrame) -> DataFrame:
    decoded = decode(
        lines,
        select_fields(USER_SCHEMA, "email"),
        keep=LANDED_LINE_SCHEMA.names,
        value="line_text",
    )
    return decoded.withColumn("email_key", email_key()).drop("email")


def _mask_unrequested_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Set ``email_key`` to null on rows with no matching erasure request."""
    flagged = lookup(
        df, keys.select("email_key", F.lit(True).alias("asked")), ["email_key"]
    )
    return flagged.withColumn("email_key", F.when(F.col("asked"), F.col("email_key")))


def _count_by_email_key(df: DataFrame, keys: DataFrame, count_col: str) -> DataFrame:
    masked = _mask_unrequested_keys(df.select("email_key"), keys)
    return masked.groupBy("email_key").agg(F.count("*").alias(count_col))
