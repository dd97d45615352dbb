"""A Parquet table of users, partitioned by nation and loaded incrementally from landed lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow import storage
from recordflow.functions.folders import to_folder_name
from recordflow.functions.users import is_empty_user
from recordflow.schemas import (
    LANDED_LINE_SCHEMA,
    TEXT,
    USER_SCHEMA,
    concat_schemas,
    select_fields,
    struct_of,
)
from recordflow.sources.landed import parse_landed_users
from recordflow.streaming import runner

_SOURCE_COLUMNS = ("file_path", "line_no", "modified_at")
_ROW_SCHEMA = concat_schemas(
    select_fields(LANDED_LINE_SCHEMA, *_SOURCE_COLUMNS), USER_SCHEMA
)
_MAX_FOLDER_NAME_LENGTH = 200


@dataclass(frozen=True)
class NationTable:
    """Users partitioned by escaped ``nation``, with the original value stored in ``exact_nation``.

    Escaping leaves plain names unchanged, so other engines can filter on them too.
    """

    root: str

    @property
    def path(self) -> str:
        return storage.join(self.root, "table")

    def follow(
        self, lines: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends each parseable landed line exactly once."""
        users = (
            parse_landed_users(lines, keep=_SOURCE_COLUMNS)
            .where(~is_empty_user())
            .withColumns(
                {"exact_nation": F.col("nation"), "nation": _folder(F.col("nation"))}
            )
            .hint("rebalance", "nation")
        )
        writer = users.writeStream.format("parquet").partitionBy("nation")
        spark = lines.sparkSession
        checkpoint = storage.join(self.root, "checkpoint")
        return runner.start_file_sink(
            spark, writer, self.path, checkpoint, poll_seconds
        )

    def read(
        self, spark: SparkSession, nations: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering to ``nations`` with partition pruning."""
        df = spark.read.schema(
            concat_schemas(_ROW_SCHEMA, struct_of(exact_nation=TEXT))
        ).parquet(self.path)
        if nations is not None:
            partition_filter = F.col("nation").isin(
                [_folder(F.lit(nation)) for nation in nations]
            )
            df = df.where(partition_filter & F.col("exact_nation").isin(*nations))
        return df.withColumn("nation", F.col("exact_nation")).select(_ROW_SCHEMA.names)


def _folder(nation: Column) -> Column:
    escaped_name = to_folder_name(nation)
    return F.when(
        F.length(escaped_name) > _MAX_FOLDER_NAME_LENGTH, F.sha2(nation, 256)
    ).otherwise(escaped_name)
