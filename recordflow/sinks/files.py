"""Plain Parquet and newline-delimited JSON output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.folders import from_folder_name, to_folder_name
from recordflow.operators.codec import JSON_WRITE_OPTIONS
from recordflow.schemas import TEXT, USER_SCHEMA, concat_schemas, struct_of


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Run ``write_fn`` and return the row count, collected in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> int:
    """Append to a Parquet table and return the number of rows written."""
    return write_and_count(
        df, lambda observed: observed.write.mode("append").parquet(path)
    )


def append_json_lines(df: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Append one JSON line per record. Null fields are omitted, so an all-null record is ``{}``."""
    writer = df.write.mode("append").partitionBy(*folders).options(**JSON_WRITE_OPTIONS)
    writer.json(path, ignoreNullFields=True)


def with_topic_folder(df: DataFrame) -> DataFrame:
    """Encode ``topic`` as a directory name for use with ``partitionBy``."""
    return df.withColumn("topic", to_folder_name(F.col("topic")))


def append_topic_folders(df: DataFrame, path: str) -> None:
    """Append JSON Lines partitioned by ``topic``, rebalancing for reasonable file sizes."""
    append_json_lines(with_topic_folder(df).hint("rebalance", "topic"), path, ["topic"])


def read_topic_folders(
    spark: SparkSession, path: str, schema: StructType = USER_SCHEMA
) -> DataFrame:
    """Read JSON Lines partitioned by topic, decoding ``topic`` from the directory name."""
    df = spark.read.schema(concat_schemas(schema, struct_of(topic=TEXT))).json(path)
    return df.select(from_folder_name(F.col("topic")).alias("topic"), *schema.names)
