"""Batch and streaming readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.schemas import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size, so a failure repeats one batch, not the full run.
DEFAULT_BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, oldest first."""
    if storage.is_file(spark, path):
        # The streaming file source accepts directories and globs, but not a plain file path.
        path = f"{storage.escape_glob(path[:-1])}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True)
        .parquet(path)
    )
