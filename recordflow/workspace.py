"""Scratch space in the cluster's shared folder, so intermediate results survive executor loss."""

import functools
import tempfile
import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Storage path of each table created by ``materialize`` in this process.
_MATERIALIZED_TABLE_PATHS: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("tables of the running step")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    return storage.join(
        _get_shared_folder(spark), "recordflow", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and return that table.

    This truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics for
    join planning and allows column pruning.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    # The table replaces the upstream shuffle files, so they can be cleaned up immediately.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    table = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_TABLE_PATHS[table] = path
    _STEP_TABLES.get([]).append(table)
    return table


def materialize_step(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``step`` and drop the intermediate tables it created."""
    intermediate_tables: list[DataFrame] = []
    token = _STEP_TABLES.set(intermediate_tables)
    try:
        df = step()
    finally:
        _STEP_TABLES.reset(token)
    table = materialize(df, label)
    drop_materialized(*intermediate_tables)
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, so only data written by this process can be deleted.
    """
    for table in tables:
        if path := _MATERIALIZED_TABLE_PATHS.pop(table, None):
            fs, hadoop_path = storage.get_fs_and_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="recordflow-")
