"""Pytest fixtures for the Spark session and test datasets.

``TEST_DATA_DIR`` points to the generated tables. ``TEST_TABLES`` is an optional comma-separated
list of its subdirectories to use; ``built`` and ``empty`` select tables created by these fixtures.
"""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from recordflow.operators.components import FINISH_SETTING
from recordflow.operators.skew import SAMPLE_RATE_SETTING
from tests.support import odd_tables
from tests.support.tables import Tables, write_tables

TABLE_SETS = os.environ.get("TEST_TABLES", "sf0.001,built").split(",")

# Disable small-input optimisations so that small datasets exercise the large-input code paths.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SAMPLE_RATE_SETTING: "1",
    FINISH_SETTING: "0",
}

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@contextlib.contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Disable the slow C2 JIT compiler, which does not benefit thousands of short jobs.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large, fractional-hour UTC offset to expose any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with settings(spark, LARGE_INPUT_CONFIG if request.param == "large" else {}):
        yield


@pytest.fixture
def written_joins(monkeypatch):
    """Capture the joins in the physical plan of each Parquet write in a test, one line per join."""
    joins = []
    original_parquet = DataFrameWriter.parquet

    def record_joins_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        joins.extend(
            line.lstrip(" :+-") for line in plan.splitlines() if "Join " in line
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_joins_and_write)
    return joins


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("built"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    rows_by_table = {
        name: rows if "fallback" in name else []
        for name, rows in odd_tables.build().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(params=TABLE_SETS)
def tables(request):
    if request.param == "built":
        request.getfixturevalue("as_if_large")
    if request.param in ("built", "empty"):
        return request.getfixturevalue(f"{request.param}_tables")
    return Tables(str(Path(os.environ["TEST_DATA_DIR"]) / request.param))
