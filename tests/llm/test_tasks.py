"""Test that tables are repartitioned only when their file layout would leave cores idle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.llm.tasks import repartition_for_cores
from tests.llm.corpus import generate_prose
from tests.support.compare import assert_same_rows
from tests.support.fixtures import settings

PASSAGE = generate_prose(0, 2000)
ROWS = [(n, f"{n} {PASSAGE}") for n in range(200)]


def round_trip_parquet(spark, directory, rows, files):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    for file_index in range(files):
        records = [dict(zip(schema.names, row)) for row in rows[file_index::files]]
        path = directory / f"{file_index}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), path, compression="none")
    return spark.read.parquet(str(directory))


def test_repartitions_single_file_across_tasks(spark, tmp_path):
    repartitioned = repartition_for_cores(
        round_trip_parquet(spark, tmp_path, ROWS, files=1)
    )
    n_partitions = repartitioned.select(F.spark_partition_id()).distinct().count()
    assert n_partitions == min(2, spark.sparkContext.defaultParallelism)
    assert_same_rows(repartitioned, ROWS)


@pytest.mark.parametrize(
    "n_rows, files, split",
    [(200, 2, "128m"), (200, 1, "1k"), (5, 1, "128m"), (0, 1, "128m")],
)
def test_skips_repartition_for_well_partitioned_and_tiny_tables(
    spark, tmp_path, n_rows, files, split
):
    df = round_trip_parquet(spark, tmp_path, ROWS[:n_rows], files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        assert repartition_for_cores(df) is df
