"""Helpers for supplying test input to streams and simulating batch replays."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from recordflow.schemas import TABLE_SCHEMAS
from recordflow.sources.tables import stream_parquet


class StreamInputFolder:
    """A Parquet streaming source directory that uses the named table's schema."""

    def __init__(self, spark, folder, table_name):
        self.spark = spark
        self.folder = Path(folder)
        self.schema = TABLE_SCHEMAS[table_name]
        self.folder.mkdir()

    def add(self, rows):
        table = pa.Table.from_pylist(
            [row._asdict() for row in rows], to_arrow_schema(self.schema)
        )
        filename = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(table, self.folder / f".{filename}")
        (self.folder / f".{filename}").rename(self.folder / filename)

    def stream(self, **options):
        return stream_parquet(self.spark, str(self.folder), self.schema, **options)


def delete_last_commit(checkpoint):
    """Delete the latest commit to simulate a crash between a batch's write and its commit."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def deliver_with_replay(input_folder, rows, run_job, checkpoint):
    """Add rows in three batches, running the job after each and replaying the second."""
    for batch_index in range(3):
        input_folder.add(rows[batch_index::3])
        run_job()
        if batch_index == 1:
            delete_last_commit(checkpoint)
            run_job()
