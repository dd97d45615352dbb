"""Helpers for converting between Parquet test data, Python rows and DataFrames."""

import functools
from collections import namedtuple
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """Expose each table as a list of named tuples, e.g. ``tables.flat_users``."""

    folder: str

    def __getattr__(self, name):
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return _read_parquet_rows(f"{self.folder}/{name}.parquet")


def write_tables(folder, rows_by_table):
    for name, rows in rows_by_table.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return Tables(str(folder))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. ``schema`` is a StructType, DDL or a table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as named tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


@functools.cache
def _read_parquet_rows(path):
    return collect_rows(pq.read_table(path))
