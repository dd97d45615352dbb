"""Running vectorised code on executors, in pieces of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import ragged

# Working memory is some twenty times the text in hand, so this keeps a worker near 200 MB.
CHUNK_BYTES = 8 * 2**20

# Less stored text than this is not worth a task of its own.
_MIN_TASK_BYTES = 2**20


def repartition_for_cores(table: DataFrame) -> DataFrame:
    """A table of files, dealt out anew if reading it would leave cores idle.

    Spark sizes its splits for cheap scans, but work on texts costs far more than moving them. A
    table with a file or a full split for every core, as any large one has, is not shuffled.
    """
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size >= cores * spark._jconf.filesMaxPartitionBytes():
        return table
    tasks = min(cores, size // _MIN_TASK_BYTES)
    return (
        table.repartition(tasks)
        if tasks >= 2 * max(len(table.inputFiles()), 1)
        else table
    )


def sanitize_text(column: str | Column) -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices within ``max_bytes``. A longer value comes whole, on its own."""
    for span in ragged.chunk_slices(pc.binary_length(values).to_numpy(), max_bytes):
        yield values[span]


def batched_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[str | Column], Column]:
    """A column function that gives ``function`` chunks of whole texts, without nulls."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        results = [
            function(chunk.cast(pa.string())) for chunk in chunks(texts, max_bytes)
        ]
        return pa.concat_arrays(results)

    over_chunks.__name__ = function.__name__
    vectorised = F.arrow_udf(over_chunks, result_type)
    return lambda column: vectorised(sanitize_text(column))


def records(**fields) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` together with the code of its classes. Callers bound its size."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


def pack_row(rows: DataFrame, keep: Sequence[str] | None) -> Column:
    """The caller's columns, or those in ``keep``, as a struct ``row`` where no name can clash."""
    return F.struct(*(["*"] if keep is None else [rows[name] for name in keep])).alias(
        "row"
    )


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """The columns in ``row``, then ``results``, which replace any of the same name."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(f"`{name}`", result)
    return rows.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _Pickled:
    payload: bytes

    def __reduce__(self):
        return pickle.loads, (self.payload,)
