"""Data skew detection: find hot keys that have too many rows for one task.

Sampling only affects how work is partitioned, never the results.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.workspace import materialize

SAMPLE_RATE_SETTING = "spark.recordflow.skew.sampleRate"
_DEFAULT_SAMPLE_RATE = "0.001"

# Rows sampled per shuffle partition. A key with this many sampled rows would fill a partition.
_ROWS_PER_PARTITION = 16
_MIN_SAMPLE_ROWS = 256
_MAX_SAMPLE_ROWS = 100_000
_SAMPLING_TASKS = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` unless it is small enough to broadcast.

    This makes large inputs cheap to reread and corrects overestimated sizes.
    """
    return df if is_broadcastable(df) else materialize(df, label)


def get_shuffle_partitions(df: DataFrame) -> int:
    return df.sparkSession._jconf.numShufflePartitions()


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def key_hash_in(key_schema: StructType, hashes: set[int]) -> Column:
    """Check whether a row's ``key_hash`` is in ``hashes``, casting keys to ``key_schema`` first."""
    casts = ", ".join(
        f"try_cast(`{key.name}` AS {key.dataType.simpleString()})" for key in key_schema
    )
    return F.expr(
        f"xxhash64({casts}) IN ({', '.join(f'{value}L' for value in sorted(hashes))})"
    )


def sample_hot_key_rows(
    df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> list[Row]:
    """Return a bounded, sorted sample of ``(key_hash, *extra_cols)`` rows for hot keys."""
    rate = float(df.sparkSession.conf.get(SAMPLE_RATE_SETTING, _DEFAULT_SAMPLE_RATE))
    target_size = _ROWS_PER_PARTITION * get_shuffle_partitions(df)
    sample_size = min(max(target_size, _MIN_SAMPLE_ROWS), _MAX_SAMPLE_ROWS)
    # A few tasks each sample a fixed quota, so neither task nor result size grows with the input.
    sample_window = Window.partitionBy(F.pmod("_lot", F.lit(_SAMPLING_TASKS))).orderBy(
        "_lot"
    )
    sample = (
        df.select(key_hash(keys).alias("_key"), *extra_cols)
        .withColumn(
            "_lot", F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 1)
        )
        .where(F.col("_lot") <= rate * 2.0**63)
        .withColumn("_place", F.row_number().over(sample_window))
        .where(F.col("_place") <= sample_size // _SAMPLING_TASKS)
        .select("_key", *extra_cols)
        .collect()
    )
    key_counts = Counter(row[0] for row in sample)
    return sorted(row for row in sample if key_counts[row[0]] >= _ROWS_PER_PARTITION)
