"""Deterministic sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lot() -> Column:
    """Hash the row's values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.to_json(F.struct("*"))), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows uniformly, in an order independent of partitioning."""
    # Pre-filter so that each task does not send its own ``max_rows`` rows to the final merge.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    sampled_df = df.select(F.struct("*").alias("row"), lot().alias("lot")).where(
        F.col("lot") < fraction
    )
    return sampled_df.orderBy("lot").limit(max_rows).select("row.*")
