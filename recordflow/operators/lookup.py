"""A skew-aware lookup join for many rows per key on the left and few on the right."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators import skew
from recordflow.schemas import select_fields

# Streams cannot be sampled in advance, so every key uses a fixed number of salt buckets.
_STREAM_SALT_BUCKETS = 32


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` without sending a hot key to a single task.

    A lookup table within the broadcast threshold is left for Spark to broadcast. Otherwise, rows
    with hot keys are salted by a hash of their content, and only those keys' lookup rows are
    replicated. ``how`` is ``left``, ``inner``, ``probe``, ``left_semi`` or ``left_anti``. The join
    keys of ``df`` are read twice, so materialize it first if it is expensive to compute.

    ``probe`` is an inner join that never broadcasts ``df``. Use it when Spark greatly underestimates
    the size of ``df``: exploded rows inherit their input's size estimate, and pairs compress well.
    """
    if how not in ("left", "inner", "probe", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    can_broadcast = skew.is_broadcastable(lookup_df)
    if how == "probe":
        how = "inner"
        lookup_df = lookup_df.hint("broadcast" if can_broadcast else "merge")
    salt_buckets = None if can_broadcast else _estimate_salt_buckets(df, keys)
    if salt_buckets is None:
        return df.join(lookup_df, list(keys), how)
    # Hashing the partition ID spreads even identical rows and keeps salts stable across task retries.
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), salt_buckets)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count, proportional to its frequency, or None if no key is hot."""
    if df.isStreaming:
        return F.lit(_STREAM_SALT_BUCKETS)
    hashes_by_bucket_count: dict[int, set[int]] = {}
    for (key_hash,), frequency in Counter(skew.sample_hot_key_rows(df, keys)).items():
        hashes_by_bucket_count.setdefault(1 << frequency.bit_length(), set()).add(
            key_hash
        )
    if not hashes_by_bucket_count:
        return None
    key_schema = select_fields(df.schema, *keys)
    bucket_exprs = (
        F.when(skew.key_hash_in(key_schema, hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    )
    return F.coalesce(*bucket_exprs, F.lit(1))
