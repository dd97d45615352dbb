"""An exact edit-distance self-join that avoids all-pairs comparison within large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.lookup import lookup
from recordflow.operators.skew import materialize_if_large, get_shuffle_partitions
from recordflow.workspace import materialize, drop_materialized

MAX_EDIT_DISTANCE = 2


def find_fuzzy_matches(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Find row pairs in each group whose ``text`` differs by one or two code point edits.

    Input rows must be unique and non-null on ``keys`` and ``text``. The result holds the two rows
    as structs ``a`` and ``b``, in ascending text order, and their Levenshtein ``distance``.
    """
    df = materialize_if_large(df, "texts")
    repeated_keys = (
        df.groupBy(*keys).agg(F.count("*").alias("_size")).where(F.col("_size") > 1)
    )
    records = lookup(df, repeated_keys, keys, "left_semi").select(
        F.monotonically_increasing_id().alias("id"),
        F.xxhash64(*keys).alias("group"),
        F.col(text).alias("text"),
        F.struct(*df.columns).alias("row"),
    )
    records = materialize(records, "spellings")
    pairs = _candidates(records.drop("row"))
    for side in "ab":
        side_df = records.select(
            F.col("id").alias(f"id_{side}"), F.col("row").alias(side)
        )
        pairs = lookup(pairs, side_df, [f"id_{side}"], "probe")

    left, right = F.col("a"), F.col("b")
    in_order = left[text] < right[text]
    same_group = F.struct(*(left[key] for key in keys)) == F.struct(
        *(right[key] for key in keys)
    )
    return (
        pairs.where(same_group)
        .select(
            F.when(in_order, left).otherwise(right).alias("a"),
            F.when(in_order, right).otherwise(left).alias("b"),
            F.levenshtein(left[text], right[text], MAX_EDIT_DISTANCE).alias("distance"),
        )
        .where(F.col("distance") > 0)
    )


def _candidates(records: DataFrame) -> DataFrame:
    """Generate candidate id pairs, including every pair within two edits.

    Two edits leave one of a string's three segments intact, so segments serve as blocking keys.
    Strings in hot buckets are instead joined on variants made by deleting up to two characters,
    which only similar strings share. A string of length n has about n * n / 2 variants, so a
    bucket counts as hot above that size.
    """
    segments = _generate_segments(records)
    hot_buckets = (
        segments.where("is_own")
        .groupBy("signature", "shorter")
        .count()
        .where(F.col("count") > F.col("shorter") ** 2 / 2)
    )
    hot_buckets = materialize(hot_buckets, "crowded-thirds")
    rare_segments = lookup(
        segments.where("is_own"), hot_buckets, ["signature"], "left_anti"
    )
    segment_index = materialize(
        rare_segments.select("signature", F.struct("id", "text").alias("a")), "thirds"
    )
    # Salt the probe side: any number of longer strings may look up the same rare segment.
    probes = segments.select("signature", F.struct("id", "text").alias("b"))
    in_order = (F.length("a.text") < F.length("b.text")) | (
        F.col("a.id") < F.col("b.id")
    )
    is_match = F.levenshtein("a.text", "b.text", MAX_EDIT_DISTANCE) > 0
    pairs = _select_id_pairs(
        lookup(probes, segment_index, ["signature"], "probe").where(in_order & is_match)
    )
    if not hot_buckets.isEmpty():
        hot_records = lookup(segments, hot_buckets, ["signature"], "left_semi").select(
            records.columns
        )
        variants = _generate_deletion_variants(
            hot_records.repartition(get_shuffle_partitions(records), "id").distinct()
        )
        # Prevent a broadcast join: Spark's size estimates ignore the many variants per row.
        joined = (
            variants.hint("merge").alias("a").join(variants.alias("b"), "signature")
        )
        pairs = pairs.union(
            _select_id_pairs(joined.where(F.col("a.id") < F.col("b.id")))
        )
    pairs = materialize(pairs.distinct(), "spelling-pairs")
    drop_materialized(hot_buckets, segment_index)
    return pairs


def _select_id_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("a.id", "b.id"), F.greatest("a.id", "b.id")).toDF(
        "id_a", "id_b"
    )


def _generate_segments(records: DataFrame) -> DataFrame:
    """Hash each substring that could be an unedited segment of a match of length ``shorter``.

    The middle segment matters only if both others have an edit, in which case it has shifted by at
    most one position. ``is_own`` marks a string's own three segments.
    """
    text, length = F.col("text"), F.length("text")
    outer_len = (F.col("shorter") / 3).cast("int")
    middle_len = F.col("shorter") - 2 * outer_len
    segment_hashes = F.array(
        F.xxhash64(F.lit("first"), F.left(text, outer_len)),
        F.xxhash64(F.lit("last"), F.right(text, outer_len)),
        *(
            F.xxhash64(F.substring(text, outer_len + 1 + shift, middle_len))
            for shift in (0, -1, 1)
        ),
    )
    min_len = F.greatest(length - MAX_EDIT_DISTANCE, F.lit(0))
    return (
        records.withColumn("shorter", F.explode(F.sequence(min_len, length)))
        .select("*", F.posexplode(segment_hashes).alias("place", "piece"))
        .withColumn("is_own", (F.col("shorter") == length) & (F.col("place") < 3))
        .withColumn("signature", F.xxhash64("group", "shorter", "piece"))
    )


def _generate_deletion_variants(records: DataFrame) -> DataFrame:
    """Generate variant signatures, deleting left to right and once per run of equal characters.

    Deleting at the position past the end is a no-op.
    """
    text = F.col("text")
    pos = F.col("at")
    start = F.col("start")
    variants = records.withColumn("start", F.lit(1))
    for _ in range(MAX_EDIT_DISTANCE):
        variants = (
            variants.withColumn("at", F.explode(F.sequence(start, F.length(text) + 1)))
            .where(
                (pos == start)
                | (F.substring(text, pos, 1) != F.substring(text, pos - 1, 1))
            )
            .withColumns({"start": pos, "text": F.overlay(text, F.lit(""), pos, 1)})
        )
    return variants.select("id", F.xxhash64("group", "text").alias("signature"))
