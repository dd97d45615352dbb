"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once and aggregated to one row per distinct length. A corpus of T tokens has
at most sqrt(2 T) + 1 such rows. All statistics derive from their suffix sums, without a rescan.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tasks import batched_text_udf, share
from recordflow.llm.tokenizer import Encoder
from recordflow.operators.ordered import group_sum, preceding_max, scan, preceding_sum
from recordflow.workspace import materialize


def length_histogram(
    docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Return one row per encoded length ``n_tokens``, with its document count ``n_docs`` and:

    - ``longer_docs``, ``longer_tokens``: the suffix sums over all greater lengths;
    - ``next_length``: the next greater length, null in the last row;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to ``n_tokens``;
    - ``quantile``: the fraction of documents of at most this length;
    - ``total_docs``, ``total_tokens``.

    Texts are encoded in full, without special tokens. Null and empty texts have length 0, duplicate
    rows are all counted, other columns are ignored, and empty input returns no rows.
    """
    encoder = share(docs.sparkSession, Encoder(tokenizer_file))

    def encoded_length(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.lengths(texts))

    lengths = docs.select(
        batched_text_udf(encoded_length, "long")(text_col).alias("n_tokens")
    )
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths"
    )
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    suffix_sums = scan(
        counts.withColumns({"corpus": F.lit(0), "falling": -length}),
        ["corpus"],
        ["falling"],
        longer_docs=preceding_sum(n_docs),
        longer_tokens=preceding_sum(n_docs * length),
        next_falling=preceding_max(F.col("falling")),
        total_docs=group_sum(n_docs),
        total_tokens=group_sum(n_docs * length),
    )
    dropped_tokens = F.col("longer_tokens") - length * F.col("longer_docs")
    return suffix_sums.select(
        "n_tokens",
        "n_docs",
        "longer_docs",
        "longer_tokens",
        (-F.col("next_falling")).alias("next_length"),
        (F.col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        ((F.col("total_docs") - F.col("longer_docs")) / F.col("total_docs")).alias(
            "quantile"
        ),
        "total_docs",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the remaining token count and truncated document count per ``context_limit``.

    The counts are ``truncated_tokens`` and ``cut_docs``. Any non-negative limit is supported, using
    the histogram row with the greatest length that does not exceed it.
    """
    length = F.col("n_tokens")
    limit = F.col("context_limit")
    is_shortest = F.col("n_docs") + F.col("longer_docs") == F.col("total_docs")
    matching_limits = F.filter(
        F.lit(list(limits)).cast("array<long>"),
        lambda candidate: (is_shortest | (candidate >= length))
        & (F.col("next_length").isNull() | (candidate < F.col("next_length"))),
    )
    cut_docs = F.when(limit < length, F.col("total_docs")).otherwise(
        F.col("longer_docs")
    )
    uncut_tokens = F.when(limit < length, 0).otherwise(
        F.col("total_tokens") - F.col("longer_tokens")
    )
    return histogram.withColumn("context_limit", F.explode(matching_limits)).select(
        limit,
        (uncut_tokens + limit * cut_docs).alias("truncated_tokens"),
        cut_docs.alias("cut_docs"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest length ``n_tokens`` covering each fraction (``share``) of documents."""
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    decimal_probs = F.array(*(F.lit(Decimal(str(prob))) for prob in probabilities))
    matching_probs = F.filter(
        decimal_probs.cast("array<decimal(13,12)>"),
        lambda prob: F.greatest(F.ceil(prob * F.col("total_docs")), F.lit(1)).between(
            cumulative_docs - F.col("n_docs") + 1, cumulative_docs
        ),
    )
    return histogram.select(
        F.explode(matching_probs.cast("array<double>")).alias("share"), "n_tokens"
    )
