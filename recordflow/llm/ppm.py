"""Byte-level prediction by partial matching (PPM), pretrained on a corpus (Moffat's method C, 1990).

Each byte is encoded in the longest context seen in training. A context with T occurrences of q
distinct bytes assigns probability n / (T + q) to a byte seen n times, and escapes to the next
shorter context with probability q / (T + q). There, bytes already ruled out are excluded from T.
Below the empty context, the remaining bytes are uniformly distributed.

The trie is a table with one row per node, keyed by its path: a 1 followed by the bytes. Any byte
that follows a context also follows its suffixes, so exclusions can be precomputed. Each node can
therefore store its contribution to the code length, and a text's log-probability is the sum over
all node matches in the text, which can be computed with a join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.common import bit_mask
from recordflow.llm import ragged
from recordflow.llm.additive_models import (
    MAX_BROADCAST_ROWS,
    AdditiveModel,
    most_frequent,
    partial_score_schema,
)
from recordflow.llm.tasks import (
    CHUNK_BYTES,
    chunks,
    batched_text_udf,
    records,
    share,
    sanitize_text,
)
from recordflow.workspace import materialize, drop_materialized

# Normalised text has no whitespace except single spaces, so these bytes are safe as sentinels.
_START, _END = "\t", "\n"
_ALPHABET = 256
_ROOT = 1
_CHUNK_BYTES = CHUNK_BYTES // 2


def fit_ppm(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 4,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> AdditiveModel:
    """Fit an unpruned PPM trie with contexts of up to ``order`` bytes on the full texts.

    Texts are split into words, ASCII-lowercased, joined by single spaces and terminated with an
    end marker. A null or empty text consists of the end marker only. Duplicate rows each count.
    A model fitted on no texts assigns each byte probability 1/256. Apply the model with
    ``score_texts`` and convert its scores to bits with ``code_bits``.
    """
    if not 0 <= order <= 6:
        raise ValueError("a path must fit in 64 bits, so the order is from 0 to 6")
    nodes = _build_trie(docs.select(sanitize_text(text_col).alias("text")), order)
    weights = materialize(_weights(nodes), "ppm")
    drop_materialized(nodes)
    # The root matches once per byte, and each start-marker context matches once per text.
    start_keys = [
        int.from_bytes(b"\1" + _START.encode() * n, "big") for n in range(1, order + 1)
    ]
    base_weights = weights.where(F.col("key").isin(_ROOT, *start_keys))
    base_weights = dict(base_weights.select("key", "weight").collect())
    per_byte_weight = base_weights.pop(_ROOT, 0.0) - np.log10(_ALPHABET)
    per_text_weight = sum(base_weights.values())
    frequent_nodes = most_frequent(weights, max_broadcast_rows)
    weight_lookup = pd.Index(frequent_nodes["key"].to_numpy()), np.append(
        frequent_nodes["weight"], 0
    )
    broadcast_lookup = share(docs.sparkSession, weight_lookup)

    def ppm_score(texts: pa.Array) -> pa.Array:
        keys, node_weights = broadcast_lookup.value
        ngrams, offsets = _byte_ngrams(texts, order)
        encoded = pa.array(ngrams).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct = encoded.dictionary.to_numpy()
        sentinel_bits = 1 << 8 * np.arange(1, order + 2)
        paths = distinct[:, None] & (sentinel_bits - 1) | sentinel_bits
        node_indices = keys.get_indexer(paths.ravel()).reshape(paths.shape)
        is_missing = node_indices < 0
        unresolved = np.flatnonzero(is_missing.any(axis=1)[codes])
        rare_keys, per_byte_offsets = ragged.take(
            paths[is_missing],
            ragged.offsets_from_lengths(is_missing.sum(axis=1)),
            codes[unresolved],
        )
        rare_offsets = per_byte_offsets[np.searchsorted(unresolved, offsets)]
        lengths = np.diff(offsets)
        matched_scores = ragged.sums(
            node_weights[node_indices].sum(axis=1)[codes], offsets
        )
        return records(
            length=lengths,
            known=lengths * len(sentinel_bits) - np.diff(rare_offsets),
            score=matched_scores + lengths * per_byte_weight + per_text_weight,
            rare=ragged.to_lists(rare_keys, rare_offsets),
        )

    return AdditiveModel(
        weights, batched_text_udf(ppm_score, partial_score_schema("long"), _CHUNK_BYTES)
    )


def code_bits(score: Column) -> Column:
    """Convert a log10 probability to a code length in bits."""
    return -score / F.log10(F.lit(2))


def _byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and its context packed into one integer, plus the per-text offsets."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    pad_length = 7
    padded = pc.binary_join_element_wise(
        _START * pad_length, pc.binary_join(words, " "), _END, ""
    )
    data, offsets = ragged.from_bytes(padded)
    byte_windows = np.ndarray(len(data) - pad_length, ">i8", data, strides=(1,))
    ngrams = (byte_windows & (_ALPHABET ** (order + 1) - 1))[
        data[pad_length:] != ord(_START)
    ]
    return ngrams, offsets - pad_length * np.arange(len(offsets))


def _suffix_key(path: Column, depth: Column) -> Column:
    """Return the node key for the last ``depth`` bytes of a path."""
    sentinel_bit = bit_mask(8 * depth)
    return path.bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _sibling_window() -> Window:
    """Return a window partitioned by parent context, with at most 256 nodes per partition."""
    return Window.partitionBy(F.shiftright("key", 8))


def _build_trie(texts: DataFrame, order: int) -> DataFrame:
    """Compute each node's ``count`` and its context's ``kinds`` (q) and ``mass`` (T + q)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                ngrams, _ = _byte_ngrams(chunk.cast(pa.string()), order)
                yield pa.record_batch(
                    pa.array(ngrams).value_counts().flatten(), ["gram", "count"]
                )

    total_count = F.sum("count").alias("count")
    ngram_counts = (
        texts.mapInArrow(count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(total_count)
    )
    nodes = (
        ngram_counts.withColumn("depth", F.explode(F.lit(list(range(1, order + 2)))))
        .groupBy(_suffix_key(F.col("gram"), F.col("depth")).alias("key"), "depth")
        .agg(total_count)
    )
    n_distinct = F.count("*").over(_sibling_window())
    context_count = F.sum("count").over(_sibling_window())
    return materialize(
        nodes.withColumns({"kinds": n_distinct, "mass": context_count + n_distinct}),
        "trie",
    )


def _weights(nodes: DataFrame) -> DataFrame:
    """Compute each node's contribution to the log10 probability per match.

    As a context, a node adds the escape penalty up front, adjusted for exclusion. As a
    continuation, it cancels that penalty and replaces the shorter context's probability with its own.
    """
    suffix_nodes = nodes.select(
        F.col("key").alias("suffix"),
        F.col("count").alias("shorter_count"),
        F.col("mass").alias("shorter_mass"),
    )
    joined = (
        nodes.withColumn("suffix", _suffix_key(F.col("key"), F.col("depth") - 1))
        .join(suffix_nodes, "suffix", "left")
        .fillna({"shorter_count": 1, "shorter_mass": _ALPHABET})
    )
    mass = F.col("mass")
    shorter_mass = F.col("shorter_mass")
    excluded = F.sum("shorter_count").over(_sibling_window())
    escape = F.log10(F.col("kinds") / mass) + F.log10(
        shorter_mass / (shorter_mass - excluded)
    )
    log_ratio = F.log10(F.col("count") / mass) - F.log10(
        F.col("shorter_count") / shorter_mass
    )

    def build_contribution(
        key: Column, as_context: Column, as_continuation: Column, count: Column
    ) -> Column:
        fields = dict(
            key=key, as_context=as_context, as_continuation=as_continuation, count=count
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    contributions = F.array(
        build_contribution(
            F.shiftright("key", 8), F.col("escape"), F.lit(None), mass - F.col("kinds")
        ),
        build_contribution(
            F.col("key"), F.lit(None), log_ratio - F.col("escape"), F.col("count")
        ),
    )
    weight = F.zeroifnull(F.max("as_context")) + F.zeroifnull(F.max("as_continuation"))
    return (
        joined.withColumn("escape", escape)
        .select(F.inline(contributions))
        .groupBy("key")
        .agg(F.max("count").alias("count"), weight.alias("weight"))
    )
