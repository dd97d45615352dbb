"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.llm.additive_models import (
    MAX_BROADCAST_ROWS,
    AdditiveModel,
    most_frequent,
    partial_score_schema,
)
from recordflow.llm.tasks import chunks, batched_text_udf, records, share, sanitize_text
from recordflow.llm.words import Words
from recordflow.workspace import materialize

# Whitespace, so it cannot collide with a real word.
_END_TOKEN = "\n"
# Longer words are always looked up by join, which bounds the broadcast in bytes as well as rows.
_MAX_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class UnigramModel(AdditiveModel):
    n_tokens: int
    n_distinct: int


def fit_unigrams(
    docs: DataFrame,
    text_col: str = "text",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> UnigramModel:
    """Fit a unigram model on ASCII-lowercased words plus one end token per text.

    A token with count c has probability (c + 1) / (N + V + 1). A null text has only the end token.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch["text"]):
                words = Words.of(pc.ascii_lower(texts))
                keys = pa.concat_arrays(
                    [words.distinct.cast(pa.string()), pa.array([_END_TOKEN])]
                )
                counts = np.append(np.bincount(words.codes), len(texts))
                yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_tokens, "key string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "unigrams"
    )
    totals = counts.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(F.col("key") == _END_TOKEN, F.col("count"))),
    )
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals.first())
    weights = counts.withColumn("weight", F.log10(F.col("count") + 1))
    short_words = weights.where(F.octet_length("key") <= _MAX_BROADCAST_WORD_BYTES)
    top_words = share(docs.sparkSession, most_frequent(short_words, max_broadcast_rows))
    log_normalizer = math.log10(n_tokens + n_distinct + 1)

    def unigram_score(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        weight = top_words.value["weight"].take(
            pc.index_in(words.distinct, top_words.value["key"])
        )
        rare_indices = np.flatnonzero(np.asarray(weight.is_null())[words.codes])
        rare_offsets = np.searchsorted(rare_indices, words.bounds)
        length = words.counts + 1
        return records(
            length=length,
            known=words.counts - np.diff(rare_offsets) + (n_end_tokens > 0),
            score=words.total(weight.fill_null(0))
            + math.log10(n_end_tokens + 1)
            - length * log_normalizer,
            rare=ragged.to_lists(
                words.distinct.take(words.codes[rare_indices]), rare_offsets
            ),
        )

    partial_score = batched_text_udf(unigram_score, partial_score_schema("string"))
    return UnigramModel(weights, partial_score, n_tokens, n_distinct)
