"""Quality classifier using histogram gradient-boosted trees over document statistics.

Texts are read once, by ``with_statistics``. The label join, sampling and scoring then operate on
a small feature vector per document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.llm.sampling import bounded_sample
from recordflow.llm.tasks import CHUNK_BYTES, batched_text_udf
from recordflow.llm.trees import Forest, fit_boosted, sigmoid
from recordflow.llm.words import Words, hash_multipliers

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_SHAPES = {
    "plain_words": r"^\pL+[.,;:]?$",
    "letterless_words": r"^\PL+$",
    "shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[#*%&@_\\\pS]",
    "exclamations": r"[!?]$",
    "full_stops": r"\.$",
    "commas": r",$",
    "short_words": r"^\pL{1,3}$",
}
STATISTICS = (
    "log_words",
    "mean_word_length",
    "distinct_words",
    "commonest_word",
    "distinct_bigrams",
    "distinct_five_grams",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
    *_WORD_SHAPES,
)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace ``statistics``: the features in ``STATISTICS``, computed on the full text.

    All values are finite. Null text is treated as an empty string.
    """
    statistics_udf = batched_text_udf(_statistics, "array<float>", CHUNK_BYTES // 2)
    return docs.withColumn("statistics", statistics_udf(text_col))


def fit_quality_model(
    labelled_df: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    n_trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> Forest:
    """Fit boosted trees on the ``statistics`` of at most ``max_rows`` uniformly sampled rows.

    Rows with labels other than 0 or 1, including null, are ignored. Duplicate and conflicting
    rows each count. With no labelled rows, the model scores every text 0.5.
    """
    valid_df = labelled_df.where(F.col(label_col).isin(0, 1))
    sample = (
        bounded_sample(valid_df, max_rows).select("statistics", label_col).toArrow()
    )
    features = _feature_matrix(sample["statistics"].combine_chunks())
    return fit_boosted(
        features, sample[label_col].to_numpy(), n_trees, depth, learning_rate
    )


def score_quality(features_df: DataFrame, model: Forest) -> DataFrame:
    """Add or replace ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5).

    Expects the output of ``with_statistics``. Rows are scored independently, so duplicates get
    the same score and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.predict(_feature_matrix(statistics))))

    scored_df = features_df.withColumn("score", predict_probability("statistics"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().astype(float).reshape(-1, len(STATISTICS))


def _statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    distinct_word_ratio, top_word_ratio = _ngram_diversity(words, 1)
    has_end_punctuation = pc.match_substring_regex(lines.distinct, r"[.!?\"”。]\s*$")
    features = {
        "log_words": np.log1p(words.counts),
        "mean_word_length": words.total(pc.utf8_length(words.distinct)) / n_words,
        "distinct_words": distinct_word_ratio,
        "commonest_word": top_word_ratio,
        "distinct_bigrams": _ngram_diversity(words, 2)[0],
        "distinct_five_grams": _ngram_diversity(words, 5)[0],
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "distinct_lines": _ngram_diversity(lines, 1)[0],
        "finished_lines": lines.total(has_end_punctuation) / n_lines,
    }
    for name, pattern in _WORD_SHAPES.items():
        features[name] = (
            words.total(pc.match_substring_regex(words.distinct, pattern)) / n_words
        )
    matrix = np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)
    return ragged.to_lists(matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS))


def _ngram_diversity(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram ratio and the relative frequency of its top n-gram."""
    ngram_counts = np.maximum(words.counts - n + 1, 0)
    starts = ragged.concat_ranges(words.bounds[:-1], ngram_counts)
    offsets = ragged.offsets_from_lengths(ngram_counts)
    codes = words.codes.astype(np.uint64)
    hashes = sum(
        codes[starts + i] * m for i, m in enumerate(hash_multipliers("n-grams", n))
    )
    # Put the text index in the high bits so one sort groups equal n-grams within every text.
    text_bits = len(offsets).bit_length()
    keys = (
        ragged.row_indices(offsets).astype(np.uint64) << (64 - text_bits)
        | hashes >> text_bits
    )
    run_starts = np.flatnonzero(ragged.run_starts(np.sort(keys)))
    run_offsets = np.searchsorted(run_starts, offsets)
    top_counts = ragged.reduce(
        np.maximum, np.diff(run_starts, append=len(keys)), run_offsets
    )
    total = np.maximum(ngram_counts, 1)
    return np.maximum(np.diff(run_offsets), 1) / total, top_counts / total
