"""Language identification using unigram models that share one public vocabulary.

Each language has its own probabilities for the vocabulary's subword pieces. A text's likelihood is
the sum over all segmentations, computed with the forward algorithm. The probabilities are fitted
by expectation-maximisation over the same lattices (Kudo, "Subword Regularization", 2018).

Text is split into words, which are lowercased, stripped of non-letters and prefixed with a space.
No piece spans two words, so the likelihood is a product over words and each distinct word is
scored once per chunk.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.llm.sampling import lot
from recordflow.llm.tasks import batched_text_udf, records, share
from recordflow.llm.tokenizer import vocabulary_file
from recordflow.llm.words import Words
from recordflow.operators.skew import get_shuffle_partitions
from recordflow.workspace import materialize, drop_materialized

UNDETERMINED = "und"
MULTILINGUAL_BPE = "byte_bpe_multi_50k.tiktoken"

# Limits the size of the broadcast model, which takes 200 kB per language.
MAX_LANGUAGES = 1000

# Probability mass spread uniformly over all pieces, so that no text has zero likelihood.
_SMOOTHING = 0.01
# Target size of one lattice, in bytes times languages.
_LATTICE_CELLS = 2**19
_WORD_END, _SYMBOLS = 256, 257


class PieceTrie:
    """A byte trie over the vocabulary with vectorised traversal."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * _SYMBOLS + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def read(cls, path: str) -> "PieceTrie":
        """Build a trie from a ``.tiktoken`` rank file."""
        with open(path, "rb") as vocab_file:
            return cls([base64.b64decode(line.split()[0]) for line in vocab_file])

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or 0 if there is none."""
        return self._branches.get_indexer(nodes * _SYMBOLS + symbols) + 1


class Lattice:
    """A segmentation lattice over words, with a state per byte offset and an edge per piece match.

    States are ordered by offset across all words, so each step of a forward or backward pass
    operates on one contiguous slice.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        word_bytes, bounds = ragged.from_bytes(
            pc.binary_join_element_wise(" ", words, "")
        )
        symbols = np.insert(word_bytes.astype(np.int16), bounds[1:], _WORD_END)
        bounds = bounds + np.arange(len(bounds))
        offsets = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
        positions = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max())), kind="stable"
        )
        states = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        state_by_pos = np.empty_like(states)
        state_by_pos[positions] = states

        edges = []
        while len(states):
            nodes = trie.step(nodes, symbols[positions])
            active = np.flatnonzero(nodes)
            states = states[active]
            positions = positions[active] + 1
            nodes = nodes[active]
            pieces = trie.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            edges.append(
                (states[matched], state_by_pos[positions[matched]], pieces[matched])
            )
        sources, targets, pieces = map(np.concatenate, zip(*edges))
        order = np.argsort(targets, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._edges_into = ragged.offsets_from_lengths(np.bincount(targets))
        self._layers = ragged.offsets_from_lengths(np.bincount(offsets))
        self._finals = state_by_pos[bounds[1:] - 1]

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return (words, languages) log-likelihoods from (pieces, languages) log-probabilities."""
        return self._forward(log_p)[self._finals]

    def expected_uses(self, log_p: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in these words under one language's model."""
        log_alpha = self._forward(log_p)
        edge_flow = np.exp(
            log_alpha[self._sources] + log_p[self._pieces] - log_alpha[self._targets]
        )
        state_flow = np.bincount(self._finals, word_counts, len(log_alpha))
        for offset in range(len(self._layers) - 2, 0, -1):
            _, edges = self._layer(offset)
            edge_flow[edges] *= state_flow[self._targets[edges]]
            state_flow[self._sources[edges]] += edge_flow[edges]
        return np.bincount(self._pieces, edge_flow, len(log_p))

    def _forward(self, log_p: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((self._layers[-1], *log_p.shape[1:]))
        for offset in range(1, len(self._layers) - 1):
            states, edges = self._layer(offset)
            scores = log_alpha.take(self._sources[edges], 0) + log_p.take(
                self._pieces[edges], 0
            )
            log_alpha[states] = np.logaddexp.reduceat(
                scores, self._edges_into[states] - edges.start
            )
        return log_alpha

    def _layer(self, offset: int) -> tuple[slice, slice]:
        """Return slices for the states at ``offset`` and their incoming edges."""
        start, stop = self._layers[offset : offset + 2]
        return slice(start, stop), slice(
            self._edges_into[start], self._edges_into[stop]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_p`` has shape (pieces, languages). ``log_prior`` is the log of each language's share of
    the training documents.
    """

    trie: PieceTrie
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_p: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and has_letters.any():
            words = _extract_words(texts)
            lattices = _build_lattices(words.distinct, self.trie, len(self.languages))
            word_ll = np.concatenate(
                [lattice.log_likelihoods(self.log_p) for _, lattice in lattices]
            )
            joint = (
                np.column_stack([words.total(ll) for ll in word_ll.T])[has_letters]
                + self.log_prior
            )
            best[has_letters] = joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return records(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best), score=score
        )


def fit_language_model(
    labelled_df: DataFrame,
    vocab_path: str | None = None,
    text_col: str = "text",
    label_col: str = "lang",
    max_docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on at most ``max_docs_per_language`` untruncated texts per label.

    ``vocab_path`` points to a ``.tiktoken`` file. Rows with a null text or label are ignored, and
    duplicate rows are counted separately. Empty input produces a model with no languages.
    """
    trie = PieceTrie.read(vocab_path or vocabulary_file(MULTILINGUAL_BPE))
    train_df = labelled_df.select(
        F.col(label_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        lot().alias("lot"),
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    doc_counts = dict(sorted(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    log_prior = np.log(
        np.array(list(doc_counts.values()), float) / max(sum(doc_counts.values()), 1)
    )

    def build_model(counts: np.ndarray) -> LanguageModel:
        probs = (1 - _SMOOTHING) * counts / np.maximum(
            counts.sum(axis=0), 1
        ) + _SMOOTHING / len(counts)
        return LanguageModel(
            trie, tuple(doc_counts), log_prior, np.log(probs).astype(np.float32)
        )

    model = build_model(np.ones((len(trie.pieces), len(doc_counts))))
    if doc_counts:
        words_df = materialize(
            _word_counts(
                _sample_per_language(train_df, doc_counts, max_docs_per_language)
            ),
            "words",
        )
        for _ in range(iterations):
            model = build_model(_expected_counts(words_df, model))
        drop_materialized(words_df)
    return model


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``, using the full text.

    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the
    model has no languages. Ties are broken by ascending language name. Rows are scored
    independently without a shuffle, so duplicate rows get the same result and empty input produces
    empty output.
    """
    model_bc = share(docs_df.sparkSession, model)

    def identify(texts: pa.Array) -> pa.Array:
        return model_bc.value.identify(texts)

    # A chunk stores one score per distinct word and language, so more languages need smaller chunks.
    chunk_bytes = 2**28 // max(len(model.languages), 32)
    prediction = batched_text_udf(
        identify, "lang_pred string, score double", chunk_bytes
    )(text_col)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _extract_words(texts: pa.Array) -> Words:
    return Words.of(texts).folded(r"[^\pL\pM]+")


def _build_lattices(
    words: pa.Array, trie: PieceTrie, n_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for span in ragged.chunk_slices(
        pc.binary_length(words).to_numpy(), _LATTICE_CELLS // max(n_languages, 4)
    ):
        yield span, Lattice(words[span], trie)


def _sample_per_language(
    df: DataFrame, doc_counts: dict[str, int], max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` texts per language, downsampling before the shuffle."""
    lang_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    fraction = F.get(
        F.lit([1.1 * max_docs / count for count in doc_counts.values()]), lang_idx
    )
    return (
        df.where(F.col("lot") < fraction)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .where(F.col("place") <= max_docs)
        .select(lang_idx.alias("language"), "text")
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    def split_words(texts: pa.Array) -> pa.Array:
        words = _extract_words(texts)
        return ragged.to_lists(words.distinct.take(words.codes), words.bounds)

    word = F.explode(batched_text_udf(split_words, "array<string>")("text")).alias(
        "word"
    )
    counts_df = sample_df.select("language", word).groupBy("language", "word").count()
    n_partitions = min(
        get_shuffle_partitions(sample_df),
        sample_df.sparkSession.sparkContext.defaultParallelism,
    )
    return counts_df.repartition(n_partitions).sortWithinPartitions("language", "word")


def _expected_counts(words_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step and return (pieces, languages) expected counts, summed over all words."""
    model_bc = share(words_df.sparkSession, model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx in batch["language"].unique().to_pylist():
                lang_rows = batch.filter(pc.equal(batch["language"], lang_idx))
                log_p, counts = (
                    model_bc.value.log_p[:, lang_idx].copy(),
                    lang_rows["count"].to_numpy(),
                )
                lattices = _build_lattices(
                    lang_rows["word"].cast(pa.string()), model_bc.value.trie, 1
                )
                expected = sum(
                    lattice.expected_uses(log_p, counts[span])
                    for span, lattice in lattices
                )
                flat_indices = (
                    np.flatnonzero(expected) * len(model_bc.value.languages) + lang_idx
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "uses": expected[expected != 0]}
                )

    partial_df = words_df.mapInArrow(compute_partial_counts, "cell long, uses double")
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    model_bc.unpersist()
    expected = np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), model.log_p.size
    )
    return expected.reshape(model.log_p.shape)
