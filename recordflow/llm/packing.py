"""Sequence packing that groups related documents using lexical retrieval.

Each window starts with a seed document and is filled with its highest-scoring unused BM25
neighbours (following Staniszewski et al., "Structured Packing in LLM Training", 2023). A neighbour
that overflows is split and its remainder seeds the next window, so only the last window of a shard
needs padding.

Whether a document is still unused depends on every earlier choice, so each index shard is processed
by a single task. Documents are routed to shards by MinHash, which tends to co-locate similar ones.
All shards score with corpus-wide term statistics. Terms are token ids.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.llm.tasks import CHUNK_BYTES, chunks, share, sanitize_text
from recordflow.llm.tokenizer import Encoder
from recordflow.llm.words import splitmix64, hash_multipliers
from recordflow.operators.skew import get_shuffle_partitions
from recordflow.workspace import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Standard values of the BM25 parameters k1 and b.
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75

# Per-route counts are collected and broadcast, so the number of routes (hash buckets) is fixed.
_NUM_ROUTES = 2**16
_SEQUENCES_PER_SHARD = 2**32


def pack_by_retrieval(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 4096,
    eos_id: int = 2,
    shard_tokens: int = 2**20,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into sequences of at most ``window`` tokens, with one row per piece.

    A piece is a slice of ``length`` tokens from index ``start`` of a document with ``doc_tokens``
    tokens, placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores its token ids as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive. Each index shard
    holds about ``shard_tokens`` tokens.

    ``eos_id`` is appended to each document, so a null or empty text produces only that token. Long
    texts span multiple windows. Every row is packed, including duplicates and rows with a null id.
    Score ties are broken by ascending ``doc_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    if window < 1 or shard_tokens < window:
        raise ValueError("a shard must hold at least one window of at least one token")
    encoder = Encoder(tokenizer_file)
    vocab_size = max(encoder.size, eos_id + 1)
    token_dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    encoded_df = materialize(_encode(docs_df, encoder, eos_id, token_dtype), "tokens")
    agg_exprs = F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")
    route_stats = encoded_df.groupBy("route").agg(*agg_exprs)
    route_stats = route_stats.toArrow().sort_by("route")
    n_docs, n_tokens = (
        int(route_stats[name].to_numpy().sum()) for name in ("n", "tokens")
    )
    doc_freqs = _document_frequencies(encoded_df, vocab_size, token_dtype)
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    stats_bc = share(
        docs_df.sparkSession, CorpusStatistics(idf, n_tokens / max(n_docs, 1))
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in _split_shard(batches, 4 * shard_tokens):
            ids, bounds = ragged.from_bytes(batch["ids"], token_dtype)
            lengths = np.diff(bounds)
            pieces = fill_windows(
                lengths.tolist(), Bm25Index(ids, bounds, stats_bc.value), window
            )
            doc, start, length, sequence, offset = np.array(list(pieces)).T
            base_sequence_id = (
                batch["shard"][0].as_py() * _SEQUENCES_PER_SHARD + n_sequences
            )
            n_sequences += sequence[-1] + 1
            packed_ids = ids[ragged.concat_ranges(bounds[doc] + start, length)].astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[doc],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "ids": ragged.to_bytes(
                        packed_ids, ragged.offsets_from_lengths(length)
                    ),
                }
            )

    # Packing costs far more per byte than Spark assumes when it coalesces small partitions.
    n_partitions = max(get_shuffle_partitions(docs_df), n_tokens // (64 * shard_tokens))
    sharded_df = _with_shards(encoded_df, route_stats, shard_tokens).repartition(
        n_partitions, "shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences of ``(sequence_id, n_tokens, doc_ids, ids)``.

    ``ids`` is padded to ``window`` unless ``n_tokens`` is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, window - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.concat(ids, padding).alias("ids"),
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term inverse document frequency (IDF) and mean document length."""

    rarity: np.ndarray
    mean_length: float


class Bm25Index:
    """A BM25 inverted index for one shard that excludes documents once they are marked as used."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, corpus: CorpusStatistics):
        self._ids = ids
        self._bounds = bounds
        self._vocabulary = len(corpus.rarity)
        self._unused = np.ones(len(bounds) - 1, bool)
        terms, docs, tf = _postings(ids, bounds)
        relative_length = np.diff(bounds) / corpus.mean_length
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length
        )
        weights = (
            corpus.rarity[terms] * tf * (_SATURATION + 1) / (tf + length_norm[docs])
        )
        self._hold(terms, docs, weights)

    def use(self, doc: int) -> None:
        self._unused[doc] = False

    def neighbours(self, seed: int) -> Iterator[int]:
        """Yield all unused documents by descending score, using the seed's terms as the query."""
        candidates = np.flatnonzero(self._unused)
        if 3 * len(candidates) < 2 * self._indexed:
            is_unused = self._unused[self._docs]
            self._hold(
                self._terms[is_unused], self._docs[is_unused], self._weights[is_unused]
            )
        query = ragged.distinct(self._ids[self._bounds[seed] : self._bounds[seed + 1]])
        docs, _ = ragged.from_bytes(self._docs_by_term.take(query), np.int64)
        weights, _ = ragged.from_bytes(self._weights_by_term.take(query), np.float64)
        scores = np.bincount(docs, weights, len(self._unused))
        yield from candidates[np.argsort(-scores[candidates], kind="stable")]

    def _hold(self, terms: np.ndarray, docs: np.ndarray, weights: np.ndarray) -> None:
        self._terms, self._docs, self._weights = terms, docs, weights
        bounds = ragged.offsets_from_lengths(
            np.bincount(terms, minlength=self._vocabulary)
        )
        self._docs_by_term = ragged.to_bytes(docs, bounds)
        self._weights_by_term = ragged.to_bytes(weights, bounds)
        self._indexed = np.count_nonzero(self._unused)


def fill_windows(
    lengths: list[int], index: Bm25Index, window: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(document index, start, length, window index, offset)`` for each piece in a shard."""
    seed, start = 0, 0
    for sequence in itertools.count():
        offset = 0
        doc = seed
        neighbours = index.neighbours(seed)
        while offset < window:
            index.use(doc)
            length = min(lengths[doc] - start, window - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if start == lengths[doc]:
                doc, start = next(neighbours, None), 0
                if doc is None:
                    return
        seed = doc


def _encode(
    docs_df: DataFrame, encoder: Encoder, eos_id: int, token_dtype: np.dtype
) -> DataFrame:
    """Encode each document as token ids and assign its route.

    The ``lot`` column is a salt between 0 and 1 that sets the document's position within its route.
    """
    encoder_bc = share(docs_df.sparkSession, encoder)
    prev_multiplier, curr_multiplier = hash_multipliers("routes", 2).astype(np.uint32)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["digest"].to_numpy()
            duplicate_idx = pd.Series(digests).groupby(digests).cumcount().to_numpy()
            salts = splitmix64(digests + duplicate_idx) / 2.0**64
            for span in ragged.chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                ids, bounds = encoder_bc.value.encode(
                    batch["text"][span].cast(pa.string())
                )
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                bigrams = np.roll(ids, 1) * prev_multiplier + ids * curr_multiplier
                routes = splitmix64(
                    ragged.reduce(np.minimum, bigrams, bounds)
                ) % np.uint64(_NUM_ROUTES)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][span],
                        "n_tokens": np.diff(bounds),
                        "route": routes.astype(np.int32),
                        "lot": salts[span],
                        "ids": ragged.to_bytes(ids.astype(token_dtype), bounds),
                    }
                )

    input_df = docs_df.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        F.xxhash64("doc_id", "text").alias("digest"),
    )
    return input_df.mapInArrow(
        encode_batches, "doc_id long, n_tokens long, route int, lot double, ids binary"
    )


def _postings(
    ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (term, document) pairs and their counts, sorted by term, then document."""
    doc_bits = len(bounds).bit_length()
    key_dtype = np.uint32 if 8 * ids.itemsize + doc_bits <= 32 else np.uint64
    keys = ids.astype(key_dtype) << doc_bits | ragged.row_indices(bounds).astype(
        key_dtype
    )
    pairs, tf = np.unique(keys, return_counts=True)
    pairs = pairs.astype(np.int64)
    return pairs >> doc_bits, pairs & (2**doc_bits - 1), tf


def _document_frequencies(
    encoded_df: DataFrame, vocab_size: int, token_dtype: np.dtype
) -> np.ndarray:
    """Count the documents in the corpus that contain each token id in the vocabulary."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunks(batch["ids"], CHUNK_BYTES // 8):
                terms, _, _ = _postings(*ragged.from_bytes(chunk, token_dtype))
                doc_freqs += np.bincount(terms, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_df = encoded_df.select("ids").mapInArrow(
        compute_partial_counts, "term long, n long"
    )
    totals = partial_df.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), vocab_size)


def _with_shards(
    encoded_df: DataFrame, route_stats: pa.Table, shard_tokens: int
) -> DataFrame:
    """Assign equal-sized shards by cumulative token offset, so skewed routes span many shards."""
    route_offsets = ragged.offsets_from_lengths(route_stats["tokens"].to_numpy())[:-1]
    route_ranges = route_stats.select(["route", "tokens"]).append_column(
        "before", pa.array(route_offsets)
    )
    token_offset = F.col("before") + F.col("lot") * F.col("tokens")
    return encoded_df.join(
        F.broadcast(encoded_df.sparkSession.createDataFrame(route_ranges)), "route"
    ).select(
        F.floor(token_offset / shard_tokens).alias("shard"),
        "doc_id",
        "lot",
        "n_tokens",
        "ids",
    )


def _split_shard(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard as one batch sorted by ``doc_id``, or several if hash skew made it oversized."""
    sort_keys = [("doc_id", "ascending"), ("lot", "ascending")]
    buffer, buffered_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_tokens += batch["n_tokens"].to_numpy().sum()
        if buffered_tokens >= max_tokens:
            yield pa.concat_batches(buffer).sort_by(sort_keys)
            buffer, buffered_tokens = [], 0
    if buffered_tokens:
        yield pa.concat_batches(buffer).sort_by(sort_keys)
