"""Benchmark contamination detection with fuzzy, word-level matching.

Documents and benchmark items are tokenized into words, ignoring case and punctuation. An item has
leaked into a document if some span of the document is within a few word edits of the whole item.
Item-sized windows are hashed with CGK embeddings, and each collision is verified by exact edit
distance.

Embedding every window would cost thousands of steps per word, so a prefilter skips windows that
provably cannot match any item: an edit destroys at most two bigrams, and most windows share far
too few bigrams with the benchmark.

The benchmark is indexed and broadcast in shards of bounded size. Documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.llm.cgk import PAD, HashFamily, find_best_match
from recordflow.llm.tasks import (
    pack_row,
    batched_text_udf,
    records,
    share,
    sanitize_text,
    unpack_row,
)
from recordflow.llm.words import Words, hash_multipliers
from recordflow.workspace import materialize, drop_materialized

_LEAKS_SCHEMA = "array<struct<edit_distance: long, item_id: long, item_words: long, end_word: long>>"

# Embedding distortion grows with the number of edits, so longer items are hashed as several
# segments. At least one has no more than its share of the edits; the whole item is then verified.
_MAX_SEGMENT_WORDS = 64
# Segments are bucketed by window size, which is at most this factor below the segment length.
_SIZE_STEP = 1.25
_PAIR_FILTER_BITS = 24
_EMBEDDED_SYMBOLS = 2**21


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds and the target recall for the most heavily edited leaks.

    Verbatim leaks are always found. Items shorter than ``min_words`` are ignored as common phrases.
    """

    edit_percent: int = 20
    recall: float = 0.95
    min_words: int = 5

    def edits(self, n_words):
        return n_words * self.edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text: str = "text",
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Add or replace ``contaminated`` and ``leaks``, given a benchmark of ``(item_id, text)``.

    Each leak is ``(edit_distance, item_id, item_words, end_word)`` and describes an item's closest
    match, taking the earliest on ties. Full texts are scanned once per benchmark shard of about
    ``shard_bytes``.

    Null and empty texts never match. Duplicate documents get identical results, duplicate items are
    reported once, and a null ``item_id`` is preserved. Either DataFrame may be empty.
    """
    df = docs.select(
        pack_row(docs, None),
        F.col(text).alias("text"),
        F.array().cast(_LEAKS_SCHEMA).alias("leaks"),
    )
    materialized = []
    for shard_id, items in enumerate(_shard_benchmark(benchmark, shard_bytes)):
        if shard_id:
            # Materialize between shards so a task does not hold every shard's index at once.
            df = materialize(df, "leaks")
            drop_materialized(*materialized)
            materialized = [df]
        search_udf = _build_search_udf(docs, BenchmarkIndex(items, criteria))
        df = df.withColumn("leaks", F.concat("leaks", search_udf("text")))
    return unpack_row(df, contaminated=F.size("leaks") > 0, leaks=F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving the input columns."""
    df = docs.select(pack_row(docs, None)).withColumn("text", F.col("row")[text])
    return find_leaks(df, benchmark, criteria).where("NOT contaminated").select("row.*")


@dataclass(frozen=True)
class _SegmentIndex:
    """LSH index over the segments that share a window size."""

    family: HashFamily
    keys: pd.Index
    bounds: np.ndarray
    places: np.ndarray
    least_pairs: int
    reach: int


class BenchmarkIndex:
    """LSH index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self._item_ids = items["item_id"].combine_chunks()
        self._tolerance = criteria
        self._symbols, self._bounds = _symbols(items["text"].combine_chunks())
        self._pairs = _pair_hashes(self._symbols)
        spans_by_size = defaultdict(list)
        for start, stop in zip(self._bounds[:-1].tolist(), self._bounds[1:].tolist()):
            if stop - start >= max(criteria.min_words, 1):
                n_segments = math.ceil((stop - start) / _MAX_SEGMENT_WORDS)
                splits = [
                    start + (stop - start) * i // n_segments
                    for i in range(n_segments + 1)
                ]
                for seg_start, seg_stop in zip(splits, splits[1:]):
                    size = math.ceil(
                        _SIZE_STEP ** int(math.log(seg_stop - seg_start, _SIZE_STEP))
                    )
                    spans_by_size[size].append((seg_start, seg_stop))
        self._segments = [
            self._index(size, spans) for size, spans in sorted(spans_by_size.items())
        ]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked benchmark items for each text."""
        symbols, offsets = _symbols(texts)
        best = {}
        for doc, item, start, stop in self._candidates(symbols, offsets):
            pattern = self._symbols[
                self._bounds[item] : self._bounds[item + 1]
            ].tolist()
            distance, end = find_best_match(pattern, symbols[start:stop].tolist())
            if distance <= self._tolerance.edits(len(pattern)):
                match = distance, start + end - offsets[doc]
                best[doc, item] = min(match, best.get((doc, item), match))
        rows = np.array(
            [(*pair, *match) for pair, match in sorted(best.items())], np.int64
        )
        docs, items, distances, ends = rows.reshape(-1, 4).T
        leaks = records(
            edit_distance=distances,
            item_id=self._item_ids.take(items),
            item_words=np.diff(self._bounds)[items],
            end_word=ends,
        )
        return ragged.to_lists(leaks, np.searchsorted(docs, np.arange(len(offsets))))

    def _index(self, size: int, spans: list[tuple[int, int]]) -> _SegmentIndex:
        max_edits = self._tolerance.edits
        starts, stops = np.array(spans).T
        max_len = int((stops - starts).max())
        family = HashFamily.reaching(
            self._tolerance.recall, size, max_len, max_edits(max_len)
        )
        keys = np.concatenate(
            [k for _, k in _window_keys(family, self._symbols, starts, stops)]
        )
        order = np.argsort(keys.ravel())
        unique_keys, bucket_sizes = np.unique(keys, return_counts=True)
        min_overlaps = (
            len(set(self._pairs[a : b - 1].tolist())) - 2 * max_edits(b - a)
            for a, b in spans
        )
        return _SegmentIndex(
            family,
            pd.Index(unique_keys),
            ragged.offsets_from_lengths(bucket_sizes),
            starts[order // keys.shape[1]],
            least_pairs=min(min_overlaps) - 1,
            reach=max_len + max_edits(max_len),
        )

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield candidate spans ``(document, item, start, stop)`` around LSH collisions."""
        in_benchmark = np.zeros(2**_PAIR_FILTER_BITS, bool)
        in_benchmark[self._pairs] = True
        bigrams = _pair_hashes(symbols)
        # A run of identical bigrams counts only at its start, so windows starting mid-run omit it.
        shared_pos = np.flatnonzero(in_benchmark[bigrams] & ragged.run_starts(bigrams))
        for index in self._segments:
            starts = _dense_starts(
                shared_pos, index.least_pairs, index.reach, len(symbols)
            )
            docs = np.searchsorted(offsets, starts, "right") - 1
            for batch, keys in _window_keys(
                index.family, symbols, starts, offsets[docs + 1]
            ):
                buckets = index.keys.get_indexer(keys.ravel())
                hits = np.flatnonzero(buckets >= 0)
                seg_starts, hit_offsets = ragged.take(
                    index.places, index.bounds, buckets[hits]
                )
                windows = (
                    np.repeat(hits // keys.shape[1], np.diff(hit_offsets)) + batch.start
                )
                stride = len(self._symbols)
                windows, seg_starts = np.divmod(
                    ragged.distinct(windows * stride + seg_starts), stride
                )
                yield from self._stretches(
                    docs[windows], starts[windows], seg_starts, offsets
                )

    def _stretches(
        self,
        docs: np.ndarray,
        starts: np.ndarray,
        seg_starts: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Expand collisions to spans covering whole items. Nearby ones share one padded span."""
        items = np.searchsorted(self._bounds, seg_starts, "right") - 1
        lengths = np.diff(self._bounds)[items]
        bin_ids = (
            starts - offsets[docs] - (seg_starts - self._bounds[items])
        ) // lengths
        candidates = set(
            zip(docs.tolist(), items.tolist(), bin_ids.tolist(), lengths.tolist())
        )
        for doc, item, bin_id, length in candidates:
            start = offsets[doc] + (bin_id - 1) * length
            yield doc, item, max(start, offsets[doc]), min(
                start + 4 * length, offsets[doc + 1]
            )


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts).folded(r"[^\pL\pM\pN]+")
    return words.hashes(), words.bounds


def _pair_hashes(symbols: np.ndarray) -> np.ndarray:
    left_multiplier, right_multiplier = hash_multipliers("pairs", 2)
    hashes = symbols[:-1] * left_multiplier + symbols[1:] * right_multiplier
    return (hashes >> np.uint64(64 - _PAIR_FILTER_BITS)).view(np.int64)


def _dense_starts(
    hits: np.ndarray, min_hits: int, window_size: int, size: int
) -> np.ndarray:
    """Return the start offsets below ``size`` of windows containing at least ``min_hits`` hits."""
    if min_hits < 1:
        return np.arange(size)
    last_hits = hits[min_hits - 1 :]
    starts = np.maximum(last_hits - window_size + 1, 0)
    stops = hits[: len(last_hits)] + 1
    starts, stops = starts[starts < stops], stops[starts < stops]
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return ragged.concat_ranges(starts, stops - starts)


def _window_keys(
    family: HashFamily, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the LSH keys of the windows at ``starts`` in batches of bounded size."""
    batch_size = max(1, _EMBEDDED_SYMBOLS // (family.walks * family.steps))
    for batch_start in range(0, len(starts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        indices = starts[batch, None] + np.arange(family.size)
        windows = np.where(
            indices < limits[batch, None], symbols.take(indices, mode="clip"), PAD
        )
        yield batch, family.keys(windows)


def _build_search_udf(
    docs: DataFrame, index: BenchmarkIndex
) -> Callable[[str], Column]:
    broadcast_index = share(docs.sparkSession, index)

    def search(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.leaks(texts)

    return batched_text_udf(search, _LEAKS_SCHEMA)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate items and hash-partition them into shards of about ``shard_bytes`` of text."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
    )
    for shard in range(n_shards):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
