"""Shingle sets, MinHash signatures and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) stores the parity of the MinHash samples that hash
to each bit. Samples shared by two documents cancel in the XOR of their sketches, so its popcount
reflects only their differences. A few hundred bits estimate high similarities almost as accurately
as the full signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from recordflow.llm import ragged
from recordflow.llm.tasks import records
from recordflow.llm.words import Words, splitmix64, hash_multipliers

SUMMARY_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"

_SHINGLES_PER_STEP = 512
_SHINGLES_PER_CHECK = 2**21


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches to find text pairs with a Jaccard similarity of at least ``percent``.

    The LSH bands are sized so that a pair exactly at the threshold shares no band with probability
    ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "need shingles of a word or more, a percentage and a probability"
            )

    @property
    def rows(self) -> int:
        """Samples per band: the most that give a 25% band collision probability at the threshold."""
        return max(1, int(math.log(0.25) / math.log(min(self.percent, 90) / 100)))

    @property
    def bands(self) -> int:
        collision_prob = (min(self.percent, 99) / 100) ** self.rows
        return math.ceil(math.log(self.miss_rate) / math.log(1 - collision_prob))

    @property
    def bits(self) -> int:
        """Sketch size: two bits per sample, rounded up to a multiple of 64."""
        return 64 * math.ceil(self.bands * self.rows / 32)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        shingles = np.zeros(len(hashes) - padding, np.uint64)
        for offset, multiplier in enumerate(
            hash_multipliers("shingles", self.shingle_words)
        ):
            shingles += hashes[offset : offset + len(shingles)] * multiplier
        shingles = splitmix64(shingles)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        return [
            ragged.distinct(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest, band keys and odd sketch."""
        sets = self.shingle_sets(texts)
        multipliers = hash_multipliers("orders", self.bands * self.rows).astype(
            np.uint32
        )
        signatures = np.stack([_minhash(multipliers, shingles) for shingles in sets])
        samples = splitmix64(
            signatures + (np.arange(len(multipliers), dtype=np.uint64) << np.uint64(32))
        )
        band_keys = samples.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        offsets = np.arange(len(sets) + 1)
        bit_indices = (samples % np.uint64(self.bits)).astype(np.int64) + offsets[
            :-1, None
        ] * self.bits
        parities = np.packbits(
            np.bincount(bit_indices.ravel(), minlength=len(sets) * self.bits) & 1
        )
        return records(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            bands=ragged.to_lists(band_keys, offsets * self.bands),
            sketch=ragged.to_bytes(parities, offsets * (self.bits // 8)),
        )

    def estimate(self, popcount: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the popcount of the XOR of two sketches."""
        parity_bias = np.maximum(1 - 2 * popcount / self.bits, 1 / self.bits)
        return 1 + self.bits / (4 * self.bands * self.rows) * np.log(parity_bias)

    def least_plausible(self) -> float:
        """Return the estimated-similarity cutoff, five standard errors below the threshold."""
        threshold = self.percent / 100
        n_samples = self.bands * self.rows
        load = 8 * n_samples * (1 - threshold) / self.bits
        sketch_variance = self.bits * (math.expm1(load) - load) / (4 * n_samples) ** 2
        return threshold - 5 * math.sqrt(
            threshold * (1 - threshold) / n_samples + sketch_variance
        )

    def sketch_test(self, batch: pa.RecordBatch):
        """Return a predicate that uses ``sketch`` to flag row pairs that may meet the threshold."""
        sketches = ragged.from_bytes(batch["sketch"], np.uint64)[0].reshape(
            len(batch), -1
        )
        meets_cutoff = self.estimate(np.arange(self.bits + 1)) >= self.least_plausible()

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            xor = sketches.take(left, 0) ^ sketches.take(right, 0)
            return meets_cutoff[np.bitwise_count(xor).sum(axis=1)]

        return is_candidate

    def exact_test(self, batch: pa.RecordBatch):
        """Return a predicate that flags row pairs that meet the Jaccard threshold.

        Pairs are prefiltered by sketch, then verified on the shingle sets of ``text``.
        """
        is_candidate = self.sketch_test(batch)
        sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = ragged.offsets_from_lengths(sizes)
        in_pivot = np.zeros(len(encoded.dictionary), bool)

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = is_candidate(left, right)
            pairs = np.flatnonzero(matches)
            for pivot_pairs in np.split(
                pairs, np.flatnonzero(ragged.run_starts(left[pairs]))
            )[1:]:
                pivot = left[pivot_pairs[0]]
                in_pivot[codes[bounds[pivot] : bounds[pivot + 1]]] = True
                for span in ragged.chunk_slices(
                    sizes[right[pivot_pairs]], _SHINGLES_PER_CHECK
                ):
                    right_codes, right_bounds = ragged.take(
                        codes, bounds, right[pivot_pairs[span]]
                    )
                    intersection = ragged.sums(in_pivot[right_codes], right_bounds)
                    union = sizes[pivot] + np.diff(right_bounds) - intersection
                    matches[pivot_pairs[span]] = (
                        100 * intersection >= self.percent * union
                    )
                in_pivot[codes[bounds[pivot] : bounds[pivot + 1]]] = False
            return matches

        return is_match


def _minhash(multipliers: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature. Multiplying by an odd number permutes 32-bit hashes."""
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    hashes = shingles.astype(np.uint32) | 1
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        permuted = hashes[start : start + _SHINGLES_PER_STEP, None] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature
