"""Dictionary-encode the words in texts so expensive operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from recordflow.llm import ragged


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = ragged.offsets_from_lengths(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def folded(self, strip_pattern: str) -> "Words":
        """Lowercase the words, remove matches of ``strip_pattern``, and drop any left empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), strip_pattern, ""
        )
        encoded = normalized.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.bounds)._without_empty()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in text order. Hashes are stable across tasks."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[self.codes]

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return ragged.sums(np.asarray(word_values)[self.codes], self.bounds)

    def _without_empty(self) -> "Words":
        is_nonempty = pc.binary_length(self.distinct).to_numpy() > 0
        if is_nonempty.all():
            return self
        keep_mask = is_nonempty[self.codes]
        new_codes = np.cumsum(is_nonempty, dtype=np.int32) - 1
        offsets = self.bounds - np.searchsorted(np.flatnonzero(~keep_mask), self.bounds)
        return Words(
            self.distinct.filter(is_nonempty), new_codes[self.codes[keep_mask]], offsets
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 output function."""
    values = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(seed: str, *shape: int) -> np.ndarray:
    """Return pseudorandom odd 64-bit integers that depend only on ``seed`` and their index."""
    indices = np.arange(np.prod(shape), dtype=np.uint64).reshape(shape)
    return splitmix64(
        indices + np.uint64(xxhash.xxh3_64_intdigest(seed.encode()))
    ) | np.uint64(1)
