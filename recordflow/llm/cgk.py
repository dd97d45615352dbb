"""Locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, then advances or stays based on a random bit derived from the step
and the symbol. Two walks misaligned by an edit eventually resynchronize and agree from then on, so
a small edit distance becomes a small Hamming distance. Sampling a few coordinates gives a hash key,
and using many independent walks improves recall (Zhang and Zhang, "EmbedJoin", 2017).
"""

from dataclasses import dataclass

import numpy as np

from recordflow.llm.words import hash_multipliers

# Pads windows that extend past the end of their text. A walk never advances past this symbol.
PAD = 0

_STEPS_PER_SYMBOL = 2
_SAMPLINGS_PER_WALK = 4
_COORDINATES = 3
_TRIALS = 1000
_MAX_WALKS = 1024


@dataclass(frozen=True)
class HashFamily:
    """Hashes windows of ``size`` 64-bit symbols with ``walks`` independent embeddings."""

    size: int
    walks: int

    @classmethod
    def reaching(
        cls, recall: float, size: int, length: int, edits: int
    ) -> "HashFamily":
        """Return the smallest family that achieves ``recall`` on randomly edited sequences.

        The embedding's worst-case bound is too loose for sizing, so recall is estimated empirically
        on sequences of ``length`` symbols, each with ``edits`` random edits applied.
        """
        originals, edited = _generate_edited_pairs(length, edits, size)
        missed = np.arange(_TRIALS)
        for walk in range(_MAX_WALKS):
            windows = np.concatenate([originals[missed], edited[missed]])
            keys = cls(size, walk + 1).keys(windows, walk)
            missed = missed[(keys[: len(missed)] != keys[len(missed) :]).all(axis=1)]
            # Reserve half of the false-negative budget for sampling error.
            if len(missed) <= (1 - recall) / 2 * _TRIALS:
                return cls(size, walk + 1)
        raise ValueError(
            f"a recall of {recall} is out of reach at {edits} edits in {length} words"
        )

    @property
    def steps(self) -> int:
        return _STEPS_PER_SYMBOL * self.size

    def embed(self, windows: np.ndarray, first_walk: int = 0) -> np.ndarray:
        """Return the CGK embeddings as an array of shape ``(walks, steps, windows)``."""
        multipliers = hash_multipliers("coins", self.walks, self.steps)[first_walk:]
        symbols = np.pad(windows, ((0, 0), (0, 1)), constant_values=PAD).ravel()
        positions = np.tile(
            np.arange(len(windows)) * (self.size + 1), (len(multipliers), 1)
        )
        embeddings = np.empty((len(multipliers), self.steps, len(windows)), np.uint64)
        for step in range(self.steps):
            embeddings[:, step] = current = symbols.take(positions)
            positions += (current * multipliers[:, step, None]).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray, first_walk: int = 0) -> np.ndarray:
        """Return the LSH keys as an array of shape ``(windows, hash tables)``.

        Each key samples one coordinate from each third of an embedding.
        """
        shape = (self.walks, _SAMPLINGS_PER_WALK, _COORDINATES)
        weights = hash_multipliers(f"keys of {self.size}", *shape)[first_walk:]
        fractions = (
            np.arange(_COORDINATES) + (weights >> np.uint64(32)) / 2**32
        ) / _COORDINATES
        walk_ids = np.arange(len(weights))[:, None, None]
        sampled = self.embed(windows, first_walk)[
            walk_ids, (fractions * self.steps).astype(int)
        ]
        return (sampled * weights[..., None]).sum(axis=2).reshape(-1, len(windows)).T


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Ties resolve to the earliest end offset. Uses Myers' bit-parallel algorithm (1999) with bit
    vectors as wide as the pattern.
    """
    match_masks = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # vp/vn and hp/hn hold the positive/negative vertical and horizontal deltas.
    vp, vn, distance = mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        matches = match_masks.get(symbol, 0)
        diagonal = ((matches & vp) + vp ^ vp) | matches | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(diagonal | hp << 1)) & mask
        vn = hp << 1 & diagonal & mask
        if distance < best[0]:
            best = distance, end
    return best


def _generate_edited_pairs(
    length: int, edits: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading windows of random sequences and of edited copies within other text."""
    rng = np.random.default_rng(0)
    originals = rng.integers(1, 2**63, (_TRIALS, length + edits), np.uint64)
    edited = originals
    positions = np.arange(length + edits)
    for _ in range(edits):
        edit_pos = rng.integers(length, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        sources = np.clip(
            positions + shift * (positions >= edit_pos), 0, len(positions) - 1
        )
        new_symbols = rng.integers(1, 2**63, (_TRIALS, 1), np.uint64)
        shifted = np.take_along_axis(edited, sources, 1)
        edited = np.where((positions == edit_pos) & (shift < 1), new_symbols, shifted)
    return originals[:, :size], edited[:, :size]
