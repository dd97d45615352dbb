"""Encode text as token ids using a public ``tokenizers`` file."""

import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordflow.llm import ragged
from recordflow.llm.words import Words

WORD_BPE = "word_bpe_49k.json"

# Preprocessing for lowercase word BPE. With this config, a word's ids never depend on its context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(r"<\|\w+\|>")
_LATIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_MARKS = '!"#$%&()*+,-./:;?'

_CACHE_BYTES = 16 * 2**20


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch equivalent of ``encode(text, add_special_tokens=False)``, with no truncation or padding.

    If the tokenizer encodes words independently, each distinct word is encoded once and kept in a
    bounded cache across calls. Otherwise each text is encoded in full.
    """

    def __init__(self, path: str | None = None):
        self._tokenizer = Tokenizer.from_file(path or vocabulary_file(WORD_BPE))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        config = json.loads(self._tokenizer.to_str())
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splitters = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self._wordwise = (normalizers, splitters) == (
            _WORDWISE_NORMALIZERS,
            _WORDWISE_SPLITTERS,
        )
        for added_token in config["added_tokens"]:
            self._wordwise &= bool(_SPECIAL_TOKEN.fullmatch(added_token["content"]))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of each text."""
        if not self._wordwise:
            return self._encode_each(texts)
        words = Words.of(texts)
        ids, offsets = ragged.take(*self._encode_words(words.distinct), words.codes)
        return ids, offsets[words.bounds]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self._wordwise:
            return np.diff(self._encode_each(texts)[1])
        words = Words.of(texts)
        return words.total(np.diff(self._encode_words(words.distinct)[1]))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The tokenizer splits "Word," into "word" and ",", which are far more likely to be cached.
        stems = pc.ascii_rtrim(words, _TRAILING_MARKS)
        is_latin = pc.match_substring_regex(stems, _LATIN_LETTERS)
        data, word_offsets = ragged.from_bytes(
            pc.if_else(is_latin, pc.utf8_lower(words), words)
        )
        part_offsets = np.repeat(word_offsets, 2)[:-1]
        part_offsets[1::2] += np.where(is_latin, pc.binary_length(stems), 0)
        parts = (
            ragged.to_bytes(data, part_offsets).view(pa.string()).dictionary_encode()
        )
        cache_indices = self._remember(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = ragged.take(self._ids, self._bounds, cache_indices)
        return ids, offsets[::2].copy()

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct part, encoding and caching any misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        part_indices = pc.index_in(self._known, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        is_stem = np.asarray(pc.match_substring_regex(parts, _LATIN_LETTERS))
        for mask, encode in (
            (is_stem, self._merge_each),
            (~is_stem, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            ids, offsets = encode(parts.take(misses))
            self._known = pa.concat_arrays([self._known, parts.take(misses)])
            self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        return _flatten_ids(
            encode(text.as_py(), add_special_tokens=False).ids for text in texts
        )

    def _merge_each(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run BPE directly on lowercase stems, skipping the preprocessing that dominates runtime."""
        data, offsets = ragged.from_bytes(stems)
        code_points = np.insert(_byte_characters()[data], offsets[1:], ord(" "))
        tokenize = self._tokenizer.model.tokenize
        words = code_points.tobytes().decode("utf-16-le").split()
        return _flatten_ids([token.id for token in tokenize(word)] for word in words)


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.asarray(ids), np.asarray(offsets)


def _byte_characters() -> np.ndarray:
    """Return the BPE byte-to-Unicode table: visible bytes are unchanged, others start at U+0100."""
    code_points = np.arange(256, dtype="<u2")
    needs_remap = np.array(
        [code == ord(" ") or not chr(code).isprintable() for code in range(256)]
    )
    code_points[needs_remap] = 256 + np.arange(needs_remap.sum())
    return code_points
