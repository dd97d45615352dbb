"""Test that packing round-trips exactly and that retrieval order matches the BM25 formula."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm import queries, ragged
from recordflow.llm.packing import (
    Bm25Index,
    CorpusStatistics,
    pack_by_retrieval,
    assemble_sequences,
)
from recordflow.llm.tokenizer import WORD_BPE, vocabulary_file
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_prose,
    table,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, collect_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(vocabulary_file(WORD_BPE))


def bytes_of(text):
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2],
        "<u4",
    ).tobytes()


def sum_contiguous_lengths(pieces, key_field, offset_field):
    """Return the total length per key, asserting that each key's pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: getattr(piece, offset_field)):
        assert (
            piece.length > 0
            and getattr(piece, offset_field) == lengths[getattr(piece, key_field)]
        )
        lengths[getattr(piece, key_field)] += piece.length
    return lengths


def test_packs_generated_documents_losslessly_with_at_most_one_partial_window(spark):
    token_bytes = {row.doc_id: bytes_of(row.text) for row in table("documents")}
    pieces = collect_rows(queries.packed_pieces(spark, data_dir()))
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(data) // 4 for doc_id, data in token_bytes.items()
    }
    for piece in pieces:
        doc_bytes = token_bytes[piece.doc_id]
        assert piece.doc_tokens == len(doc_bytes) // 4
        assert piece.ids_crc32 == zlib.crc32(
            doc_bytes[4 * piece.start :][: 4 * piece.length]
        )
    assert set(
        sorted(sum_contiguous_lengths(pieces, "sequence_id", "offset").values())[1:]
    ) == {4096}


def test_edge_case_and_long_texts_round_trip_across_shards(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, n) for n in range(1, 80)),
    ]
    docs = documents(spark, texts).withColumns({"ids": F.lit(1), "shard": F.lit("x")})
    packed = pack_by_retrieval(docs, window=96, shard_tokens=1000)
    pieces = collect_rows(packed)
    bytes_by_doc = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        bytes_by_doc[piece.doc_id] += piece.ids
    assert bytes_by_doc == dict(enumerate(map(bytes_of, texts)))
    assert max(sum_contiguous_lengths(pieces, "sequence_id", "offset").values()) == 96
    assert_same_rows(
        pack_by_retrieval(docs.repartition(3), window=96, shard_tokens=1000), pieces
    )

    bytes_by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        bytes_by_sequence[piece.sequence_id] += piece.ids
    for row in collect_rows(assemble_sequences(packed, window=96, pad_id=7)):
        padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert row.ids == bytes_by_sequence.pop(row.sequence_id) + b"\7\0\0\0" * padding
    assert not bytes_by_sequence


def test_duplicate_rows_and_null_ids_are_packed_and_distributed_across_shards(spark):
    rows = [(1, generate_prose(1, 20))] * 200 + [(None, generate_prose(2, 20))] * 100
    pieces = collect_rows(
        pack_by_retrieval(
            create_df(spark, rows, DOCS_SCHEMA), window=64, shard_tokens=1000
        )
    )
    assert Counter(piece.doc_id for piece in pieces if not piece.start) == {
        1: 200,
        None: 100,
    }
    assert sum(piece.length for piece in pieces) == sum(
        len(bytes_of(t)) // 4 for _, t in rows
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 10


def test_fills_window_from_seed_document_topic(spark):
    topics = [
        "ship sail anchor harbour wave",
        "bread oven flour yeast salt",
        "star moon orbit sun",
    ]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(f"{topics[n % 3]} the of".split(), k=20))
        for n in range(150)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in collect_rows(pack_by_retrieval(documents(spark, texts), window=100)):
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert (
        sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values())
        <= len(topics) - 1
    )


def test_neighbours_are_all_unused_documents_in_bm25_order():
    rng = np.random.default_rng(0)
    docs = [rng.integers(50, size=rng.integers(1, 40)).tolist() for _ in range(60)]
    corpus_stats = CorpusStatistics(rng.random(50), 17.5)
    token_ids = np.concatenate(docs).astype(np.uint16)
    index = Bm25Index(
        token_ids, ragged.offsets_from_lengths([len(doc) for doc in docs]), corpus_stats
    )

    def compute_bm25(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / corpus_stats.mean_length)
        return math.fsum(
            corpus_stats.rarity[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(doc).items()
            if term in query
        )

    for seed_id in range(60):
        index.use(seed_id)
        neighbours = list(index.neighbours(seed_id))
        scores = [compute_bm25(docs[seed_id], docs[doc_id]) for doc_id in neighbours]
        assert sorted(neighbours) == list(range(seed_id + 1, 60))
        assert scores == pytest.approx(sorted(scores, reverse=True))


def test_empty_input_returns_no_pieces(spark):
    assert pack_by_retrieval(documents(spark, [])).isEmpty()
