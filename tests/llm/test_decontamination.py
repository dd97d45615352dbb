"""Test leak detection against a dynamic programming (DP) edit distance, and check index recall."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.cgk import HashFamily, find_best_match
from recordflow.llm.decontamination import (
    BenchmarkIndex,
    LeakCriteria,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    documents,
    get_executed_plan,
    generate_prose,
    apply_word_edits,
    table,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

ITEMS_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(0, 3)


def plain_words(text):
    return re.sub(r"[^\w\s]|_", "", (text or "").lower()).split()


def find_closest_substring(pattern, text):
    """Return the minimum edit distance to any substring and its earliest end offset, using DP."""
    text, offsets = np.array(text), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min(), row.argmin()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS))
def test_bit_parallel_distance_matches_dp_reference(pattern, text):
    assert find_best_match(pattern, text) == find_closest_substring(pattern, text)


def test_embedding_maps_shift_to_small_hamming_distance():
    sequence, unrelated = np.random.default_rng(0).integers(
        1, 2**63, (2, 201), np.uint64
    )
    embedded = HashFamily(200, 50).embed(
        np.stack([sequence[:-1], sequence[1:], unrelated[1:]])
    )
    assert np.median(np.mean(embedded[..., 0] != embedded[..., 1], axis=1)) < 0.1
    assert np.mean(embedded[..., 0] != embedded[..., 2]) > 0.9


def test_leaks_in_generated_documents_match_brute_force_search(spark):
    result = queries.benchmark_leaks(spark, data_dir())
    actual = collect_by_doc_id(result)
    items = [(item_id, plain_words(text)) for item_id, text in table("benchmark")]
    assert "Exchange" not in get_executed_plan(result) and any(
        row.contaminated for row in actual.values()
    )
    for doc in table("documents"):
        word_hashes = [hash(word) for word in plain_words(doc.text)]
        matches = (
            (
                item_id,
                len(item),
                *find_closest_substring(list(map(hash, item)), word_hashes),
            )
            for item_id, item in items
        )
        expected = sorted(
            (distance, item_id, size, end)
            for item_id, size, distance, end in matches
            if distance <= size // 5
        )
        assert [tuple(leak.values()) for leak in actual[doc.doc_id].leaks] == expected
        assert actual[doc.doc_id].contaminated == bool(expected)


@pytest.mark.parametrize(
    "edit_percent, recall", [(0, 1), (10, 0.99), (20, LeakCriteria.recall)]
)
def test_recall_of_edited_items_of_all_sizes(edit_percent, recall):
    rng = random.Random(0)
    sizes = [rng.choice([5, 9, 15, 25, 40, 64, 65, 300]) for _ in range(400)]
    items = [generate_prose(n, size) for n, size in enumerate(sizes)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(400), "text": items}), LeakCriteria()
    )
    texts = [
        f"{generate_prose(n + 1000, n % 40)} {apply_word_edits(item, size * edit_percent // 100, n)} "
        f"{generate_prose(n + 2000, n % 7)}"
        for n, (item, size) in enumerate(zip(items, sizes))
    ]
    matches = index.leaks(pa.array(texts)).to_pylist()
    matches = [[leak["item_id"] for leak in leaks] for leaks in matches]
    assert all(ids in ([], [n]) for n, ids in enumerate(matches))
    assert np.mean([bool(ids) for ids in matches]) >= recall


@pytest.mark.parametrize("shard_bytes", [2**20, 300])
def test_handles_edge_case_documents_and_benchmark_items(spark, shard_bytes):
    item = generate_prose(1, 30)
    null_id_item = generate_prose(2, 20)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "word"),
        (6, "ho " * 12),
    ]
    halves = [" ".join(item.split()[:15]), " ".join(item.split()[15:])]
    clean = [*EDGE_CASE_TEXTS, *halves, " ".join(reversed(item.split())), "ho " * 9]
    reformatted = item.upper().replace(" ", " | ")
    contaminated = [
        item,
        item,
        reformatted,
        f"{generate_prose(3, 40_000)} {null_id_item}",
        "ho " * 99,
    ]
    docs = documents(spark, clean + contaminated).withColumns(
        {"leaks": F.lit(1), "row": F.lit(2)}
    )
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    actual = collect_by_doc_id(find_leaks(docs, benchmark, shard_bytes=shard_bytes))
    item_ids = [
        [leak["item_id"] for leak in actual[doc_id].leaks] for doc_id in sorted(actual)
    ]
    assert item_ids == [[]] * len(clean) + [[1], [1], [1], [None], [6]]
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(*row, 1, 2) for row in enumerate(clean)]
    )


def test_handles_empty_inputs(spark):
    assert find_leaks(
        documents(spark, []),
        create_df(spark, [(1, generate_prose(1, 20))], ITEMS_SCHEMA),
    ).isEmpty()
    result = find_leaks(documents(spark, ["a b"]), create_df(spark, [], ITEMS_SCHEMA))
    assert_same_rows(result, [(0, "a b", False, [])])
