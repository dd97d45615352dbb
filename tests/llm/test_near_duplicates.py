"""Test near-duplicate grouping against exact all-pairs Jaccard similarity of shingle sets."""

import itertools
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries, ragged
from recordflow.llm.equivalent_sql import DUPLICATE_GROUPS
from recordflow.llm.linking import linked_components
from recordflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from recordflow.llm.odd_sketches import Sketcher
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_prose,
    apply_word_edits,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.fixtures import settings
from tests.support.tables import create_df, collect_rows


def get_shingles(text, width=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def expected_groups(texts):
    shingle_sets = [get_shingles(text) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    labels = label_connected_components(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_generated_document_groups_match_reference_sql(spark):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    expected = (
        duckdb.connect().register("documents", docs).sql(DUPLICATE_GROUPS).fetchall()
    )
    assert_same_rows(queries.duplicate_groups(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize("block_docs", [1024, 6])
def test_groups_clusters_chains_and_borderline_pairs_at_any_block_size(
    spark, block_docs
):
    words = generate_prose(9, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *(apply_word_edits(generate_prose(1, 100), 1 + n % 3, n) for n in range(60)),
        *(
            f"{generate_prose(2, 150)} {generate_prose(100 + n, 10 + n)}"
            for n in range(40)
        ),
        *(" ".join(words[i : i + 100]) for i in range(0, 300, 9)),
        *(" ".join(generate_prose(3, 104).split()[:n]) for n in (104, 84, 67)),
        *[generate_prose(4, 30)] * 30,
        generate_prose(5, 30_000),
        apply_word_edits(generate_prose(5, 30_000), 300, 0),
        f"{generate_prose(5, 20_000)} {generate_prose(6, 10_000)}",
    ]
    random.Random(0).shuffle(texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        result = near_duplicate_groups(documents(spark, texts), block_docs=block_docs)
        assert_same_rows(result, expected_groups(texts))


def test_large_cluster_needs_linear_comparisons_and_includes_single_edge_node(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_link_predicate(rows):
        nodes = rows["node"].to_numpy()

        def is_linked(left, right):
            comparisons.add(len(left))
            low, high = np.sort([nodes[left], nodes[right]], axis=0)
            return (high < 5000) | (low == 1234) & (high == 5001)

        return is_linked

    members = spark.range(5003).selectExpr("0L AS `group`", "id AS node", "1 AS weight")
    components = dict(
        collect_rows(
            linked_components(members, members.select("node"), make_link_predicate, 100)
        )
    )
    assert (
        set(components) == {*range(5000), 5001} and len(set(components.values())) == 1
    )
    assert comparisons.value < 10 * 5000


def test_odd_sketches_estimate_high_similarities_closely():
    sketcher = Sketcher()
    texts = [
        t
        for n in range(200)
        for t in (
            generate_prose(n, 300),
            apply_word_edits(generate_prose(n, 300), n % 10, n),
        )
    ]
    sketches = sketcher.summarise(pa.array(texts)).field("sketch")
    bits = ragged.from_bytes(sketches)[0].reshape(200, 2, -1)
    estimates = sketcher.estimate(np.bitwise_count(bits[:, 0] ^ bits[:, 1]).sum(axis=1))
    shingle_sets = [get_shingles(text) for text in texts]
    errors = estimates - [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.035
    assert -errors.min() < 0.8 - sketcher.least_plausible()


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = (generate_prose(n, 200) for n in range(3))
    rows = [
        (5, first),
        (5, first),
        (5, first + " x"),
        (7, first),
        (None, first),
        (5, second),
    ]
    rows += [(None, third), (None, third), (8, None), (8, None), (9, None), (10, "")]
    extra_columns = dict.fromkeys(
        ["kept", "component", "identity", "row", "node"], F.lit("own")
    )
    docs = create_df(spark, rows, DOCS_SCHEMA).withColumns(extra_columns)
    result = drop_near_duplicates(docs)
    deduplicated = collect_rows(result)
    assert result.dtypes == docs.dtypes and {row[2:] for row in deduplicated} == {
        ("own",) * 5
    }
    row_counts = Counter(
        (row.doc_id, row.text and row.text.removesuffix(" x")) for row in deduplicated
    )
    assert row_counts == Counter(
        [(5, first), (5, second), (None, third), (8, None), (9, None), (10, "")]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
