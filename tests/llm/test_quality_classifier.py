"""Test flattened trees against node-by-node traversal, and the classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.quality_classifier import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    with_statistics,
)
from recordflow.llm.sampling import bounded_sample
from recordflow.llm.trees import fit_boosted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    documents,
    assign_fold,
    generate_prose,
    table,
)
from tests.support.tables import collect_rows


def test_boosting_learns_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(0).normal(size=(6000, 6))
    labels = (features[:, 0] * features[:, 1] > 0.1).astype(int)
    forest = fit_boosted(
        features[:3000], labels[:3000], trees=150, depth=5, learning_rate=0.3
    )
    predicted = forest.predict(features[3000:])
    assert np.mean((predicted > 0) == labels[3000:]) > 0.93

    def traverse_tree(row, node):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected = [
        sum(traverse_tree(row, root) for root in forest.roots) for row in features[-40:]
    ]
    assert predicted[-40:] == pytest.approx(expected)


def test_held_out_accuracy_on_generated_documents(spark):
    scored = collect_by_doc_id(queries.quality_scores(spark, data_dir("sf0.01")))
    assert len(scored) == len(table("documents", "sf0.01"))
    for row in scored.values():
        assert row.held_out == (assign_fold(row.doc_id, 3) == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in table("labels", "sf0.01") if scored[row.doc_id].held_out]
    assert (
        np.mean([scored[row.doc_id].predicted == row.quality for row in held_out])
        > 0.97
    )


def test_text_statistics_match_known_values(spark):
    rows_by_id = collect_by_doc_id(
        with_statistics(documents(spark, ["b a", "a b a b.\nNO $5!\nNO $5!", ""]))
    )
    stats_by_name = dict(zip(STATISTICS, rows_by_id[1].statistics))
    expected = {
        "distinct_words": 5 / 8,
        "commonest_word": 2 / 8,
        "distinct_bigrams": 6 / 7,
        "distinct_lines": 2 / 3,
        "mean_word_length": 15 / 8,
        "shouted_words": 2 / 8,
        "words_with_symbols": 2 / 8,
        "full_stops": 1 / 8,
    }
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_texts_duplicates_invalid_labels_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 50_000)]
    label = F.get(F.lit([0, 1, None, 7]), F.col("doc_id").cast("int") % 4)
    extra_columns = {"quality": label, "score": F.lit("x"), "statistics": F.lit(1)}
    docs_with_stats = with_statistics(
        documents(spark, texts * 2).withColumns(extra_columns)
    )
    scored = collect_by_doc_id(
        score_quality(docs_with_stats, fit_quality_model(docs_with_stats))
    )
    assert all(
        0 < scored[n].score == scored[n + len(texts)].score < 1
        for n in range(len(texts))
    )


def test_score_defaults_to_half_without_training_labels(spark):
    empty_docs = with_statistics(documents(spark, [])).withColumn("quality", F.lit(1))
    model = fit_quality_model(empty_docs)
    assert score_quality(empty_docs, model).isEmpty()
    (row,) = collect_rows(
        score_quality(with_statistics(documents(spark, ["a b"])), model)
    )
    assert (row.score, row.predicted) == (0.5, 1)


def test_training_sample_is_bounded_uniform_and_deterministic(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 9000, 1, n), 300)) for n in (1, 7)
    )
    assert first == second and len(first) == 300
    assert 4000 < np.mean(first) < 5000
