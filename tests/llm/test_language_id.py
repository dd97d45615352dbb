"""Test the lattice against brute-force segmentation, and the classifier on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.language_id import (
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    documents,
    assign_fold,
    get_executed_plan,
    generate_prose,
    table,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

LABELLED_SCHEMA = "text string, lang string"


def iter_segmentations(data, pieces):
    if not data:
        yield []
    for piece_id, piece in enumerate(pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(data[len(piece) :], pieces)
            )


def test_forward_and_backward_passes_sum_over_all_segmentations():
    trie = PieceTrie(
        [b" a", b"ab", b"ba", b"abab", b" aba", b"bb", "é".encode(), b"a\xc3"]
    )
    words = ["ababab", "a", "bbbbaé", "z", "abababababab"]
    counts = np.array([3, 1, 2, 5, 1])
    log_p = np.log(np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T)
    log_likelihoods = []
    expected_counts = np.zeros(len(trie.pieces))
    for word, count in zip(words, counts):
        segmentations = list(iter_segmentations(f" {word}".encode(), trie.pieces))
        probs = np.exp(
            [log_p[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        log_likelihoods.append(np.log(probs.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum()
        ):
            np.add.at(expected_counts, segmentation, count * posterior)
    lattice = Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(log_p) == pytest.approx(np.array(log_likelihoods))
    assert lattice.expected_uses(log_p[:, 0], counts) == pytest.approx(expected_counts)


def test_held_out_accuracy_on_generated_documents(spark):
    predictions = collect_by_doc_id(
        queries.document_languages(spark, data_dir("sf0.01"))
    )
    docs = table("documents", "sf0.01")
    assert all(
        predictions[doc.doc_id].held_out == (assign_fold(doc.doc_id, 5) == 0)
        for doc in docs
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    held_out = [doc for doc in docs if predictions[doc.doc_id].held_out]
    assert (
        np.mean([predictions[doc.doc_id].lang_pred == doc.lang for doc in held_out])
        > 0.98
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    labelled = [(generate_prose(n, 60), "latin") for n in range(5)] + [
        (None, "none"),
        ("abc", None),
    ]
    labelled += [(generate_prose(n, 60, "абвгдеж"), "cyrillic") for n in range(5)] + [
        ("12", "latin")
    ] * 2
    model = fit_language_model(
        create_df(spark, labelled, LABELLED_SCHEMA), iterations=1
    )
    assert model.languages == ("cyrillic", "latin")

    texts = [
        *EDGE_CASE_TEXTS,
        "e" * 20_000,
        f"{generate_prose(7, 5000)} {generate_prose(8, 20_000, 'абвгдеж')}",
    ]
    docs = documents(spark, texts * 2).withColumn("score", F.lit("x"))
    result = identify_language(docs, model)
    predictions = collect_by_doc_id(result)
    assert "Exchange" not in get_executed_plan(result)
    assert predictions[len(texts) - 1].lang_pred == "cyrillic"
    for doc_id, text in enumerate(texts):
        assert predictions[doc_id][1:] == predictions[doc_id + len(texts)][1:]
        assert (predictions[doc_id].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert (predictions[doc_id].lang_pred == "und") == (
            predictions[doc_id].score == 0
        )
    assert identify_language(documents(spark, []), model).isEmpty()


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        create_df(spark, [("x", "b"), ("x", "a")], LABELLED_SCHEMA), iterations=1
    )
    (row,) = collect_by_doc_id(
        identify_language(documents(spark, ["x y"]), model)
    ).values()
    assert row.lang_pred == "a" and math.isclose(row.score, 0.5)


def test_empty_model_predicts_undetermined_language(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        identify_language(documents(spark, ["abc"]), model), [(0, "abc", "und", 0.0)]
    )
