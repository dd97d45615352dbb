"""Test the PPM and unigram models against symbol-by-symbol reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.additive_models import most_frequent, score_texts
from recordflow.llm.ppm import fit_ppm
from recordflow.llm.unigrams import fit_unigrams
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    documents,
    assign_fold,
    generate_prose,
    table,
    split_words,
)
from tests.support.tables import create_df, collect_rows


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.after[context[start:]][symbol] += 1

    def events(self, text):
        data = (
            b"\t" * self.order
            + " ".join(split_words(text, lower=True)).encode()
            + b"\n"
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.after.get(context[start:]):
                denominator = len(counts) + sum(
                    n for candidate, n in counts.items() if candidate not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        event_counts = Counter(self.events(text))
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in event_counts.items()
        )


def tokenize_with_eos(text):
    return [*split_words(text, lower=True), None]


def unigram_totals(counts, text):
    token_counts = [counts[token] for token in tokenize_with_eos(text)]
    denominator = counts.total() + len(counts) + 1
    return (
        len(token_counts),
        sum(n > 0 for n in token_counts),
        sum(math.log10((n + 1) / denominator) for n in token_counts),
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"\t\t", b"za", b"zz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_generated_document_scores_match_reference(spark):
    docs = table("documents")
    scored = collect_by_doc_id(queries.text_probabilities(spark, data_dir()))
    train_texts = [doc.text for doc in docs if assign_fold(doc.doc_id, 7) != 2]
    reference_ppm = ReferencePpm(train_texts, 4)
    counts = Counter(t for text in train_texts for t in tokenize_with_eos(text))
    assert len(scored) == len(docs)
    for doc in docs:
        row = scored[doc.doc_id]
        assert (row.held_out, row.train_tokens) == (
            assign_fold(doc.doc_id, 7) == 2,
            counts.total(),
        )
        expected = (*unigram_totals(counts, doc.text), reference_ppm.score(doc.text))
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(expected, 1e-9)


@pytest.mark.parametrize("order, max_broadcast_rows", [(0, 10**6), (3, 60), (6, 0)])
def test_edge_case_scores_match_reference_at_any_broadcast_limit(
    spark, order, max_broadcast_rows
):
    train_texts = [*EDGE_CASE_TEXTS[:8], "word", generate_prose(1, 400), "z" * 300]
    rows = [
        (None, text)
        for text in (
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_prose(1, 8000),
            "z" * 300,
        )
    ]
    docs = create_df(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["ppm", "row", "row_no"], F.lit(1))
    )
    unigrams = fit_unigrams(
        documents(spark, train_texts), max_broadcast_rows=max_broadcast_rows
    )
    ppm = fit_ppm(
        documents(spark, train_texts),
        order=order,
        max_broadcast_rows=max_broadcast_rows,
    )
    assert len(most_frequent(ppm.weights, max_broadcast_rows)) <= max_broadcast_rows

    reference_ppm = ReferencePpm(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize_with_eos(text))
    scored = collect_rows(score_texts(docs, words=unigrams, ppm=ppm))
    assert Counter(row.text for row in scored) == Counter(text for _, text in rows)
    for row in scored:
        assert row.ppm["score"] == pytest.approx(reference_ppm.score(row.text), 1e-9)
        assert tuple(row.words.values()) == pytest.approx(
            unigram_totals(counts, row.text), 1e-9
        )


def test_handles_empty_inputs(spark):
    empty_docs = documents(spark, [])
    models = {"words": fit_unigrams(empty_docs), "ppm": fit_ppm(empty_docs)}
    assert score_texts(empty_docs, **models).isEmpty()
    (row,) = collect_rows(score_texts(documents(spark, ["ab"]), **models))
    assert row.words == {"length": 2, "known": 0, "score": 0.0}
    assert row.ppm["score"] == pytest.approx(-3 * math.log10(256))
