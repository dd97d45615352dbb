"""Test quality counts against reference SQL, and rule accuracies and verdicts against ground truth."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.equivalent_sql import QUALITY_COUNTS
from recordflow.llm.quality_rules import (
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    documents,
    generate_prose,
    table,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, collect_rows


def assert_counts_match_sql(result, docs):
    expected = duckdb.connect().register("documents", docs).sql(QUALITY_COUNTS)
    assert_same_rows(result.select(expected.columns), expected.fetchall())


def test_generated_document_counts_match_sql_and_verdicts_match_labels(
    spark, assert_native
):
    result = queries.quality_verdicts(spark, data_dir("sf0.01"))
    assert_native(result)
    assert_counts_match_sql(
        result, pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    )
    verdicts = collect_by_doc_id(result)
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labels = [
        row for row in table("labels", "sf0.01") if not verdicts[row.doc_id].base_failed
    ]
    assert sum(
        verdicts[row.doc_id].kept == row.quality for row in labels
    ) >= 0.99 * len(labels)


def test_counts_match_sql_for_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "ab", "#\n"], k=n)) for n in range(0, 120, 3)
    ]
    long_texts = [
        f"{generate_prose(1, 30_000)} {generate_prose(1, 20_000)}",
        "x " * 30_000,
        "y" * 200_000,
    ]
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *repetitive_texts, *long_texts, "a a a a a", "a a a a a a"],
    )
    assert_counts_match_sql(evaluate_quality(docs), docs.toArrow())


def test_recovers_rule_accuracies_without_labels(spark):
    good_accuracies = (0.99, 0.95, 0.9, 0.7, 0.97)
    bad_accuracies = (0.9, 0.6, 0.8, 0.75, 0.4)
    rng, rows = random.Random(0), []
    for _ in range(30_000):
        correct, incorrect, accuracies = (
            ("+", "-", good_accuracies)
            if rng.random() < 0.7
            else ("-", "+", bad_accuracies)
        )
        votes = (
            correct if rng.random() < accuracy else incorrect for accuracy in accuracies
        )
        rows.append(("".join(vote if rng.random() < 0.8 else "." for vote in votes),))
    model = fit_label_model(create_df(spark, rows, "votes string"), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.on_good == pytest.approx(good_accuracies, abs=0.03)
    assert model.on_bad == pytest.approx(bad_accuracies, abs=0.05)


@pytest.mark.parametrize("n_junk", [0, 1, 30])
def test_tolerates_one_failed_rule_but_rejects_low_quality_text(spark, n_junk):
    clean = [generate_prose(n, 30 + n) for n in range(150)] + [
        generate_prose(n, 80)[:-1] for n in range(15)
    ]
    clean.append(
        "Please call the made-up number +1 (255) 555-0113 or 555-0114 before noon."
    )
    # Synthetic low-quality text: all caps, symbol noise and navigation menus.
    low_quality = [
        corrupted
        for text in (generate_prose(n, 90) for n in range(n_junk))
        for corrupted in map(
            str.replace, (text.upper(), text, text), "   ", ("!! ", "### ", " | ")
        )
    ]
    verdicts = collect_by_doc_id(
        evaluate_quality(documents(spark, clean + low_quality))
    )
    assert "-" in verdicts[150].votes
    assert [doc_id for doc_id in sorted(verdicts) if verdicts[doc_id].kept] == list(
        range(len(clean))
    )


def test_handles_column_collisions_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, generate_prose(1, 70)),
        (1, generate_prose(1, 70)),
        (None, generate_prose(2, 70)),
        (None, None),
    ]
    docs = create_df(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["kept", "row", "words"], F.lit("x"))
    )
    assert_same_rows(
        drop_low_quality(docs), [(*row, "x", "x", "x") for row in rows[:3]]
    )
    assert sorted(row.kept for row in collect_rows(evaluate_quality(docs))) == [
        False,
        True,
        True,
        True,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
