"""Test the pipeline stages in order on a synthetic corpus that exercises each stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from recordflow.llm.tokenizer import WORD_BPE, vocabulary_file
from recordflow.workspace import materialize
from tests.llm.corpus import data_dir, generate_prose, apply_word_edits
from tests.support.tables import collect_rows

ITEM = generate_prose(100, 30)
EMAIL = "made.up@example.org"


def write_folder(directory, rows):
    schema = pq.read_schema(f"{data_dir()}/documents.parquet").append(
        pa.field("kept", pa.string())
    )
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "kept": "own"}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), directory / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), directory / "benchmark.parquet"
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_prose(n, 200)) for n in range(20)] + [
        (None, generate_prose(20, 200))
    ]
    pii_doc = (30, f"{generate_prose(30, 20_000)} Write to {EMAIL} today.")
    contaminated_doc = (
        31,
        f"{generate_prose(31, 100)} {apply_word_edits(ITEM, 1, 0)} {generate_prose(32, 100)}",
    )
    duplicates = [
        clean[0],
        (32, clean[1][1]),
        (33, apply_word_edits(clean[2][1], 2, 0)),
    ]
    low_quality = [
        (34, None),
        (35, ""),
        (36, "spam " * 90),
        (37, generate_prose(37, 90).replace(" ", "$$$ ")),
    ]
    input_dir = write_folder(
        tmp_path, [*clean, pii_doc, contaminated_doc, *duplicates, *low_quality]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes = docs.dtypes

    remaining_by_stage = ([contaminated_doc, *duplicates], [contaminated_doc], [], [])
    for (name, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, input_dir), name)
        rows = collect_rows(docs)
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        expected = Counter(doc_id for doc_id, _ in [*clean, pii_doc, *remaining])
        assert Counter(row.doc_id for row in rows) == expected
    assert set(clean) < {row[:2] for row in rows} and not any(
        EMAIL in row.text for row in rows
    )

    reference_tokenizer = Tokenizer.from_file(vocabulary_file(WORD_BPE))
    pieces = sorted(
        collect_rows(corpus_pipeline.run(spark, input_dir)),
        key=lambda piece: piece.start,
    )
    for row in rows:
        token_ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == row.doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *reference_tokenizer.encode(row.text, add_special_tokens=False).ids,
            2,
        ]
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in rows}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).isEmpty()
