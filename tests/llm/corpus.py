"""Small synthetic corpora and shared helpers for the LLM tests."""

import os
import random
import re
import string
import zlib
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import create_df, collect_rows

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  WORDS\n",
    "123 456 !!!",
    "nul\x00 inside, no-break space, line separator and \x1c\x85 controls",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ é J̌ 日本語のテキスト 🙂🙂",
    "It's <|endoftext|> or <|ENDOFTEXT|>, we'll SEE!?. Done.'s",
    "same line\nsame line\n\n \nsame line\r\nsame line",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def data_dir(scale="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(name, scale="sf0.001"):
    return collect_rows(pq.read_table(f"{data_dir(scale)}/{name}.parquet"))


def documents(spark, texts):
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in collect_rows(df)}


def split_words(text, lower=False):
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.translate(_LOWER) if lower else text)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_prose(seed, n_words, alphabet="etaoinshrdlu"):
    """Generate sentences of random words, with negligible overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    )
    return " ".join(sentences)


def apply_word_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = [f"x{rng.getrandbits(32)}"] * n_added
    return " ".join(words)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
