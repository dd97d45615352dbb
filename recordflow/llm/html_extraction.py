"""Main content extraction from web pages, using a decision tree over flat text blocks.

Each block is classified by its word count and link density and those of its two neighbours
(Kohlschütter, Fankhauser and Nejdl, 2010). These features cannot distinguish user comments from
article paragraphs, so the tree also uses features from the surrounding markup.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.llm.html_blocks import FEATURES, extract_text_blocks
from recordflow.llm.labelled_pages import generate_labelled_pages
from recordflow.llm.sampling import bounded_sample
from recordflow.llm.tasks import CHUNK_BYTES, batched_text_udf, sanitize_text
from recordflow.llm.trees import Forest, fit_tree

BLOCK_SEPARATOR = "\n\n"

_DEPTH, _MIN_LEAF_BLOCKS = 12, 4


def extract_main_text(
    pages: DataFrame, tree: Forest | None = None, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` (all content blocks of the page) and its length, ``n_chars``.

    ``tree`` comes from ``fit_block_tree``; the default is trained on ``generate_labelled_pages``.
    Pages that are null, empty or have no content produce an empty string. Malformed or truncated
    markup is parsed on a best-effort basis. Rows are processed independently without a shuffle, so
    duplicate rows get identical results and empty input gives empty output.
    """
    tree = tree or _fit(generate_labelled_pages())

    def extract_batch(markup: pa.Array) -> pa.Array:
        parsed = [extract_text_blocks(page) for page in markup.to_pylist()]
        is_content = (
            tree.predict(_feature_matrix(features for _, features in parsed)) >= 0.5
        )
        blocks = pa.array(
            [block for texts, _ in parsed for block in texts], pa.string()
        )
        offsets = ragged.offsets_from_lengths(is_content)[
            ragged.offsets_from_lengths([len(t) for t, _ in parsed])
        ]
        return pc.binary_join(
            ragged.to_lists(blocks.filter(is_content), offsets), BLOCK_SEPARATOR
        )

    extracted_df = pages.withColumn(
        "text", batched_text_udf(extract_batch, "string", CHUNK_BYTES // 8)(html)
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def fit_block_tree(labelled_df: DataFrame, max_pages: int = 1000) -> Forest:
    """Train the block classifier on at most ``max_pages`` labelled ``(html, text)`` rows.

    A block is labelled as content if it matches a block of ``text``. Nulls are treated as empty.
    """
    df = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    return _fit(bounded_sample(df, max_pages).collect())


def _fit(pages: Iterable[tuple[str, str]]) -> Forest:
    features, labels = [], []
    for markup, text in pages:
        (blocks, block_features), content = extract_text_blocks(markup), set(
            text.split(BLOCK_SEPARATOR)
        )
        features.append(block_features)
        labels += [block in content for block in blocks]
    return fit_tree(
        _feature_matrix(features), np.array(labels), _DEPTH, _MIN_LEAF_BLOCKS
    )


def _feature_matrix(features: Iterable[list[tuple]]) -> np.ndarray:
    return np.array([row for rows in features for row in rows], float).reshape(
        -1, len(FEATURES)
    )
