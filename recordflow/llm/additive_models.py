"""Text scoring with additive models whose weight tables grow with the corpus.

A text's score is the sum of its feature weights. A bounded number of the most frequent features
are broadcast and summed map-side. The remaining features are joined against the full weight table.
This keeps results exact at any scale and prevents frequent features from becoming hot join keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tasks import pack_row, unpack_row
from recordflow.operators.lookup import lookup
from recordflow.workspace import materialize

MAX_BROADCAST_ROWS = 2**19


@dataclass(frozen=True)
class AdditiveModel:
    """A model that sums feature weights. ``weights`` has columns ``(key, count, weight)``.

    ``partial_score`` maps a text column to a struct of the text's ``length``, the partial ``known``
    feature count and ``score``, and ``rare``: the keys of the features that still need a lookup.
    """

    weights: DataFrame
    partial_score: Callable[[str], Column]


def partial_score_schema(key_type: str) -> str:
    return f"length long, known long, score double, rare array<{key_type}>"


def most_frequent(weights: DataFrame, max_rows: int) -> pa.Table:
    """Collect ``key`` and ``weight`` above a count cutoff that yields at most ``max_rows`` rows."""
    level = F.floor(8 * F.log2("count")).alias("level")
    histogram = sorted(weights.groupBy(level).count().collect(), reverse=True)
    total = 0
    cutoff = -1
    for bucket_level, bucket_size in histogram:
        total += bucket_size
        if total > max_rows:
            cutoff = bucket_level
            break
    return weights.where(level > cutoff).select("key", "weight").toArrow()


def score_texts(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] | None = None,
    **models: AdditiveModel,
) -> DataFrame:
    """Return the columns in ``keep`` (all by default) plus one struct of totals per model.

    Each struct is named after its model and replaces any existing column of that name. It holds the
    full text's ``length`` in the model's units, the ``known`` feature count, and the log10
    ``score``. Null text is treated as empty. Every row is scored, so duplicate rows get identical
    results, and empty input gives empty output.
    """
    partials = [
        model.partial_score(text).alias(f"by_{name}") for name, model in models.items()
    ]
    partial_df = docs.select(pack_row(docs, keep), *partials)
    partial_df = partial_df.withColumn("row_no", F.monotonically_increasing_id())
    scored_df = partial_df = materialize(partial_df, "scores")
    totals = {}
    for name, model in models.items():
        partial, residual = F.col(f"by_{name}"), F.col(f"rest_{name}")
        rare_df = partial_df.select("row_no", F.explode(partial["rare"]).alias("key"))
        matched_df = lookup(
            rare_df, model.weights.select("key", "weight"), ["key"], "inner"
        )
        sums = F.struct(F.count("*").alias("known"), F.sum("weight").alias("score"))
        residual_df = matched_df.groupBy("row_no").agg(sums.alias(f"rest_{name}"))
        scored_df = scored_df.join(residual_df, "row_no", "left")
        totals[name] = F.struct(
            partial["length"].alias("length"),
            *(
                (partial[f] + F.coalesce(residual[f], F.lit(0))).alias(f)
                for f in ("known", "score")
            ),
        )
    return unpack_row(scored_df, **totals)
