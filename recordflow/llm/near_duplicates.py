"""Near-duplicate document detection using MinHash LSH and odd sketches.

1. All documents with identical shingle sets are collapsed into a single node.
2. Nodes that share an LSH band and have similar odd sketches form candidate clusters. Only 64 bytes
   of sketch data are shuffled with each band.
3. Each cluster's texts are co-located, and its matches are verified on the full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.linking import linked_components
from recordflow.llm.odd_sketches import SUMMARY_SCHEMA, Sketcher
from recordflow.llm.tasks import CHUNK_BYTES, pack_row, batched_text_udf, sanitize_text
from recordflow.operators.lookup import lookup
from recordflow.workspace import materialize, drop_materialized

# A block of texts holds ``block_docs`` documents of up to this many shingles, or fewer longer ones.
_SHINGLES_PER_DOC = 512


def near_duplicate_groups(
    docs_df: DataFrame, sketcher: Sketcher = Sketcher(), block_docs: int = 1024
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. Two texts match if their
    shingle sets meet the similarity threshold. ``component_id`` is the minimum ``doc_id`` in the
    connected component, and ``kept`` flags the document with that id. ``block_docs`` only affects
    partitioning.

    Null texts and texts without words never match, and long texts are not truncated. Duplicate rows
    each produce an output row. A null id is kept only if its group has no non-null id. Other
    columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs_df, sketcher, block_docs).drop(
        "text_hash", "component"
    )


def drop_near_duplicates(
    docs_df: DataFrame, sketcher: Sketcher = Sketcher(), block_docs: int = 1024
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, preserving all columns.

    Rows that share the kept ``doc_id`` within a group are deduplicated, as are repeated rows whose
    text has no words.
    """
    canonical_df = _assign_duplicate_groups(docs_df, sketcher, block_docs).where("kept")
    deduped_df = canonical_df.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    packed_df = docs_df.select(_row_key(F.xxhash64("text")), pack_row(docs_df, None))
    keys_df = deduped_df.select(_row_key(F.col("text_hash")))
    return (
        packed_df.join(keys_df, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def _row_key(text_hash: Column) -> Column:
    """Build a join key that identifies a row even if its id is null or not unique."""
    # Identical key types on both sides let the subsequent aggregation reuse the join's partitioning.
    return (
        F.struct("doc_id", text_hash)
        .cast("struct<id: long, hash: long>")
        .alias("identity")
    )


def _assign_duplicate_groups(
    docs_df: DataFrame, sketcher: Sketcher, block_docs: int
) -> DataFrame:
    summary = batched_text_udf(sketcher.summarise, SUMMARY_SCHEMA, CHUNK_BYTES // 2)(
        "text"
    )
    summaries_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), summary.alias("s")
    )
    summaries_df = summaries_df.select("doc_id", "text_hash", "s.*")
    summaries_df = summaries_df.withColumn("node", F.monotonically_increasing_id())
    summaries_df = materialize(summaries_df, "sketches")
    representative = F.struct(
        "node", _row_key(F.col("text_hash")), "n_shingles", "bands", "sketch"
    )
    nodes_df = summaries_df.where("n_shingles > 0").groupBy("digest")
    nodes_df = nodes_df.agg(
        F.first(representative).alias("copy"),
        F.min("doc_id").alias("least"),
        F.count("*").alias("copies"),
    )
    nodes_df = materialize(
        nodes_df.select("digest", "least", "copies", "copy.*"), "sets"
    )

    bands_df = nodes_df.select(
        F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
    )
    sketches_df = nodes_df.select("node", "sketch")
    clusters_df = linked_components(
        bands_df, sketches_df, sketcher.sketch_test, block_docs
    )
    components_df = _verify_candidates(
        docs_df, nodes_df.join(clusters_df, "node"), sketcher, block_docs
    )

    duplicates_df = (
        nodes_df.join(components_df, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("digest", "least", F.coalesce("component", "node").alias("component"))
    )
    duplicates_df = materialize(duplicates_df, "grouped")
    drop_materialized(nodes_df, clusters_df, components_df)
    component_ids_df = duplicates_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    labelled_df = lookup(
        duplicates_df.drop("least"), component_ids_df, ["component"], "inner"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return lookup(summaries_df.drop("bands", "sketch"), labelled_df, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_hash",
        F.coalesce("component", "text_hash").alias("component"),
    )


def _verify_candidates(
    docs_df: DataFrame, candidates_df: DataFrame, sketcher: Sketcher, block_docs: int
) -> DataFrame:
    """Find connected components within candidate clusters using exact Jaccard similarity."""
    texts_df = docs_df.select(
        _row_key(F.xxhash64("text")), sanitize_text("text").alias("text")
    )
    joined_df = candidates_df.join(texts_df, "identity").dropDuplicates(["identity"])
    joined_df = joined_df.select("component", "node", "n_shingles", "sketch", "text")
    joined_df = materialize(joined_df, "texts")
    weight = F.greatest("n_shingles", F.lit(_SHINGLES_PER_DOC)).alias("weight")
    components_df = linked_components(
        joined_df.select(F.col("component").alias("group"), "node", weight),
        joined_df.select("node", "sketch", "text"),
        sketcher.exact_test,
        block_docs * _SHINGLES_PER_DOC,
    )
    drop_materialized(joined_df)
    return components_df
