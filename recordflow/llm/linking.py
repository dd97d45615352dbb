"""Connected components of nodes that share a group and satisfy a pairwise predicate.

To avoid enumerating all pairs in a group, work is partitioned into tiles of bounded weight. Within
a tile, only nodes that are not yet connected are compared, and the task emits only the edges of a
spanning forest.

A group that is too large for one tile takes two passes. The first hashes it into blocks and
replicates a few anchor nodes to every block, which connects a large cluster of similar nodes in
linear time. The second compares every node outside the group's largest component against every
block, so no edge is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import ragged
from recordflow.operators.components import connected_components
from recordflow.operators.lookup import lookup
from recordflow.workspace import materialize, drop_materialized

# Takes a batch and returns a function that maps pairs of row indices to a boolean match mask.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_ANCHORS_PER_GROUP = 8
_BATCH_BYTES = 4 * 2**20


def linked_components(
    memberships_df: DataFrame,
    payloads_df: DataFrame,
    predicate: PairPredicate,
    block_weight: int,
) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge, as a table the caller may drop.

    ``memberships_df`` has columns ``(group, node, weight)``. ``payloads_df`` has ``node`` and the
    columns that ``predicate`` reads. ``block_weight`` only affects partitioning, not the result.
    """
    sizes_df = memberships_df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    sizes_df = materialize(sizes_df.where("size > 1").drop("size"), "groups")
    members_df = materialize(
        lookup(memberships_df, sizes_df, ["group"], "inner"), "members"
    )
    oversized_df = members_df.where("blocks > 1")
    has_oversized_groups = sizes_df.where("blocks > 1").count() > 0

    blocks_df = members_df.select("group", "node", _block("blocks").alias("block"))
    if has_oversized_groups:
        blocks_df = blocks_df.unionByName(_sample_anchors(oversized_df))
    tiles_df = blocks_df.select(
        F.xxhash64("group", "block").alias("tile"),
        "node",
        F.col("node").alias("component"),
    )
    edges_df = materialize(_spanning_links(tiles_df, payloads_df, predicate), "links")
    components_df = connected_components(edges_df)
    if has_oversized_groups:
        labelled_df = oversized_df.join(components_df, "node", "left")
        labelled_df = labelled_df.withColumn(
            "component", F.coalesce("component", "node")
        )
        labelled_df = materialize(labelled_df, "crowds")
        components_df = _link_remaining_members(
            components_df, labelled_df, payloads_df, predicate, block_weight
        )
        drop_materialized(labelled_df)
    drop_materialized(sizes_df, members_df, edges_df)
    return components_df


def spanning_forest(
    tiles: np.ndarray,
    components: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest of the graph defined by ``is_match``.

    Rows must be sorted by tile and component. Each iteration compares the first remaining row of
    every tile with the later rows it is not yet connected to. A tile is complete once all of its
    remaining rows are connected.
    """
    rows = np.arange(len(tiles))
    labels = np.cumsum(ragged.run_starts(tiles) | ragged.run_starts(components)) - 1
    parents = rows.copy()
    edges = [np.zeros((2, 0), np.int64)]
    while len(rows):
        tile_starts = np.flatnonzero(ragged.run_starts(tiles[rows]))
        tile_sizes = np.diff(tile_starts, append=len(rows))
        pivots = np.repeat(tile_starts, tile_sizes)
        is_disconnected = labels != labels[pivots]
        candidates = np.flatnonzero(is_disconnected)
        matches = candidates[is_match(rows[pivots[candidates]], rows[candidates])]
        merged_labels, first_indices = np.unique(labels[matches], return_index=True)
        matches = matches[first_indices]
        edges.append([rows[pivots[matches]], rows[matches]])
        parents[merged_labels] = labels[pivots[matches]]
        is_active = np.repeat(
            np.logical_or.reduceat(is_disconnected, tile_starts), tile_sizes
        )
        is_active[tile_starts] = False
        rows = rows[is_active]
        labels = parents[labels[is_active]]
    left, right = np.concatenate(edges, axis=1)
    return left, right


def _block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(n_blocks_col))


def _sample_anchors(oversized_df: DataFrame) -> DataFrame:
    """Sample a few anchor nodes from each group and replicate them to all of its blocks."""
    samples = (
        F.min_by("node", F.xxhash64(F.lit(seed), "group", "node"))
        for seed in range(_ANCHORS_PER_GROUP)
    )
    return (
        oversized_df.groupBy("group", "blocks")
        .agg(F.array_distinct(F.array(*samples)).alias("anchors"))
        .withColumn("node", F.explode("anchors"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", "node", "block")
    )


def _link_remaining_members(
    components_df: DataFrame,
    oversized_df: DataFrame,
    payloads_df: DataFrame,
    predicate: PairPredicate,
    block_weight: int,
) -> DataFrame:
    """Update ``components_df`` with edges from nodes outside their group's largest component."""
    block_counts_df = (
        oversized_df.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            F.ceil(F.max("weight") / block_weight).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
        )
    )
    block_counts_df = materialize(block_counts_df.where(F.col("outer") > 0), "shapes")
    if block_counts_df.count():
        # Nodes outside the largest component go in the first ``outer`` blocks, which are paired
        # with every other block. Blocks of the largest component are never paired with each other.
        is_outer = F.col("component") != F.col("main")
        n_outer = F.col("outer")
        block_id = F.when(is_outer, _block("outer")).otherwise(
            n_outer + _block("inner")
        )
        last_paired = F.when(is_outer, n_outer + F.col("inner")).otherwise(n_outer) - 1
        tile_id = F.xxhash64(
            "group", F.least("own", "other"), F.greatest("own", "other")
        )
        tiles_df = (
            lookup(oversized_df, block_counts_df, ["group"], "inner")
            .withColumns(
                {"own": block_id, "other": F.explode(F.sequence(F.lit(0), last_paired))}
            )
            .where(F.col("own") != F.col("other"))
            .select(tile_id.alias("tile"), "node", "component")
        )
        edges_df = materialize(
            _spanning_links(tiles_df, payloads_df, predicate), "links"
        )
        if edges_df.count():
            previous_df = components_df
            components_df = connected_components(edges_df.union(previous_df))
            drop_materialized(previous_df)
        drop_materialized(edges_df)
    drop_materialized(block_counts_df)
    return components_df


def _spanning_links(
    tiles_df: DataFrame, payloads_df: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between the components in ``(tile, node, component)``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            components = batch["component"].to_numpy()
            left, right = spanning_forest(
                batch["tile"].to_numpy(), components, predicate(batch)
            )
            edges = pa.table({"a": components[left], "b": components[right]})
            yield from edges.group_by(["a", "b"], use_threads=False).aggregate(
                []
            ).to_batches()

    joined_df = tiles_df.join(payloads_df, "node").repartition("tile")
    return joined_df.sortWithinPartitions("tile", "component").mapInArrow(
        find_edges, "a long, b long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches aligned to tile boundaries."""
    buffer, last_tile = [], None
    for batch in batches:
        chunk_rows = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_rows):
            chunk = batch[start : start + chunk_rows]
            tiles = chunk["tile"].to_numpy()
            if tiles[-1] != last_tile:
                last_tile = tiles[-1]
                split_idx = np.searchsorted(tiles, tiles[-1])
                if buffer or split_idx:
                    yield pa.concat_batches([*buffer, chunk[:split_idx]])
                buffer, chunk = [], chunk[split_idx:]
            buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)
