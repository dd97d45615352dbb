"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.lookup import lookup
from recordflow.schemas import struct_of
from recordflow.workspace import materialize, drop_materialized

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_PER_CHUNK = 100

# Config key for the edge count at or below which a single task processes the remaining graph.
FINISH_SETTING = "spark.recordflow.components.finishEdges"
_DEFAULT_FINISH_EDGES = "1000000"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the graph of undirected edges ``(a, b)``.

    A component's ID is one of its nodes. In each iteration, every node merges into a connected node
    of low random priority, which removes a constant fraction of the nodes. Chains therefore converge
    in a logarithmic number of iterations, and a high-degree node's edges are never shuffled to one
    task. The result is materialized; the caller may release it with ``drop_materialized``.
    """
    single_task_threshold = int(
        edges.sparkSession.conf.get(FINISH_SETTING, _DEFAULT_FINISH_EDGES)
    )
    label_history, intermediates = [], []
    for iteration in itertools.count():
        stars = materialize(_stars(edges, iteration, _BATCHES_PER_CHUNK), "stars")
        intermediates.append(stars)
        if stars.count() <= single_task_threshold:
            final_stars = _stars(stars.toDF("a", "b").coalesce(1), iteration, None)
            labels = materialize(final_stars.toDF("node", "component"), "components")
            break
        representative = F.min_by(
            "centre", F.struct(_priority("centre", iteration), "centre")
        )
        labels = materialize(
            stars.groupBy("node").agg(representative.alias("component")), "merges"
        )
        if labels.count() == stars.count():
            break
        label_history.append(labels)
        edges = _contract(stars, labels)
        drop_materialized(*intermediates)
        intermediates = [edges]

    for previous_labels in reversed(label_history):
        intermediates += [previous_labels, labels]
        final_labels = labels.toDF("component", "final")
        labels = lookup(previous_labels, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
        labels = materialize(labels, "components")
    drop_materialized(*intermediates)
    return labels


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, /, **aggregates: Column
) -> DataFrame:
    """Add aggregates computed over each connected component to its rows in ``nodes``.

    Rows must be unique by ``node``. An isolated node forms its own component.
    """
    components = connected_components(edges)
    labelled = nodes.join(components, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    labelled = materialize(labelled, "labelled")
    drop_materialized(components)
    component_totals = labelled.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(labelled, component_totals, ["component"]).select(
        *nodes.columns, *aggregates
    )


def _priority(node_column: str, iteration: int) -> Column:
    return F.xxhash64(F.lit(iteration), node_column).alias(f"{node_column}_priority")


def _contract(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their component labels, dropping self-loops and duplicates."""
    partially_relabelled = (
        lookup(stars, labels, ["node"], "inner")
        .select(F.col("component").alias("a"), F.col("centre").alias("node"))
        .distinct()
    )
    partially_relabelled = materialize(partially_relabelled, "edges")
    contracted_edges = (
        lookup(partially_relabelled, labels, ["node"], "inner")
        .where(F.col("a") != F.col("component"))
        .select(
            F.least("a", "component").alias("a"),
            F.greatest("a", "component").alias("b"),
        )
        .distinct()
    )
    contracted_edges = materialize(contracted_edges, "edges")
    drop_materialized(partially_relabelled)
    return contracted_edges


def _stars(
    edges: DataFrame, iteration: int, batches_per_chunk: int | None
) -> DataFrame:
    node_type = edges.schema["a"].dataType
    return edges.select(
        "a", "b", _priority("a", iteration), _priority("b", iteration)
    ).mapInArrow(
        lambda batches: _local_stars(batches, batches_per_chunk),
        struct_of(node=node_type, centre=node_type),
    )


def _local_stars(
    batches: Iterator[pa.RecordBatch], batches_per_chunk: int | None
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node reachable within its chunk (map-side combine)."""
    while chunk := list(itertools.islice(batches, batches_per_chunk)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
        priority_order = np.argsort(priority)
        nodes = endpoints.dictionary.take(priority_order)
        left, right = np.split(np.argsort(priority_order)[codes], 2)
        centres = _lowest_reachable(len(nodes), left, right)
        yield pa.record_batch([nodes, nodes.take(centres)], ["node", "centre"])


def _lowest_reachable(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parent = np.arange(num_nodes)
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
