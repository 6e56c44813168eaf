"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local edges, each node takes the
lowest-ranked label assigned by any task, and edge endpoints are replaced by their labels. Labels
are ranked by a hash that is reseeded every iteration, so even a long chain shrinks geometrically
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). No component has to
be collected into a single task.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.operators.joins import lookup
from plotmill.session import ship_package
from plotmill.storage import ScratchSpace, checkpoint

# Number of edges a task buffers in memory before merging them.
LINKS_PER_MERGE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` label of each ``node`` in the edge list ``(a, b)``.

    The label is an arbitrary node of the component.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        return checkpoint(_compute_components(edges, scratch))


def _compute_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    # Scratch tables get size statistics from their files. A checkpoint would inherit Spark's estimate for
    # the upstream joins, the product of their input sizes, whose digit count triples every iteration.
    edges = scratch.keep(edges.where("a != b").select("a", "b").distinct())
    label_history = []
    for seed in count():
        labels = scratch.keep(_contract_edges(edges, seed))
        label_history.append(labels)
        for endpoint in ("a", "b"):
            endpoint_labels = labels.withColumnRenamed("node", endpoint)
            edges = (
                lookup(edges, endpoint_labels, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = scratch.keep(edges.distinct())
        if edges.isEmpty():
            break

    components = label_history.pop()
    for previous_labels in reversed(label_history):
        label_mapping = components.selectExpr(
            "node AS component", "component AS merged"
        )
        components = lookup(previous_labels, label_mapping, ["component"]).selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest, where ``roots`` maps each node to the lowest node in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    ship_package(edges.sparkSession)
    buffer_limit = LINKS_PER_MERGE

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = pa.Table.from_batches(batches).columns
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices.to_numpy()] = np.concatenate(
            [rank_a.to_numpy(), rank_b.to_numpy()]
        )
        rank_order = np.argsort(ranks)
        left, right = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(
            2, -1
        )
        roots = union_edges(np.arange(len(ranks)), left, right)
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            [nodes, nodes.take(roots), ranks[rank_order][roots]],
            ["node", "root", "rank"],
        )

    def merge_partition(batches):
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += batch.num_rows
            if n_edges >= buffer_limit:
                yield merge_batches(buffer)
                buffer, n_edges = [], 0
        if n_edges:
            yield merge_batches(buffer)

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        .mapInArrow(merge_partition, f"node {node_type}, root {node_type}, rank bigint")
        .groupBy("node")
        .agg(expr("min_by(root, rank) AS component"))
    )
