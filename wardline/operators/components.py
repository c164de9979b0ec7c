"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local edges, each node takes the
lowest-ranked candidate parent across tasks, and the edges are relabelled with those parents. Fully
contracted components have no edges left and drop out. Parents are ranked by a hash reseeded on each
iteration, so the graph shrinks by a constant factor regardless of id order along a chain (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). Edges are never grouped by node,
so high-degree nodes are spread across all tasks. The task count decreases as the graph shrinks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_or_salted_join
from wardline.sources.scratch import materialize

EDGES_PER_MERGE = 500_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each node linked to another.

    ``edges`` has two non-null bigint columns. Each task buffers about ``edges_per_merge`` edges.
    """
    active_edges = edges.toDF("a", "b")
    parent_maps = []
    while True:
        active_edges = materialize(_normalize_edges(active_edges))
        n_partitions = active_edges.count() // edges_per_merge + 1
        parents = materialize(
            _find_parents(
                active_edges.coalesce(n_partitions), len(parent_maps), edges_per_merge
            )
        )
        parent_maps.append(parents)
        if n_partitions == 1:
            break
        active_edges = _relabel_nodes(
            _relabel_nodes(active_edges, "a", parents), "b", parents
        )
    roots = parent_maps.pop()
    for parents in reversed(parent_maps):
        roots = materialize(_relabel_nodes(parents, "parent", roots))
    return roots.select("node", F.col("parent").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their parents, salting hot keys by the only other column."""
    (salt_column,) = set(df.columns) - {column}
    joined = broadcast_or_salted_join(
        df, parents.toDF(column, "_parent"), [column], salt_column
    )
    return joined.withColumn(column, F.coalesce("_parent", column)).select(df.columns)


def _find_parents(edges: DataFrame, seed: int, edges_per_merge: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = ranked.mapInArrow(
        _make_merge_function(edges_per_merge), "node bigint, parent bigint"
    )
    best_parent = F.min_by("parent", F.xxhash64(F.lit(seed), "parent"))
    return candidates.groupBy("node").agg(best_parent.alias("parent"))


def _make_merge_function(edges_per_merge: int):
    """Build the ``mapInArrow`` function from closures so that executors don't need this package."""

    def union_find(batches):
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["a"], table["b"]])
        ranks = np.concatenate([table["rank_a"], table["rank_b"]])
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        root = np.arange(len(first_indices))
        a, b = np.split(node_indices, 2)
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(compressed := root[root], root):
                root = compressed
            is_unmerged = root[a] != root[b]
            a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        return pa.record_batch({"node": nodes, "parent": nodes[root]})

    def merge_partition(batches):
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= edges_per_merge:
                yield union_find(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield union_find(buffer)

    return merge_partition
