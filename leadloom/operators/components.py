"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from leadloom.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with a representative ``component`` node.

    Nodes with no edge to another node are omitted. Each pass contracts the nodes connected within
    a chunk of edges to one root, then continues with the edges between roots. Roots are chosen by
    a hash that is reseeded on every pass, so a path shrinks by a constant factor regardless of ids.
    """
    roots_by_pass = []
    edges = edges.select("a", "b").where("a != b")
    while True:
        roots = materialize(
            _find_local_roots(edges, len(roots_by_pass), edges_per_chunk)
        )
        roots_by_pass.append(roots)
        # Roots remain connected only through nodes that have different roots in different chunks.
        edges = roots.selectExpr("leader AS a", "explode(rivals) AS b").where("a != b")
        if edges.isEmpty():
            break
        edges = _colocate_edges_by_node(edges)

    components = roots_by_pass.pop().select("node", col("leader").alias("component"))
    for roots in reversed(roots_by_pass):
        merged = roots.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(component, leader) component")
        )
    return components


def _colocate_edges_by_node(edges: DataFrame) -> DataFrame:
    """Partition edges by node so that chunks contract whole neighbourhoods, not isolated edges.

    Adaptive query execution splits a high-degree node's edges across tasks, which preserves
    connectivity.
    """
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint("rebalance", "a")


def _find_local_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return each node's chosen root (``leader``) and its roots across all chunks (``rivals``)."""
    # Sort so that a task retried after executor loss forms the same chunks.
    hashed_edges = edges.sortWithinPartitions("a", "b").selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_lot", f"xxhash64(b, {seed}) AS b_lot"
    )
    chunk_roots = hashed_edges.mapInArrow(
        partial(_find_roots_in_batches, edges_per_chunk), "node bigint, leader bigint"
    )
    return chunk_roots.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader"),
        collect_set("leader").alias("rivals"),
    )


def _find_roots_in_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), size):
            chunk.append(batch.slice(start, size))
            n_edges += len(chunk[-1])
            if n_edges >= size:
                yield _find_chunk_roots(pa.Table.from_batches(chunk))
                chunk, n_edges = [], 0
    if chunk:
        yield _find_chunk_roots(pa.Table.from_batches(chunk))


def _find_chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on a chunk, mapping each node to the lowest-hash node in its component."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = np.concatenate([edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices])
    nodes = nodes[hash_order]
    a, b = np.argsort(hash_order)[inverse].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})
