"""Distributed connected components over an edge list.

Edges are hash-partitioned into blocks of bounded size, and each task computes the components of its block. Every node
is then contracted into the lowest-ranked leader across its blocks, using a new random ranking in each round. A round
removes a constant fraction of the nodes, so recursing on the remaining edges converges in a logarithmic number of
rounds, even on long chains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.llm.arrays import splitmix64
from barloom.operators.skew import salted_join
from barloom.session import Setting, materialize, materialize_with_metrics

# Number of edges each task holds in memory.
EDGES_PER_BLOCK = Setting("spark.barloom.llm.blockLinks", 250_000)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node ``0 .. n_nodes - 1`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _find_block_leaders(edges: DataFrame, n_blocks: int, seed: int | None) -> DataFrame:
    """Find each node's reachable ``leader`` of lowest ``rank`` in each block. Without a seed, ids are used as ranks."""

    def find_leaders(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        endpoint_ranks = (
            endpoints
            if seed is None
            else splitmix64(splitmix64(endpoints) + seed).view(np.int64)
        )
        ranks, first_indices, inverse = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        roots = local_connected_components(len(ranks), *np.split(inverse, 2))
        return pa.table(
            {
                "id": endpoints[first_indices],
                "leader": endpoints[first_indices[roots]],
                "rank": ranks[roots],
            }
        )

    blocks = add_columns(edges, block=f"pmod(xxhash64(a, b), {n_blocks})").groupBy(
        "block"
    )
    return materialize(
        blocks.applyInArrow(find_leaders, "id bigint, leader bigint, rank bigint")
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``id`` in a two-column edge list with its ``component``, the smallest id connected to it."""
    edges, n_edges = materialize_with_metrics(edges.toDF("a", "b"), "count(*)")
    n_blocks = n_edges // EDGES_PER_BLOCK.of(edges.sparkSession) + 1
    if n_blocks == 1:
        return _find_block_leaders(edges, n_blocks, None).selectExpr(
            "id", "leader AS component"
        )

    block_leaders = _find_block_leaders(edges, n_blocks, seed)
    node_mapping = materialize(
        aggregate(block_leaders, ["id"], node="min_by(leader, rank)")
    )
    src_mapped = (
        block_leaders.join(node_mapping.toDF("id", "a"), "id")
        .select("a", "leader")
        .distinct()
    )
    both_mapped = salted_join(
        materialize(src_mapped), node_mapping.toDF("leader", "b"), ["leader"], ["a"]
    )
    contracted_edges = (
        both_mapped.filter("a != b")
        .selectExpr("least(a, b)", "greatest(a, b)")
        .distinct()
    )

    contracted_roots = connected_components(contracted_edges, seed + 1).toDF(
        "node", "root"
    )
    roots = materialize(
        salted_join(
            node_mapping, contracted_roots, ["node"], ["id"], "left"
        ).selectExpr("id", "nvl(root, node) AS root")
    )
    return salted_join(
        roots, aggregate(roots, ["root"], component="min(id)"), ["root"], ["id"]
    ).select("id", "component")
