"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.sources.scratch import IterationState, staged


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to at most one per node, pointing to the smallest node of its component in the batch."""
    nodes, endpoint_indices = np.unique(
        np.concatenate((left, right)), return_inverse=True
    )
    src, dst = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaves], nodes[root[leaves]]


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented_edges.filter(F.col("high") != F.col("low")).distinct()


def _edge_checksum(edges: DataFrame) -> Row:
    """Return the edge count and endpoint sums.

    An iteration only merges edges or lowers their endpoints, so an unchanged checksum means convergence.
    """
    return edges.agg(
        F.count("*"),
        *(F.sum(F.col(name).cast("decimal(28,0)")) for name in ("high", "low")),
    ).first()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` from a two-column edge list, omitting the root (smallest node) of each component.

    In each iteration, a node picks its smallest neighbour as its parent. It then links to its grandparent
    (pointer jumping), and its other edges are rewired to the parents of their endpoints. The edge count never
    grows, and long chains halve in length. Parents are computed by aggregation and staged to disk before the
    join, so that Spark can split the edges of a high-degree node across tasks.
    """
    state = IterationState()
    edges = state.advance(_orient_edges(input_edges, *map(F.col, input_edges.columns)))
    prev_checksum = None
    checksum = _edge_checksum(edges)
    while checksum != prev_checksum:
        with staged(edges.groupBy("high").agg(F.min("low").alias("parent"))) as parents:
            joined_edges = edges.join(parents, "high").join(
                parents.toDF("low", "parent_of_low"), "low", "left"
            )
            src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
                F.col("parent")
            )
            edges = state.advance(
                _orient_edges(joined_edges, src, F.coalesce("parent_of_low", "low"))
            )
        prev_checksum = checksum
        checksum = _edge_checksum(edges)
    return edges.toDF("node", "root")
