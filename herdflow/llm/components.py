"""Connected components for graphs with 64-bit node IDs, both in-memory and distributed."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import IterationCheckpoint


def build_spanning_forest(
    nodes: np.ndarray, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component.

    ``nodes`` must be sorted. Memory use is linear in the node count, regardless of edge density.
    """
    roots = np.arange(len(nodes))
    pending = [np.empty((2, 0), np.int64)]
    count = 0
    for batch in edge_batches:
        edges = roots[np.searchsorted(nodes, batch)]
        pending.append(edges[:, edges[0] != edges[1]])
        count += pending[-1].shape[1]
        if count > len(nodes):
            roots = _merge_components(roots, np.hstack(pending))
            pending = pending[:1]
            count = 0
    roots = _merge_components(roots, np.hstack(pending))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's smallest node.

    Root nodes are omitted. Alternates the large-star and small-star steps of Kiveris et al. (2014);
    the iteration count is roughly logarithmic in the component size. Minima are computed by
    aggregation, so a high-degree node's edges are never collected in one task. Each iteration is
    checkpointed to the shared folder, replacing the previous checkpoint.
    """
    oriented = df.select(F.greatest(*df.columns), F.least(*df.columns)).toDF(
        "node", "root"
    )
    checkpoint = IterationCheckpoint("links")
    edges = checkpoint.advance(oriented.where("node != root").distinct())
    while not _is_star_forest(edges):
        root_min_neighbors = _get_min_neighbors(edges).withColumnRenamed("node", "root")
        large_star = edges.join(root_min_neighbors, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        minima = _get_min_neighbors(large_star)
        small_star = (
            large_star.join(minima, "node")
            .where("root != lowest")
            .select("root", "lowest")
        )
        edges = checkpoint.advance(
            small_star.union(minima).toDF("node", "root").distinct()
        )
    return edges


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no node is both a child and a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "node")
    )
    role_count = F.sum(1 - F.col("is_root")) + F.max("is_root")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("parts"))
        .where("parts > 1")
        .count()
        == 0
    )
