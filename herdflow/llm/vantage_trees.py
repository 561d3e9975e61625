"""Vantage-point trees (Yianilos, 1993) that route similar 64-bit fingerprints to the same leaf.

Each node partitions its fingerprints by Hamming distance to a vantage point. By the triangle
inequality, two fingerprints within ``reach`` of each other differ by at most ``reach`` in that
distance. Only fingerprints that close to the boundary need to search the other subtree, which is
pruned for the rest. Every fingerprint is a member of one leaf and may query others.

Distances over all 64 bits concentrate around 32, which would put most fingerprints close to every
boundary. By the pigeonhole principle, if the bits are divided into three bands, one band has at
most ``d // 3`` of ``d`` differing bits. Each band therefore gets its own tree, which measures
distance on that band with the smaller search radius. A node uses all 64 bits only when that prunes
more, for example among near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
NUM_TREES = 3
LEAF_SIZE = 192
VANTAGE_TRIALS = 3
_TRIAL_POINTS = 1024
_COMPARISONS_PER_BLOCK = 1 << 18


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the search radius."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)


def get_tree_metrics(
    tree_index: int, max_distance: int
) -> tuple[HammingMetric, HammingMetric]:
    """Return the candidate split metrics for one of the ``NUM_TREES`` trees."""
    band_mask = sum(1 << bit for bit in range(tree_index, 64, NUM_TREES))
    return HammingMetric(band_mask, max_distance // NUM_TREES), HammingMetric(
        ALL_BITS, max_distance
    )


@dataclass(frozen=True)
class Tree:
    """A leaf, or a node whose ``inner`` subtree has the points within ``radius`` of ``vantage``."""

    leaves: int = 1
    metric: HammingMetric | None = None
    vantage: int = 0
    radius: int = 0
    inner: "Tree | None" = None
    outer: "Tree | None" = None

    @classmethod
    def grow(
        cls, points: np.ndarray, metrics: tuple[HammingMetric, ...], leaf_size: int
    ) -> "Tree":
        """Split distinct points near the median until no leaf has more than ``leaf_size``."""
        if len(points) <= leaf_size:
            return cls()
        sample = points[:: -(-len(points) // _TRIAL_POINTS)]
        candidates = sample[:: -(-len(sample) // VANTAGE_TRIALS)].tolist()
        splits = (
            _find_median_split(sample, metric, candidate)
            for metric in metrics
            for candidate in candidates
        )
        _, metric, vantage, radius = min(splits)
        is_inner = metric.distances(points, vantage) <= radius
        inner, outer = (
            cls.grow(points[mask], metrics, leaf_size) for mask in (is_inner, ~is_inner)
        )
        return cls(inner.leaves + outer.leaves, metric, vantage, radius, inner, outer)

    def route(
        self, members: np.ndarray, queries: np.ndarray, leaf_offset: int = 0
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index, members and query points of each leaf that receives any points.

        Each pair only needs one comparison, so outer members query the inner subtree but not
        vice versa.
        """
        if not len(members) + len(queries):
            return
        if self.metric is None:
            yield leaf_offset, members, queries
            return
        member_distances = self.metric.distances(members, self.vantage)
        query_distances = self.metric.distances(queries, self.vantage)
        is_inner = member_distances <= self.radius
        limit = self.radius + self.metric.reach
        inner_queries = [
            members[~is_inner & (member_distances <= limit)],
            queries[query_distances <= limit],
        ]
        outer_queries = queries[query_distances > self.radius - self.metric.reach]
        yield from self.inner.route(
            members[is_inner], np.concatenate(inner_queries), leaf_offset
        )
        yield from self.outer.route(
            members[~is_inner], outer_queries, leaf_offset + self.inner.leaves
        )


def _find_median_split(
    points: np.ndarray, metric: HammingMetric, vantage: int
) -> tuple:
    """Return ``(cost, metric, vantage, radius)`` for the most balanced split.

    The cost is the fraction of pairs left unpruned, then the fraction of points on the larger side.
    """
    cdf = np.cumsum(np.bincount(metric.distances(points, vantage))) / len(points)
    radius = int(np.abs(cdf - 0.5).argmin())
    inner_frac = cdf[radius]
    reachable_frac = cdf[min(radius + metric.reach, len(cdf) - 1)]
    return (
        (1 - 2 * inner_frac * (1 - reachable_frac), max(inner_frac, 1 - inner_frac)),
        metric,
        vantage,
        radius,
    )


def find_close_pairs(
    members: np.ndarray, queries: np.ndarray, tree_index: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the subtree for one shard and compare the points routed to each leaf.

    Yields blocks of pairs, each a member and another point within ``max_distance`` bits of it.
    """
    subtree = Tree.grow(members, get_tree_metrics(tree_index, max_distance), LEAF_SIZE)
    for _, leaf_members, leaf_queries in subtree.route(members, queries):
        candidates = np.concatenate([leaf_members, leaf_queries])
        block_size = _COMPARISONS_PER_BLOCK // max(len(leaf_members), 1)
        for start in range(0, len(candidates) if len(leaf_members) else 0, block_size):
            block = candidates[start : start + block_size]
            matches = np.flatnonzero(
                np.bitwise_count(leaf_members[:, None] ^ block) <= max_distance
            )
            left = leaf_members[matches // len(block)]
            right = block[matches % len(block)]
            yield left[left != right], right[left != right]
