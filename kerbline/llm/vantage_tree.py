"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), for finding all pairs within a Hamming radius.

By the triangle inequality, two fingerprints within `radius` of each other differ by at most `radius` in their
distance to a vantage point. Each node routes points with distance > boundary to its outer child and those with
distance <= boundary + `radius` to its inner child. Every matching pair therefore shares at least one child, so no
comparisons across children are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

VANTAGE_TRIALS = 3
MAX_LEAF_SIZE = 256
CELLS_PER_BATCH = 1 << 21

# Minimum fraction of pairwise comparisons that a split must eliminate.
MIN_SAVING = 0.02


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree, with one shard per leaf.

    A node's children are at indices `inner` and `inner + 1`; `inner == 0` marks a leaf.
    """

    radius: int
    vantage: np.ndarray
    boundary: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: int) -> "ShardTree":
        """Build a tree targeting `leaf_size` sample points per leaf. A poor sample causes skew but never missed pairs."""
        node_points, nodes = [sample], []
        while len(nodes) < len(node_points):
            points, node_points[len(nodes)] = node_points[len(nodes)], None
            split = _best_split(points, radius) if len(points) > leaf_size else None
            nodes.append((*split, len(node_points)) if split else (0, 0, 0))
            node_points.extend(
                _partition_points(points, *split, radius) if split else ()
            )
        vantage, boundary, inner = zip(*nodes)
        return cls(
            radius, np.array(vantage, np.uint64), np.array(boundary), np.array(inner)
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (shard ids, points). Points near a boundary are replicated to both children."""
        node = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.inner[node] == 0
            yield node[is_leaf], points[is_leaf]
            node, points = node[~is_leaf], points[~is_leaf]
            margin = np.bitwise_count(points ^ self.vantage[node]) - self.boundary[node]
            is_inner = margin <= self.radius
            is_outer = margin > 0
            node = np.append(self.inner[node[is_inner]], self.inner[node[is_outer]] + 1)
            points = np.append(points[is_inner], points[is_outer])


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of distinct points within `radius` in bounded batches. The output may contain duplicates."""
    stack = [np.unique(points)]
    while stack:
        points = stack.pop()
        if len(points) > MAX_LEAF_SIZE and (split := _best_split(points, radius)):
            stack.extend(_partition_points(points, *split, radius))
            continue
        batch_size = max(CELLS_PER_BATCH // max(len(points), 1), 1)
        for start in range(0, len(points), batch_size):
            tail = points[start:]
            a, b = np.divmod(
                np.flatnonzero(
                    np.bitwise_count(tail[:batch_size, None] ^ tail) <= radius
                ),
                len(tail),
            )
            if (is_ordered := a < b).any():
                yield tail[a[is_ordered]], tail[b[is_ordered]]


def _best_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the candidate (vantage point, boundary) needing the fewest comparisons, or None if none saves enough."""
    best_split = None
    min_comparisons = (1 - MIN_SAVING) * float(len(points)) ** 2
    for trial in range(VANTAGE_TRIALS):
        vantage = points[(2 * trial + 1) * len(points) // (2 * VANTAGE_TRIALS)]
        cumulative_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + radius
        ).cumsum(dtype=float)
        comparisons = (
            cumulative_counts[radius : radius + 64] ** 2
            + (len(points) - cumulative_counts[:64]) ** 2
        )
        if comparisons.min() < min_comparisons:
            best_split = (vantage, int(comparisons.argmin()))
            min_comparisons = comparisons.min()
    return best_split


def _partition_points(
    points: np.ndarray, vantage: np.uint64, boundary: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(points ^ vantage)
    return points[distance <= boundary + radius], points[distance > boundary]
