"""Brute-force reference implementation of connected components."""

import numpy as np


def min_reachable_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while (
        (neighbor_min := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(neighbor_min, labels)
    return labels.tolist()
