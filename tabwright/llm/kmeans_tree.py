"""A hierarchical k-means tree with best-bin-first traversal, based on Muja and Lowe (2009)."""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 12


class _Branch(NamedTuple):
    """An internal node. Each child is either another branch or a leaf id."""

    centres: np.ndarray
    children: list[_Branch | int]


class KMeansTree:
    """Recursively partitions a sample with k-means until each leaf has at most ``leaf_rows`` distinct sample vectors.

    Leaf ids are assigned depth-first, so leaves with nearby ids are close together in the vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int):
        leaf_ids = itertools.count()
        rng = np.random.default_rng(seed)

        def build_subtree(vectors: np.ndarray) -> _Branch | int:
            n_clusters = min(branching, math.ceil(len(vectors) / leaf_rows))
            centroids, labels = (
                _kmeans(vectors, n_clusters, rng) if n_clusters > 1 else ((), None)
            )
            if len(centroids) < 2:
                return next(leaf_ids)
            return _Branch(
                centroids,
                [
                    build_subtree(vectors[labels == cluster])
                    for cluster in range(len(centroids))
                ],
            )

        self._root = build_subtree(np.unique(sample, axis=0))
        self.leaves = next(leaf_ids)
        self.nbytes = 2 * self.leaves * sample.shape[1] * sample.itemsize

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if not isinstance(node, _Branch):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _nearest_centre(vectors[indices], node.centres)
                stack += [
                    (child, indices[labels == cluster])
                    for cluster, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest centroid and pushes the other children onto a priority queue keyed by
        distance. The next descent starts from the nearest node in the queue.
        """
        tiebreaker = itertools.count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            node = heapq.heappop(queue)[-1]
            while isinstance(node, _Branch):
                distances = np.square(node.centres - query).sum(axis=1).tolist()
                nearest, *others = sorted(zip(distances, tiebreaker, node.children))
                for entry in others:
                    heapq.heappush(queue, entry)
                node = nearest[-1]
            yield node


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``n_clusters`` non-empty clusters, and each vector's cluster label."""
    centroids = rng.choice(vectors, n_clusters, replace=False)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centre(vectors, centroids)
        centroids = np.array(
            [vectors[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    non_empty, labels = np.unique(
        _nearest_centre(vectors, centroids), return_inverse=True
    )
    return centroids[non_empty], labels


def _nearest_centre(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
