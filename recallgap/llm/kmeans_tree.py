"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil
from typing import Self

import numpy as np

_LLOYD_ITERATIONS = 10


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (lossless) so its squares cannot overflow or underflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length. Zero rows stay zero."""
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.25)


def _spherical_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> tuple:
    """Return the unit centroids of up to `k` non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        centroids = normalize_rows((np.unique(labels)[:, None] == labels) @ points)
    non_empty, labels = np.unique(
        (points @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[non_empty], labels


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed k-means tree rooted at node 0.

    The children of node n are `range(first_child[n], end_child[n])`. Leaves are identified by node
    ID, and leaves in the same subtree have nearby IDs.
    """

    centres: np.ndarray
    first_child: list[int]
    end_child: list[int]

    @classmethod
    def fit(cls, points: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Cluster unit vectors until each node has at most `leaf_size` or cannot be split."""
        rng = np.random.default_rng(0)
        centroids, children = [np.zeros(points.shape[1])], {}
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) <= leaf_size:
                continue
            k = min(branching, ceil(len(rows) / leaf_size))
            child_centroids, labels = _spherical_kmeans(points[rows], k, rng)
            if len(child_centroids) > 1:
                children[node] = range(
                    len(centroids), len(centroids) + len(child_centroids)
                )
                stack += [
                    (child, rows[labels == i]) for i, child in enumerate(children[node])
                ]
                centroids += list(child_centroids)
        child_ranges = [children.get(node, range(0)) for node in range(len(centroids))]
        return cls(
            np.array(centroids),
            [r.start for r in child_ranges],
            [r.stop for r in child_ranges],
        )

    def _fitted(self, points: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad the points to the dimension of the training sample."""
        dim = self.centres.shape[1]
        return np.pad(points[:, :dim], [(0, 0), (0, max(dim - points.shape[1], 0))])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        points, leaves = self._fitted(points), np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            first = self.first_child[node]
            end = self.end_child[node]
            leaves[rows] = node
            if end > first:
                nearest = first + (points[rows] @ self.centres[first:end].T).argmax(
                    axis=1
                )
                stack += [
                    (child, rows[nearest == child]) for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue; the
        next descent starts from the nearest queued branch. The sample bounds the tree's size, so
        one matrix product ranks all centroids, and the queue holds integer ranks for fast comparison.
        """
        nearest_first = np.argsort(
            -(self.centres @ self._fitted(point[None])[0]), kind="stable"
        )
        ranks = np.empty_like(nearest_first)
        ranks[nearest_first] = np.arange(len(ranks))
        node_by_rank = nearest_first.tolist()
        rank_by_node = ranks.tolist()
        queue = [rank_by_node[0]]
        while queue:
            node = node_by_rank[heapq.heappop(queue)]
            while (end := self.end_child[node]) > (first := self.first_child[node]):
                best_rank, *sibling_ranks = sorted(rank_by_node[first:end])
                node = node_by_rank[best_rank]
                for rank in sibling_ranks:
                    heapq.heappush(queue, rank)
            yield node

    def visit_numbers(self, point: np.ndarray, leaves: list[int]) -> np.ndarray:
        """Return the 1-based position of each given leaf in the point's `best_bins` order."""
        targets = set(leaves)
        visits = (
            (leaf, n)
            for n, leaf in enumerate(self.best_bins(point), 1)
            if leaf in targets
        )
        position_by_leaf = dict(islice(visits, len(targets)))
        return np.array([position_by_leaf[leaf] for leaf in leaves])
