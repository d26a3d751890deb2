"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014), for inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12
# Number of standard deviations by which a node's best member is expected to outscore its centroid. This bonus
# favours high-variance nodes, which makes nodes at different depths comparable in one priority queue.
OPTIMISM = 3.0


@dataclass(frozen=True)
class KMeansTree:
    """Array-backed tree rooted at node 0. The children of node n are `range(first_child[n], first_child[n + 1])`."""

    centres: np.ndarray
    bonuses: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_leaves: int, branching_factor: int, seed: int
    ) -> "KMeansTree":
        """Build a tree with about `n_leaves` leaves by splitting the sample with k-means, level by level."""
        rng = np.random.default_rng(seed)
        leaf_size = max(1, len(sample) / n_leaves)
        members, first_child = [np.arange(len(sample))], []
        while len(first_child) < len(members):
            rows = members[len(first_child)]
            first_child.append(len(members))
            n_clusters = min(branching_factor, round(len(rows) / leaf_size))
            if (
                n_clusters > 1
                and (labels := _k_means(sample[rows], n_clusters, rng)).max() > 0
            ):
                members += [
                    rows[labels == cluster] for cluster in range(labels.max() + 1)
                ]
        centroids = np.stack([sample[rows].mean(axis=0) for rows in members])
        std_devs = np.array(
            [math.sqrt(sample[rows].var(axis=0).mean()) for rows in members]
        )
        return cls(
            centroids, OPTIMISM * std_devs, np.array([*first_child, len(members)])
        )

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaves[rows] = node
            else:
                nearest = _nearest_centroid(vectors[rows], self.centres[start:end])
                stack += [
                    (start + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the queued node with the highest estimated score."""
        direction = query / (np.linalg.norm(query) or 1)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.first_child[node]
            end = self.first_child[node + 1]
            if start == end:
                yield node
            else:
                priorities = (
                    self.centres[start:end] @ direction + self.bonuses[start:end]
                )
                for entry in zip((-priorities).tolist(), range(start, end)):
                    heapq.heappush(queue, entry)


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label. Empty clusters are dropped and labels are numbered consecutively."""
    centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        _, labels, sizes = np.unique(
            _nearest_centroid(vectors, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.stack(
            [vectors[labels == cluster].mean(axis=0) for cluster in range(len(sizes))]
        )
    return labels
