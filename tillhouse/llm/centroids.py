"""In-memory components of the vector index: balanced centroids, the centroid graph and the pruning ratio.

Input vectors are L2-normalized, so Euclidean distance gives the same ranking as cosine distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_MATRIX_CELLS = 1 << 21
_SPLIT_ITERATIONS = 6
_NEAR_LINKS = 24
_FAR_LINKS = 4
_ENTRIES = 16
_BEAM = 32
_CALIBRATION_QUERIES = 512


def _iter_distance_blocks(
    vectors: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pairwise Euclidean distance matrix in row blocks to bound memory use."""
    block_size = max(1, _MAX_MATRIX_CELLS // len(candidates))
    squared_norms = (candidates**2).sum(axis=1)
    for start in range(0, len(vectors), block_size):
        block = vectors[start : start + block_size]
        yield np.sqrt(
            np.maximum(
                (block**2).sum(axis=1)[:, None]
                + squared_norms
                - 2 * block @ candidates.T,
                1e-12,
            )
        )


def find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's `k` nearest candidates, nearest first."""
    k, results = min(k, len(candidates)), []
    for distances in _iter_distance_blocks(vectors, candidates):
        indices = np.argpartition(distances, k - 1, axis=1)[:, :k]
        indices = np.take_along_axis(
            indices, np.take_along_axis(distances, indices, 1).argsort(axis=1), 1
        )
        results.append((indices, np.take_along_axis(distances, indices, 1)))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def fit_balanced_centroids(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of `n_clusters` equal-sized clusters, using bisecting k-means with quantile splits."""
    if n_clusters == 1:
        return vectors.mean(axis=0, keepdims=True)
    split_index = len(vectors) * (n_clusters // 2) // n_clusters
    direction = np.subtract(*vectors[rng.choice(len(vectors), 2, replace=False)])
    for _ in range(_SPLIT_ITERATIONS):
        low, high = np.split(
            vectors[np.argpartition(vectors @ direction, split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    splits = ((low, n_clusters // 2), (high, n_clusters - n_clusters // 2))
    return np.concatenate(
        [
            fit_balanced_centroids(subset, n_subclusters, rng)
            for subset, n_subclusters in splits
        ]
    )


def posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, replicas: int, closure: float
) -> np.ndarray:
    """Return each vector's posting list ids, nearest first and padded with -1.

    Boundary vectors are replicated to centroids within `closure` times their nearest distance. A
    candidate centroid is skipped if its distance to an already assigned centroid is less than half
    its distance to the vector, because queries that probe one of the two also probe the other.
    """
    nearest, distances = find_nearest(vectors, centroids, 3 * replicas)
    assignments = np.full((len(vectors), replicas), -1)
    replica_counts = np.zeros(len(vectors), int)
    for candidate, distance in zip(nearest.T, distances.T):
        rows = np.flatnonzero(
            (replica_counts < replicas) & (distance <= closure * distances[:, 0])
        )
        for slot in range(replicas - 1):
            centroid_distance = np.linalg.norm(
                centroids[candidate[rows]] - centroids[assignments[rows, slot]], axis=1
            )
            rows = rows[
                (assignments[rows, slot] < 0)
                | (2 * centroid_distance >= distance[rows])
            ]
        assignments[rows, replica_counts[rows]] = candidate[rows]
        replica_counts[rows] += 1
    return assignments


def calibrate_pruning_ratio(
    sample: np.ndarray,
    assignments: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> float:
    """Return the smallest distance ratio that achieves the target `recall` at `k` on the sample."""
    queries = sample[:_CALIBRATION_QUERIES]
    neighbour_lists = assignments[find_nearest(queries, sample, k + 1)[0][:, 1:]]
    distances = np.concatenate(list(_iter_distance_blocks(queries, centroids)))
    ratios = np.column_stack(
        [
            distances / distances.min(axis=1, keepdims=True),
            np.full(len(queries), np.inf),
        ]
    )
    required_ratios = ratios[
        np.arange(len(queries))[:, None, None], neighbour_lists
    ].min(axis=2)
    return (
        float(np.quantile(required_ratios, recall, method="higher")) * (1 + 1e-6)
        if required_ratios.size
        else 1.0
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph of centroids, with a few random edges and a ring that guarantees connectivity."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, rng: np.random.Generator) -> CentroidGraph:
        count = len(centroids)
        near_links = find_nearest(centroids, centroids, _NEAR_LINKS)[0]
        far_links = rng.integers(count, size=(count, _FAR_LINKS))
        return cls(
            centroids,
            np.column_stack([near_links, far_links, (np.arange(count) + 1) % count]),
        )

    def search(self, query: np.ndarray, ratio: float, min_results: int) -> np.ndarray:
        """Return the ids of centroids within `ratio` times the nearest distance, or at least `min_results` ids.

        Uses a beam search that also expands every centroid within the ratio, regardless of beam width.
        """
        visited = np.zeros(len(self.centroids), bool)
        frontier = np.arange(0, len(visited), max(1, len(visited) // _ENTRIES))
        candidates = np.empty(0, int)
        distances = np.empty(0)
        expanded = np.empty(0, bool)
        while len(frontier):
            visited[frontier] = True
            candidates = np.append(candidates, frontier)
            expanded = np.append(expanded, np.zeros(len(frontier), bool))
            distances = np.append(
                distances, np.linalg.norm(self.centroids[frontier] - query, axis=1)
            )
            beam = np.sort(distances)[: max(_BEAM, min_results)]
            to_expand = ~expanded & (distances <= max(beam[-1], ratio * beam[0]))
            expanded |= to_expand
            frontier = np.unique(self.links[candidates[to_expand]])
            frontier = frontier[~visited[frontier]]
        return candidates[
            np.argsort(distances)[
                : max(min_results, np.sum(distances <= ratio * distances.min()))
            ]
        ]
