"""NumPy routines for an inverted file (IVF) index, applied to the bounded set of vectors in a task or sample."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_DISTANCES_PER_CHUNK = 1_000_000
_KMEANS_ITERATIONS = 8
# Vector components are clipped to this magnitude when comparing candidates, so that squaring cannot overflow.
_MAX_MAGNITUDE = 1e140


class InvertedLists(NamedTuple):
    """The centroid, shard and size of each inverted list, for vectors of the same dimension."""

    centroids: np.ndarray
    shards: np.ndarray
    sizes: np.ndarray

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """Return the non-empty list ids for each query, sorted by ascending centroid distance."""
        non_empty = np.flatnonzero(self.sizes)
        return non_empty[
            approx_squared_distances(queries, self.centroids[non_empty]).argsort(axis=1)
        ]

    def probes(
        self, queries: np.ndarray, n_probes: int, min_points: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query indices, list ids) to probe.

        Each query probes its ``n_probes`` nearest lists, plus more as needed to cover ``min_points`` points in total.
        """
        ranked_lists = self.ranked(queries)
        sizes = self.sizes[ranked_lists]
        rows, ranks = np.nonzero(
            (np.arange(ranked_lists.shape[1]) < n_probes)
            | (sizes.cumsum(axis=1) - sizes < min_points)
        )
        return rows, ranked_lists[rows, ranks]


class TopKNeighbors:
    """Tracks the ``k`` nearest candidates seen so far for each query. Empty slots in ``hits`` are -1."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries, self.k = queries, k
        self.hits = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(
        self, query_indices: np.ndarray, points: np.ndarray, point_ids: np.ndarray
    ) -> None:
        """Merge candidate ``points`` into the top ``k`` of the given queries, storing their ``point_ids`` in ``hits``."""
        for chunk in iter_chunks(query_indices, len(points)):
            distances = np.hstack(
                [
                    self.distances[chunk],
                    approx_squared_distances(self.queries[chunk], points),
                ]
            )
            top_k = distances.argpartition(self.k - 1, axis=1)[:, : self.k]
            previous_hits = np.take_along_axis(
                self.hits[chunk], top_k.clip(max=self.k - 1), axis=1
            )
            self.hits[chunk] = np.where(
                top_k < self.k, previous_hits, point_ids[(top_k - self.k).clip(min=0)]
            )
            self.distances[chunk] = np.take_along_axis(distances, top_k, axis=1)


def approx_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product.

    Vectors are centered on the approximate median of ``points`` to avoid losing precision to a large offset.
    """
    center = np.median(points[:: max(len(points) // 16, 1)], axis=0)
    queries, points = (
        (vectors - center).clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        for vectors in (queries, points)
    )
    distances = queries @ (-2 * points.T)
    distances += np.einsum("ij,ij->i", points, points)
    distances += np.einsum("ij,ij->i", queries, queries)[:, None]
    return distances


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = iter_chunks(vectors, len(centroids))
    return np.concatenate(
        [approx_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def fit_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids with Lloyd's algorithm, initialized from the sample with a fixed seed."""
    sample = sample.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
    centroids = np.random.default_rng(0).permutation(sample)[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_centroids(sample, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def iter_chunks(rows: np.ndarray, n_points: int) -> Iterator[np.ndarray]:
    """Yield chunks of rows small enough that their distance matrix against ``n_points`` points fits in memory."""
    chunk_size = max(_MAX_DISTANCES_PER_CHUNK // n_points, 1)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )
