"""Executor-side k-nearest-neighbor search over the bounded set of points available to one Spark task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from modelframes.functions.arrays import (
    VECTOR_COL,
    group_into_lists,
    lists_missing_value,
    to_matrix,
)
from modelframes.operators.space_cells import KdTree

DISTANCE_DECIMALS = 9
# Minimum points per block, followed by the query and block chunk sizes used when computing distances.
_BLOCK_POINTS = 24
CHUNK_QUERIES = 1024
_CHUNK_BLOCKS = 512
# Candidate matches are pruned to the top k per query once their count exceeds this limit.
_MAX_CANDIDATES = 100_000
# A block counts as close to a query if it lies within this fraction of the query's search radius.
_CLOSE_FRACTION = 0.3
_EMPTY_MATCHES = np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0)


class PointSearch:
    """In-memory nearest-neighbor index over a table of ``id``, ``label``, ``feature_vector`` and ``held_out``."""

    def __init__(self, points: pa.Table, k: int, reach: float) -> None:
        self.points = points.sort_by("id").combine_chunks()
        self.k = k
        self.reach = reach
        self._by_fold: dict[int, tuple[np.ndarray, _PointBlocks | None]] = {}

    def nearest(
        self, folds: pa.Array, powers: pa.Array, vectors: pa.Array, bounds: np.ndarray
    ) -> pa.ListArray:
        """Return each query's nearest points within its bound as ``(distance, id, label)``, excluding held-out points."""
        folds = folds.to_numpy()
        powers = powers.to_numpy()
        vectors = to_matrix(vectors)
        matches = [_EMPTY_MATCHES]
        for fold in np.unique(folds):
            train_idx, blocks = self._seen_by(fold)
            for power in np.unique(powers) if blocks else ():
                group_idx = np.flatnonzero((folds == fold) & (powers == power))
                for start in range(0, len(group_idx), CHUNK_QUERIES):
                    chunk = group_idx[start : start + CHUNK_QUERIES]
                    query_idx, point_idx, chunk_distances = blocks.nearest(
                        vectors[chunk], bounds[chunk], self.k, int(power), self.reach
                    )
                    matches.append(
                        (chunk[query_idx], train_idx[point_idx], chunk_distances)
                    )

        query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
        order = query_idx.argsort(kind="stable")
        fields = [
            distances[order],
            *(
                self.points[name].to_numpy()[point_idx[order]]
                for name in ("id", "label")
            ),
        ]
        return group_into_lists(
            query_idx[order],
            len(folds),
            pa.StructArray.from_arrays(fields, ["distance", "id", "label"]),
        )

    def _seen_by(self, fold: int) -> tuple[np.ndarray, _PointBlocks | None]:
        if fold not in self._by_fold:
            train_idx = np.flatnonzero(
                lists_missing_value(self.points["held_out"].combine_chunks(), fold)
            )
            blocks = None
            if len(train_idx):
                blocks = _PointBlocks(
                    to_matrix(self.points[VECTOR_COL])[train_idx],
                    max(_BLOCK_POINTS, 2 * self.k),
                )
            self._by_fold[fold] = train_idx, blocks
        return self._by_fold[fold]


class _PointBlocks:
    """A cell's points, partitioned into k-d tree blocks so that a query scans a few blocks instead of the whole cell."""

    def __init__(self, points: np.ndarray, min_points: int) -> None:
        self.cells, members = KdTree.around(points, min_points)
        # Blocks that are one point short are padded with NaN, which fails every bound check.
        self.members = np.full((len(members), max(map(len, members))), len(points))
        for block, point_idx in enumerate(members):
            self.members[block, : len(point_idx)] = point_idx
        self.coordinates = np.vstack([points, np.full(points.shape[1], np.nan)]).T.take(
            self.members, axis=1
        )
        self.lowest, self.highest = (
            ufunc.reduce(self.coordinates, axis=2) for ufunc in (np.fmin, np.fmax)
        )

    def nearest(
        self, queries: np.ndarray, bounds: np.ndarray, k: int, power: int, reach: float
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, point indices and distances of each query's k nearest points within its bound.

        Each query's matches are sorted by distance, then by point index.
        """
        if self.members.shape[1] >= k:
            local_distances = self._distances(
                queries, self.cells.locate(queries), power
            )
            bounds = np.fmin(
                bounds, np.partition(local_distances, k - 1, axis=1)[:, k - 1]
            )
        radii = compute_search_radii(bounds, 1.0, power)
        matches = [_EMPTY_MATCHES]
        for query_idx, blocks in self.cells.within(
            queries, compute_search_radii(bounds, reach, power), power
        ):
            box_distances = self._gaps(queries[query_idx], blocks, power)
            # Scan the closest blocks first: their matches shrink the radii, which prunes most of the other blocks.
            is_close = box_distances <= radii[query_idx] * _CLOSE_FRACTION**power
            for mask in (is_close, ~is_close):
                selected = np.flatnonzero(mask & (box_distances <= radii[query_idx]))
                matches = [
                    self._compare(
                        queries,
                        query_idx[selected],
                        blocks[selected],
                        radii,
                        matches,
                        k,
                        power,
                    )
                ]
        return matches[0]

    def _compare(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        blocks: np.ndarray,
        radii: np.ndarray,
        matches: list[tuple[np.ndarray, ...]],
        k: int,
        power: int,
    ) -> tuple[np.ndarray, ...]:
        """Scan the query-block pairs and return the updated top k. Shrinks ``radii`` in place for queries with k matches."""
        for start in range(0, len(query_idx), _CHUNK_BLOCKS):
            chunk_idx = query_idx[start : start + _CHUNK_BLOCKS]
            chunk_blocks = blocks[start : start + _CHUNK_BLOCKS]
            distances = self._distances(queries[chunk_idx], chunk_blocks, power)
            pairs, offsets = np.divmod(
                np.flatnonzero(distances <= radii[chunk_idx, None]), distances.shape[1]
            )
            matches.append(
                (
                    chunk_idx[pairs],
                    self.members[chunk_blocks[pairs], offsets],
                    _round_distances(distances[pairs, offsets]),
                )
            )
            if sum(len(part[0]) for part in matches[1:]) > _MAX_CANDIDATES:
                matches = [_top_k_matches(matches, k)]
        query_idx, point_idx, distances = _top_k_matches(matches, k)
        n_matches = np.bincount(query_idx)
        full_idx = np.flatnonzero(n_matches == k)
        radii[full_idx] = np.minimum(
            radii[full_idx],
            compute_search_radii(
                distances[n_matches.cumsum()[full_idx] - 1], 1.0, power
            ),
        )
        return query_idx, point_idx, distances

    def _gaps(self, queries: np.ndarray, blocks: np.ndarray, power: int) -> np.ndarray:
        """Return each query's distance to its block's bounding box, a lower bound for every point in the block."""
        magnitude = np.square if power == 2 else np.abs
        axes = zip(queries.T, self.lowest, self.highest)
        axis_gaps = (
            np.fmax(lower.take(blocks) - coords, coords - upper.take(blocks))
            for coords, lower, upper in axes
        )
        return sum(magnitude(np.fmax(gaps, 0)) for gaps in axis_gaps)

    def _distances(
        self, queries: np.ndarray, blocks: np.ndarray, power: int
    ) -> np.ndarray:
        magnitude = np.square if power == 2 else np.abs
        total = np.zeros((len(blocks), self.members.shape[1]))
        for point_coords, query_coords in zip(self.coordinates, queries.T):
            diffs = point_coords.take(blocks, axis=0)
            diffs -= query_coords[:, None]
            total += magnitude(diffs, out=diffs)
        return total


def _top_k_matches(
    matches: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
    candidates = _top_k_candidates(query_idx, distances, k)
    order = candidates[
        np.lexsort(
            (point_idx[candidates], distances[candidates], query_idx[candidates])
        )
    ]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


def _top_k_candidates(
    query_idx: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k matches, including ties, ranked by the high bits of the distance.

    The high bits preserve distance order and pack into one integer with the query index, which is much faster to sort
    than three separate keys.
    """
    keys = query_idx << 32 | distances.view(np.int64) >> 31
    n_matches = np.bincount(query_idx)
    cutoff_idx = n_matches.cumsum() - n_matches + np.minimum(n_matches, k) - 1
    return np.flatnonzero(keys <= np.sort(keys).take(cutoff_idx).take(query_idx))


def _round_distances(distances: np.ndarray) -> np.ndarray:
    """Round to ``DISTANCE_DECIMALS``, skipping huge values, which have no decimals to round and could overflow."""
    return np.where(
        distances < 1e15,
        np.round(np.minimum(distances, 1e15), DISTANCE_DECIMALS),
        distances,
    )


def compute_search_radii(bounds: np.ndarray, reach: float, power: int) -> np.ndarray:
    """Scale the bounds by ``reach`` and add a tolerance, since a point that rounds to the bound can win the id tie-break."""
    return bounds * reach**power * (1 + 1e-12) + 2 * 10.0**-DISTANCE_DECIMALS
