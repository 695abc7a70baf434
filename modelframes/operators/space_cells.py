"""K-d tree partitioning of feature space. Median splits keep cell sizes balanced even when the data is skewed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of per-axis distances a range search processes at once (one per point-node pair and axis).
_MAX_GAPS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class KdTree:
    """A complete k-d tree stored in heap order. Ties on a split threshold are broken by the point's coordinate sum."""

    axes: np.ndarray
    cuts: np.ndarray
    tie_cuts: np.ndarray

    @classmethod
    def uncut(cls) -> KdTree:
        """Create a tree with no splits, whose single cell covers the whole space."""
        return cls(np.zeros(0, np.intp), np.zeros(0), np.zeros(0))

    @classmethod
    def around(
        cls, points: np.ndarray, min_points: int
    ) -> tuple[KdTree, list[np.ndarray]]:
        """Build a tree by splitting at the median as long as each half has at least ``min_points`` points.

        Returns the tree and the point indices of each cell.
        """
        n_splits = 2 ** max((len(points) // min_points).bit_length() - 1, 0) - 1
        tree = cls(np.zeros(n_splits, np.intp), np.zeros(n_splits), np.zeros(n_splits))
        sums = points.sum(axis=1)
        indices_by_node = {0: np.arange(len(points))}
        for node in range(n_splits):
            indices = indices_by_node.pop(node)
            axis = points[indices].std(axis=0).argmax()
            indices = indices[np.lexsort((sums[indices], points[indices, axis]))]
            mid = len(indices) // 2
            tree.axes[node], tree.cuts[node], tree.tie_cuts[node] = (
                axis,
                points[indices[mid], axis],
                sums[indices[mid]],
            )
            indices_by_node[2 * node + 1], indices_by_node[2 * node + 2] = (
                indices[:mid],
                indices[mid:],
            )
        return tree, list(indices_by_node.values())

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def nodes_below(self, cell: int, n_splits: int) -> np.ndarray:
        """Map the split nodes of a subtree rooted at ``cell`` to their heap indices in the deepened tree."""
        local_indices = np.arange(n_splits)
        levels = np.frexp(local_indices + 1)[1].astype(np.int64) - 1
        return local_indices + (len(self.cuts) + cell) * 2**levels

    def deepened(
        self,
        n_levels: int,
        nodes: np.ndarray,
        axes: np.ndarray,
        cuts: np.ndarray,
        tie_cuts: np.ndarray,
    ) -> KdTree:
        """Return a copy with ``n_levels`` more levels and the given splits set at ``nodes``.

        The remaining new nodes split at zero, which is safe because any threshold gives a valid tree.
        """
        n_added = len(self) * (2**n_levels - 1)
        tree = KdTree(
            *(
                np.pad(values, (0, n_added))
                for values in (self.axes, self.cuts, self.tie_cuts)
            )
        )
        tree.axes[nodes], tree.cuts[nodes], tree.tie_cuts[nodes] = axes, cuts, tie_cuts
        return tree

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        sums = points.sum(axis=1)
        for _ in range(len(self.cuts).bit_length()):
            values = points[rows, self.axes[nodes]]
            thresholds = self.cuts[nodes]
            nodes = (
                2 * nodes
                + 1
                + np.where(
                    values == thresholds,
                    sums >= self.tie_cuts[nodes],
                    values > thresholds,
                )
            )
        return nodes - len(self.cuts)

    def within(
        self, points: np.ndarray, max_distances: np.ndarray, power: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point indices, cell indices) for all cells within each point's maximum distance.

        Distance is the sum of the per-axis distances to the cell, each raised to ``power``. An outlier may match
        every cell, so pairs are yielded in chunks of bounded size.
        """
        stack = [
            (
                np.arange(len(points)),
                np.zeros(len(points), np.intp),
                np.zeros(points.shape),
            )
        ]
        while stack:
            rows, nodes, axis_distances = stack.pop()
            if axis_distances.size > _MAX_GAPS_PER_CHUNK and len(rows) > 1:
                stack += zip(
                    *(
                        np.array_split(values, 2)[::-1]
                        for values in (rows, nodes, axis_distances)
                    )
                )
                continue
            if (nodes >= len(self.cuts)).all():
                yield rows, nodes - len(self.cuts)
                continue
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(rows)), axes] = np.abs(offsets) ** power
            far_in_range = np.flatnonzero(
                far_distances.sum(axis=1) <= max_distances[rows]
            )
            near_child = 2 * nodes + 1 + (offsets > 0)
            far_child = 2 * nodes + 2 - (offsets > 0)
            rows, nodes = np.concatenate([rows, rows[far_in_range]]), np.concatenate(
                [near_child, far_child[far_in_range]]
            )
            stack.append(
                (
                    rows,
                    nodes,
                    np.concatenate([axis_distances, far_distances[far_in_range]]),
                )
            )
