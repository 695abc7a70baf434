"""Vote aggregation for a forest, evaluating several tree subsets and pruning limits in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelframes.models.trees.nodes import TreeTraverser

# Effective maximum depth when no depth limit is set.
MAX_TREE_DEPTH = 30
# Approximate number of (row, tree) pairs traversed per batch, chosen to fit in the CPU cache.
_PAIRS_PER_TRAVERSAL = 30_000


class TreeSelection(NamedTuple):
    """A range of trees that vote, and the pruning limits applied to them."""

    trees: range
    max_depth: int = MAX_TREE_DEPTH
    min_samples_split: int = 2


def mean_votes(sums: np.ndarray, selections: Sequence[TreeSelection]) -> np.ndarray:
    """Divide vote sums, indexed by row, selection and class, by the number of trees in each selection."""
    return sums / np.array([len(selection.trees) for selection in selections])[:, None]


class VoteAggregator:
    """Sums tree votes: the class probabilities of the node where a row stops, or zero if that node is in ``silent``."""

    def __init__(
        self,
        nodes: np.ndarray,
        roots: np.ndarray,
        selections: Sequence[TreeSelection],
        silent: np.ndarray | None = None,
    ) -> None:
        self.walker = TreeTraverser(nodes)
        self.roots = roots
        self.selections = selections
        counts = nodes["counts"].astype(float)
        # A tree with an empty bootstrap sample predicts a uniform distribution.
        counts[roots[~counts[roots].any(axis=1)]] = 1
        sizes = counts @ np.ones(counts.shape[1])
        depths = nodes["depth"].copy()
        self.shares = np.divide(counts, sizes[:, None], out=counts)
        if silent is not None:
            self.shares[silent] = 0
        limits = {
            (selection.max_depth, selection.min_samples_split)
            for selection in selections
        }
        self.passable = {}
        for max_depth, min_samples in sorted(
            limits, key=lambda limit: (limit[0], -limit[1])
        ):
            descend_mask = (
                self.walker.is_inner & (depths < max_depth) & (sizes >= min_samples)
            )
            self.passable[max_depth, min_samples] = (
                None
                if np.array_equal(descend_mask, self.walker.is_inner)
                else descend_mask
            )

    def tally(self, vectors: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Sum the votes of the given trees by row, selection and class. ``tree_ids`` must be in ascending order."""
        bounds = np.searchsorted(
            tree_ids,
            [
                bound
                for sel in self.selections
                for bound in (sel.trees.start, sel.trees.stop)
            ],
        )
        batch_bounds = np.union1d(
            bounds,
            np.arange(0, len(tree_ids), max(_PAIRS_PER_TRAVERSAL // len(vectors), 1)),
        )
        sums = np.zeros((len(self.selections), len(vectors), self.shares.shape[1]))
        for tree_batch in filter(len, np.split(tree_ids, batch_bounds)):
            row_tree_pairs = np.tile(
                np.arange(len(vectors)), len(tree_batch)
            ), tree_batch.repeat(len(vectors))
            active_selections = [
                (i, sel)
                for i, sel in enumerate(self.selections)
                if int(tree_batch[0]) in sel.trees
            ]
            for limit, end_nodes in self._stops(vectors, *row_tree_pairs).items():
                if selection_ids := [
                    i for i, sel in active_selections if sel[1:] == limit
                ]:
                    batch_sums = (
                        self.shares.take(end_nodes, axis=0)
                        .reshape(len(tree_batch), len(vectors), -1)
                        .sum(axis=0)
                    )
                    for selection_id in selection_ids:
                        sums[selection_id] += batch_sums
        return sums.swapaxes(0, 1)

    def _stops(
        self, vectors: np.ndarray, rows: np.ndarray, tree_ids: np.ndarray
    ) -> dict[tuple[int, int], np.ndarray]:
        """Return the end node of each (row, tree) pair, keyed by ``(max_depth, min_samples_split)``."""
        end_nodes_by_limit: dict[tuple[int, int], np.ndarray] = {}
        for limit, descend_mask in self.passable.items():
            # A stricter limit stops on the same path, so resume the traversal from there.
            resume_points = [
                end_nodes
                for (_, min_samples), end_nodes in end_nodes_by_limit.items()
                if min_samples >= limit[1]
            ]
            start_nodes = (
                resume_points[-1] if resume_points else self.roots.take(tree_ids)
            )
            end_nodes_by_limit[limit] = self.walker.descend(
                vectors, rows, start_nodes, descend_mask
            )
        return end_nodes_by_limit
