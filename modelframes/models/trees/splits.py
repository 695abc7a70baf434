"""Vectorized split finding for many nodes, using histograms indexed by node, candidate feature and bin."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CRITERIA = ("gini", "entropy")
# Sentinel bin threshold that no bin exceeds, so every row goes left.
NO_SPLIT = 255


class SplitRules(NamedTuple):
    n_candidates: int
    n_bins: int
    min_samples_leaf: int
    min_samples_split: int
    criterion: str = "gini"


class Splits(NamedTuple):
    """The nodes to split, each with its candidate feature, the last bin that goes left, and its left and right sums."""

    nodes: np.ndarray
    candidates: np.ndarray
    cuts: np.ndarray
    left_sums: np.ndarray
    right_sums: np.ndarray


class Histogram(NamedTuple):
    """Sorted non-empty ``slots`` with one row of ``sums`` per target. Sparse because deep nodes occupy few bins."""

    slots: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_values(cls, slots: np.ndarray, targets: np.ndarray) -> Histogram:
        occupied, inverse = _compact_slots(slots)
        return cls(
            occupied, np.array([np.bincount(inverse, values) for values in targets])
        )

    @classmethod
    def of_classes(
        cls,
        slots: np.ndarray,
        class_ids: np.ndarray,
        weights: np.ndarray,
        n_classes: int,
    ) -> Histogram:
        """Build a histogram with one row of weights per class, followed by a row of totals."""
        occupied, inverse = _compact_slots(slots)
        counts = np.bincount(
            class_ids * len(occupied) + inverse,
            weights,
            (n_classes + 1) * len(occupied),
        )
        counts = counts.reshape(n_classes + 1, len(occupied))
        counts[-1] = counts.sum(axis=0)
        return cls(occupied, counts)

    @classmethod
    def from_dense(cls, sums: np.ndarray) -> Histogram:
        sums = sums.reshape(len(sums), -1)
        occupied = np.flatnonzero(sums.any(axis=0))
        return cls(occupied, sums.take(occupied, axis=1))

    def dense(self, n_slots: int) -> np.ndarray:
        """Return the sums as a dense array, so that histograms from different tasks can be added."""
        sums = np.zeros((len(self.sums), n_slots))
        sums[:, self.slots] = self.sums
        return sums


def compute_slot_indices(
    nodes: np.ndarray, candidate_bins: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the flat histogram indices of the cells in ``nodes``, grouped by candidate feature."""
    n_candidates = len(candidate_bins)
    slots = nodes * (n_candidates * n_bins) + candidate_bins
    slots += np.arange(n_candidates)[:, None] * n_bins
    return slots.ravel()


def find_best_splits(histogram: Histogram, rules: SplitRules) -> Splits:
    """Return the best split of each node that has a valid one. The histogram's last target must be the row count.

    With class counts as the other targets, ``gini`` minimizes Gini impurity. With residuals, the same formula
    minimizes squared error.
    """
    node_feature_ids, bins = np.divmod(histogram.slots, rules.n_bins)
    nodes = node_feature_ids // rules.n_candidates
    run_starts, run_lengths = _find_runs(node_feature_ids)
    cumulative = histogram.sums.cumsum(axis=1)
    run_offsets = cumulative.take(run_starts, axis=1) - histogram.sums.take(
        run_starts, axis=1
    )
    left = cumulative - run_offsets.repeat(run_lengths, axis=1)
    right = (
        cumulative.take(run_starts + run_lengths - 1, axis=1).repeat(
            run_lengths, axis=1
        )
        - cumulative
    )

    is_valid = np.minimum(left[-1], right[-1]) >= rules.min_samples_leaf
    is_valid &= left[-1] + right[-1] >= rules.min_samples_split
    scores = np.where(
        is_valid,
        _purity(left, rules.criterion) + _purity(right, rules.criterion),
        -np.inf,
    )
    node_starts, node_lengths = _find_runs(nodes)
    best = np.flatnonzero(
        is_valid
        & (scores == np.maximum.reduceat(scores, node_starts).repeat(node_lengths))
    )
    best = best[_find_runs(nodes[best])[0]]
    # All thresholds up to the next non-empty bin give the same split; the midpoint leaves the widest margin.
    split_bins = (bins[best] + bins[best + 1] - 1) // 2
    return Splits(
        nodes[best],
        node_feature_ids[best] % rules.n_candidates,
        split_bins,
        left[:-1, best],
        right[:-1, best],
    )


def _purity(child_sums: np.ndarray, criterion: str) -> np.ndarray:
    sums = child_sums[:-1]
    sizes = np.maximum(child_sums[-1], 1)
    if criterion == "entropy":
        return (sums * np.log(np.maximum(sums, 1))).sum(axis=0) - sizes * np.log(sizes)
    return np.square(sums).sum(axis=0) / sizes


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _compact_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots and their inverse indices, like ``np.unique`` but without sorting."""
    is_occupied = np.zeros(slots.max(initial=0) + 1, bool)
    is_occupied[slots] = True
    occupied = is_occupied.nonzero()[0]
    slot_to_index = np.empty(len(is_occupied), np.intp)
    slot_to_index[occupied] = np.arange(len(occupied))
    return occupied, slot_to_index.take(slots)
