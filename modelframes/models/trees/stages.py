"""Gradient boosting numerics: the histograms each task computes over its cells, and the model updates made from them.

A histogram per node, feature and bin determines one tree level. A joint histogram per node, feature pair and bin pair
determines two: for any split feature, its pairs give the distribution of every other feature in both children.
Trees are built sequentially, so every split uses the residuals of all earlier stages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations
from typing import NamedTuple

import numpy as np

from modelframes.models.trees.splits import (
    NO_SPLIT,
    Histogram,
    SplitRules,
    find_best_splits,
)

# L2 penalty on leaf values. Prevents a leaf from overshooting for a class with very few rows in it.
_L2_REGULARIZATION = 1.0
# Probabilities are rounded to multiples of this, so that their sums are exact and do not depend on the partitioning.
_QUANTIZATION_STEP = 2.0**-20


class BoostingSetting(NamedTuple):
    n_stages: int
    learning_rate: float
    max_depth: int
    min_samples_split: int
    min_samples_leaf: int


class Stage(NamedTuple):
    """A complete binary tree with a value per class and leaf. The root is node 1; i has children 2i and 2i + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray

    def descend(
        self, bins: np.ndarray, nodes: np.ndarray | int, n_levels: int
    ) -> np.ndarray | int:
        flat_bins = bins.ravel()
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        for _ in range(n_levels):
            nodes = 2 * nodes + (
                flat_bins.take(row_offsets + self.features.take(nodes))
                > self.cuts.take(nodes)
            )
        return nodes

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return this stage's contribution to the margins, indexed by class and row."""
        n_leaves = len(self.cuts)
        return self.leaf_values.take(
            self.descend(bins, 1, n_leaves.bit_length() - 1) - n_leaves, axis=1
        )


class HistogramRequest(NamedTuple):
    """Describes the histogram needed to split ``n_levels`` (one or two) of an unfinished stage, starting at ``level``.

    The axes of ``shape`` are: features or feature pairs, targets, nodes, and the bins of each feature.
    """

    stage: Stage
    level: int
    n_levels: int
    shape: tuple[int, ...]

    def sums(
        self,
        bins: np.ndarray,
        class_ids: np.ndarray,
        row_counts: np.ndarray,
        margins: np.ndarray,
    ) -> np.ndarray:
        n_feature_groups, n_targets, *slot_shape = self.shape
        targets = compute_histogram_targets(
            class_ids, row_counts, margins, with_curvatures=n_targets > len(margins) + 1
        )
        nodes = self.stage.descend(bins, 1, self.level) - 2**self.level
        sums = np.empty((n_feature_groups, n_targets, math.prod(slot_shape)))
        for group_sums, group_bins in zip(
            sums, combinations(bins.T.astype(np.intp, order="C"), self.n_levels)
        ):
            slots = nodes
            for feature_bins in group_bins:
                slots = slots * slot_shape[-1] + feature_bins
            for target_sums, weights in zip(group_sums, targets):
                target_sums[:] = np.bincount(slots, weights, len(target_sums))
        return sums.reshape(self.shape)


@dataclass
class Booster:
    """Training state of one fold's model: its finished ``stages``, and the ``growing`` stage with its current ``level``."""

    fold: int
    setting: BoostingSetting
    n_features: int
    n_bins: int
    log_priors: np.ndarray
    stages: list[Stage] = field(init=False, default_factory=list)
    growing: Stage = field(init=False)
    level: int = field(init=False)

    def __post_init__(self) -> None:
        self._begin_stage()

    @property
    def is_finished(self) -> bool:
        return len(self.stages) == self.setting.n_stages

    def sums_shape(self, level: int, n_levels: int) -> tuple[int, ...]:
        """Return the histogram shape. Only histograms that reach the leaf level include Hessians."""
        n_targets = (
            len(self.log_priors)
            * (2 if level + n_levels == self.setting.max_depth else 1)
            + 1
        )
        return (
            math.comb(self.n_features, n_levels),
            n_targets,
            2**level,
            *[self.n_bins] * n_levels,
        )

    def question(self, max_joint_size: int) -> HistogramRequest:
        """Return the next request: two levels if at least two remain and fit in ``max_joint_size`` values, else one."""
        fits = 0 < math.prod(self.sums_shape(self.level, 2)) <= max_joint_size
        n_levels = 2 if fits and self.level + 2 <= self.setting.max_depth else 1
        return HistogramRequest(
            self.growing, self.level, n_levels, self.sums_shape(self.level, n_levels)
        )

    def learn(self, request: HistogramRequest, sums: np.ndarray) -> None:
        """Update the model from the requested histogram, aggregated over all cells."""
        if request.n_levels == 2:
            sums = self._split_by_pairs(sums)
        self.extend(Histogram.from_dense(sums.transpose(1, 2, 0, 3)))

    def extend(self, histogram: Histogram) -> None:
        """Split one level using its histogram of all cells. After the last level, set leaf values by a Newton step."""
        setting = self.setting
        stage = self.growing
        n_classes = len(self.log_priors)
        first_node = 2**self.level
        rules = SplitRules(
            self.n_features,
            self.n_bins,
            setting.min_samples_leaf,
            setting.min_samples_split,
        )
        splits = find_best_splits(
            Histogram(histogram.slots, histogram.sums[: n_classes + 1]), rules
        )
        stage.features[first_node + splits.nodes] = splits.candidates
        stage.cuts[first_node + splits.nodes] = splits.cuts
        self.level += 1
        if self.level == setting.max_depth:
            node_feature_ids, bins = np.divmod(histogram.slots, self.n_bins)
            nodes, features = np.divmod(node_feature_ids, self.n_features)
            selected = np.flatnonzero(
                features == stage.features.take(first_node + nodes)
            )
            leaves = 2 * nodes[selected] + (
                bins[selected] > stage.cuts.take(first_node + nodes[selected])
            )
            nonempty_leaves, sums = Histogram.of_values(
                leaves, histogram.sums.take(selected, axis=1)
            )
            newton_steps = sums[:n_classes] / (
                sums[n_classes + 1 :] + _L2_REGULARIZATION
            )
            stage.leaf_values[:, nonempty_leaves] = (
                setting.learning_rate * (1 - 1 / n_classes) * newton_steps
            )
            self.stages.append(stage)
            self._begin_stage()

    def _split_by_pairs(self, joint_sums: np.ndarray) -> np.ndarray:
        """Split one level using the marginals of its joint histogram, and return the next level's per-feature sums."""
        pair_sums = dict(zip(combinations(range(self.n_features), 2), joint_sums))
        pair_sums |= {
            (second, first): sums.swapaxes(-1, -2)
            for (first, second), sums in pair_sums.items()
        }
        marginals = np.array(
            [
                pair_sums[i, (i + 1) % self.n_features].sum(axis=-1)
                for i in range(self.n_features)
            ]
        )
        parents = slice(2**self.level, 2 ** (self.level + 1))
        self.extend(Histogram.from_dense(marginals.transpose(1, 2, 0, 3)))

        left = np.zeros_like(marginals)
        for node, (feature, split_bin) in enumerate(
            zip(self.growing.features[parents], self.growing.cuts[parents].tolist())
        ):
            left[feature, :, node, : split_bin + 1] = marginals[
                feature, :, node, : split_bin + 1
            ]
            for other in set(range(self.n_features)) - {feature}:
                left[other, :, node] = pair_sums[feature, other][
                    :, node, : split_bin + 1
                ].sum(axis=1)
        return np.stack([left, marginals - left], axis=3).reshape(
            *marginals.shape[:2], -1, self.n_bins
        )

    def _begin_stage(self) -> None:
        n_leaves = 2**self.setting.max_depth
        split_bins = np.full(n_leaves, NO_SPLIT, np.uint8)
        leaf_values = np.zeros((len(self.log_priors), n_leaves))
        self.growing, self.level = (
            Stage(np.zeros(n_leaves, np.intp), split_bins, leaf_values),
            0,
        )


def compute_histogram_targets(
    class_ids: np.ndarray,
    row_counts: np.ndarray,
    margins: np.ndarray,
    with_curvatures: bool,
) -> np.ndarray:
    """Return each cell's histogram contribution: per-class residuals, row count and, optionally, per-class Hessians.

    Computed in place, since allocating memory for each step would cost more than the arithmetic.
    """
    n_classes = len(margins)
    targets = np.empty((n_classes * (1 + with_curvatures) + 1, len(row_counts)))
    probs, ones, hessians = np.split(targets, [n_classes, n_classes + 1])
    _quantize_in_place(softmax(margins, out=probs))
    if with_curvatures:
        _quantize_in_place(
            np.multiply(np.subtract(1, probs, out=hessians), probs, out=hessians)
        )
    np.subtract(class_ids == np.arange(n_classes)[:, None], probs, out=probs)
    ones[:] = 1
    return np.multiply(targets, row_counts, out=targets)


def softmax(margins: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Convert margins to probabilities. Both have one row per class."""
    scores = np.subtract(margins, margins.max(axis=0), out=out)
    np.exp(scores, out=scores)
    return np.divide(scores, scores.sum(axis=0), out=scores)


def _quantize_in_place(values: np.ndarray) -> None:
    """Round to multiples of ``_QUANTIZATION_STEP`` by adding and subtracting an offset whose float64 ULP is that step."""
    values += _QUANTIZATION_STEP * 2.0**52
    values -= _QUANTIZATION_STEP * 2.0**52
