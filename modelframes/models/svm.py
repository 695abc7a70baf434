"""One-vs-rest support vector machines with a linear or RBF kernel.

MLlib's ``LinearSVC`` is binary only, supports neither kernels nor probabilities, and needs hundreds of passes per SVM.
Here the SVMs of all candidates and folds share a few dozen passes, using Newton's method on a smoothed hinge loss
(Chapelle, 2007). Random Fourier features approximate the RBF kernel (Rahimi and Recht, 2007), and Platt scaling
converts margins to probabilities (Platt, 1999).

Training rows have wider margins than unseen rows, so sigmoids fitted to them would be overconfident. Each SVM therefore
has auxiliary models that each hold out one calibration fold, and the sigmoid is fitted to their out-of-fold margins.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import (
    VECTOR_COL,
    lists_missing_value,
    splitmix64,
    to_matrix,
)
from modelframes.functions.columns import nested_literal
from modelframes.functions.scoring import normalize_weights
from modelframes.models.base import (
    Classifier,
    ModelFamily,
    Params,
    evaluate_cases,
    argmax_class,
    map_vectors,
)
from modelframes.models.training_set import (
    TrainingSet,
    cached_batches,
    sum_over_batches,
)

logger = logging.getLogger(__name__)

# The hinge loss is smoothed over a half-width that starts at 1 and decays every iteration down to the final value.
_FINAL_SMOOTHING, _SMOOTHING_DECAY = 0.1, 0.6
_SIGMOID_STEPS = 50
_TOLERANCE = 1e-3
_STEP_SIZES = np.array([0, 2, 1, 0.5, *0.25 ** np.arange(1, 10)])
_MIN_FREQUENCIES, _FREQUENCIES_PER_FEATURE = 48, 4
# Probability calibration uses a margin histogram with this many bins between -_MARGIN_RANGE and _MARGIN_RANGE.
_MARGIN_BINS, _MARGIN_RANGE = 512, 16.0
# Sentinel ``left_out`` value for a final SVM, which holds out no calibration fold.
_NO_HOLDOUT = -1


class KernelConfig(NamedTuple):
    """Configuration shared by SVMs that are trained together. ``gamma`` is None for the linear kernel."""

    gamma: float | str | None
    n_frequencies: int
    max_iter: int


class SvmSetting(NamedTuple):
    c: float
    kernel: KernelConfig


@dataclass(frozen=True)
class SupportVectorClassifier(Classifier):
    center: np.ndarray
    frequencies: np.ndarray | None
    weights: np.ndarray
    sigmoids: np.ndarray

    def score_vectors(self, df: DataFrame) -> DataFrame:
        center = self.center
        frequencies = self.frequencies
        weights = self.weights

        def predict_margins(vectors: np.ndarray) -> np.ndarray:
            # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
            return np.einsum(
                "ij,kj->ik",
                _apply_feature_map(vectors, center, frequencies).astype(float),
                weights,
            )

        margins_df = df.withColumn("_margins", map_vectors(predict_margins))
        probs = F.zip_with(
            "_margins",
            nested_literal(self.sigmoids.tolist(), "array<array<double>>"),
            lambda margin, coefs: 1
            / (1 + F.exp(F.least(-(coefs[0] * margin + coefs[1]), F.lit(500.0)))),
        )
        scored_df = margins_df.withColumns(
            {
                "prediction": argmax_class(self.classes, "_margins"),
                "probabilities": normalize_weights(probs),
            }
        )
        return scored_df.drop("_margins")


@dataclass
class _SvmGroup:
    """The SVMs of one fold and kernel, with a row of ``weights`` per cost, ``left_out`` calibration fold and class."""

    fold: int
    center: np.ndarray
    frequencies: np.ndarray | None
    costs: np.ndarray
    left_out: np.ndarray
    class_nos: np.ndarray
    weights: np.ndarray
    max_iter: int


@dataclass(frozen=True)
class SvmFamily(ModelFamily[SvmSetting]):
    """One-vs-rest SVM models.

    ``gamma`` is a number, ``auto`` (1 / n_features) or ``scale`` (1 / (n_features * variance of all feature values)).
    ``n_frequencies`` Fourier frequencies approximate the RBF kernel, by default four per feature and at least 48.
    A fit that has not converged after ``max_iter`` iterations stops and logs a warning.

    Probabilities are calibrated on the out-of-fold margins of ``calibration_folds`` auxiliary models, which are trained
    in the same scans as the main fit. If it is 0, the training margins are used instead.
    """

    calibration_folds: int = 3

    def __post_init__(self) -> None:
        if self.calibration_folds < 0 or self.calibration_folds == 1:
            raise ValueError(
                f"calibration_folds must be 0 or at least 2, not {self.calibration_folds}"
            )

    def _setting(self, params: Params, n_features: int) -> SvmSetting:
        if params["kernel"] not in ("linear", "rbf") or params["C"] <= 0:
            raise ValueError(f"C must be positive and kernel linear or rbf: {params}")
        gamma = None if params["kernel"] == "linear" else params.get("gamma", "scale")
        n_frequencies = params.get("n_frequencies") or max(
            _MIN_FREQUENCIES, _FREQUENCIES_PER_FEATURE * n_features
        )
        kernel = KernelConfig(
            1 / n_features if gamma == "auto" else gamma,
            n_frequencies,
            params["max_iter"],
        )
        return SvmSetting(float(params["C"]), kernel)

    def _fit(
        self, data: TrainingSet, setting: SvmSetting, fold: int
    ) -> SupportVectorClassifier:
        group = _init_svm_group(
            data, fold, setting.kernel, [setting.c], self.calibration_folds
        )
        with data.cached() as cached, cached_batches(cached.rows) as batches:
            _train_svm_groups(batches, [group])
            use_holdout = self.calibration_folds > 0
            (counts,) = _sum_over_rows(
                batches,
                [group],
                lambda n_dims: 2 * _MARGIN_BINS,
                _margin_histograms,
                use_holdout,
            )
        is_final = group.left_out == _NO_HOLDOUT
        classes = tuple(
            data.classes[class_no] for class_no in group.class_nos[is_final]
        )
        histograms = counts.reshape(-1, len(classes), 2, _MARGIN_BINS).sum(axis=0)
        sigmoids = np.array(
            [_fit_sigmoid(*class_histograms) for class_histograms in histograms]
        )
        return SupportVectorClassifier(
            data.features,
            classes,
            group.center,
            group.frequencies,
            group.weights[is_final],
            sigmoids,
        )

    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[SvmSetting], with_train: bool
    ) -> DataFrame:
        kernels = list(dict.fromkeys(setting.kernel for setting in settings))
        groups = {
            (fold, kernel): _init_svm_group(
                data, fold, kernel, [c for c, config in settings if config == kernel]
            )
            for fold in data.folds
            for kernel in kernels
        }
        with data.cached() as cached, cached_batches(cached.rows) as batches:
            _train_svm_groups(batches, list(groups.values()))

        def predict(fold: int, vectors: np.ndarray) -> np.ndarray:
            predictions = {}
            for kernel in kernels:
                group = groups[fold, kernel]
                margins = (
                    _apply_feature_map(vectors, group.center, group.frequencies)
                    @ group.weights.T
                )
                for cost in set(group.costs):
                    cost_mask = group.costs == cost
                    predictions[cost, kernel] = group.class_nos[cost_mask][
                        margins[:, cost_mask].argmax(axis=1)
                    ]
            return np.column_stack([predictions[setting] for setting in settings])

        return evaluate_cases(
            data.cases(with_train), data.classes, len(settings), predict
        )


def _init_svm_group(
    data: TrainingSet,
    fold: int,
    kernel: KernelConfig,
    costs: Sequence[float],
    n_holdouts: int = 0,
) -> _SvmGroup:
    gamma, (center, variances) = kernel.gamma, data.moments[fold].pooled()
    if gamma == "scale":
        gamma = 1 / (len(center) * (variances.mean() + center.var()) or 1)
    frequencies = None
    if gamma is not None:
        shape = (len(center), kernel.n_frequencies)
        frequencies = np.random.default_rng(data.seed).normal(
            scale=np.sqrt(2 * gamma), size=shape
        )
    class_nos = np.flatnonzero(data.moments[fold].counts)
    n_dims = _apply_feature_map(center[None], center, frequencies).shape[1]
    svm_specs = list(product(costs, [_NO_HOLDOUT, *range(n_holdouts)], class_nos))
    weights = np.zeros((len(svm_specs), n_dims))
    return _SvmGroup(
        fold,
        center,
        frequencies,
        *map(np.array, zip(*svm_specs)),
        weights,
        kernel.max_iter,
    )


def _apply_feature_map(
    vectors: np.ndarray, center: np.ndarray, frequencies: np.ndarray | None
) -> np.ndarray:
    """Map rows into the kernel's feature space and append a constant 1 for the intercept.

    Fourier features only approximate the kernel, so single precision is sufficient and halves the work.
    """
    if frequencies is None:
        return np.hstack([vectors - center, np.ones((len(vectors), 1))])
    phases = ((vectors - center).clip(-1e20, 1e20) @ frequencies).astype(np.float32)
    n_frequencies = phases.shape[1]
    embedded = np.empty((len(vectors), 2 * n_frequencies + 1), np.float32)
    np.cos(phases, out=embedded[:, :n_frequencies])
    np.sin(phases, out=embedded[:, n_frequencies:-1])
    embedded[:, :-1] *= n_frequencies**-0.5
    embedded[:, -1] = 1
    return embedded


def _compute_margins(weights: np.ndarray, embedded: np.ndarray) -> np.ndarray:
    """Return the margins as an array of shape (n_svms, n_rows)."""
    return (weights.astype(embedded.dtype) @ embedded.T).astype(float, copy=False)


def _train_svm_groups(batches: RDD, groups: list[_SvmGroup]) -> None:
    """Train the groups in place, alternating a pass that computes Newton directions with a line search pass."""
    for iteration in range(max(group.max_iter for group in groups)):
        smoothing = max(_SMOOTHING_DECAY**iteration, _FINAL_SMOOTHING)
        directions = _newton_directions(batches, groups, smoothing)
        gains = _line_search(batches, groups, directions, smoothing)
        groups = [
            group
            for group, gain in zip(groups, gains)
            if gain > _TOLERANCE or smoothing > _FINAL_SMOOTHING
        ]
        for group in groups:
            if group.max_iter == iteration + 1:
                logger.warning(
                    "An SVM of fold %d has not converged in %d iterations.",
                    group.fold,
                    group.max_iter,
                )
        if not (
            groups := [group for group in groups if group.max_iter > iteration + 1]
        ):
            return


def _newton_directions(
    batches: RDD, groups: Sequence[_SvmGroup], smoothing: float
) -> list[np.ndarray]:
    def compute_derivatives(
        _: int, embedded: np.ndarray, signs: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        slopes = (1 + smoothing - signs * margins) / (2 * smoothing)
        gradients = -(signs * slopes.clip(0, 1)).astype(embedded.dtype) @ embedded
        quadratic_rows = (
            embedded.compress(mask, axis=0)
            for mask in (slopes > 0) & (slopes <= 1) & (signs != 0)
        )
        return np.hstack(
            [
                gradients,
                [(rows.T @ rows).ravel() / (2 * smoothing) for rows in quadratic_rows],
            ]
        )

    directions = []
    for group, sums in zip(
        groups,
        _sum_over_rows(
            batches, groups, lambda n_dims: n_dims + n_dims**2, compute_derivatives
        ),
    ):
        n_dims = group.weights.shape[1]
        sums = sums * group.costs[:, None]
        gradients = sums[:, :n_dims] + _zero_intercept(group.weights)
        hessians = sums[:, n_dims:].reshape(-1, n_dims, n_dims) + np.eye(n_dims)
        directions.append(-np.linalg.solve(hessians, gradients[..., None])[..., 0])
    return directions


def _line_search(
    batches: RDD,
    groups: Sequence[_SvmGroup],
    directions: Sequence[np.ndarray],
    smoothing: float,
) -> list[float]:
    """Update each SVM with its best step size and return each group's largest relative decrease in the objective."""

    def compute_losses(
        group_idx: int, embedded: np.ndarray, signs: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        slacks = (1 + smoothing) * np.abs(signs) - signs * margins
        deltas = signs * _compute_margins(directions[group_idx], embedded)
        sums = []
        # Most rows lie outside the margin at every step size and contribute no loss, so skip them.
        for is_active, slack, delta in zip(
            slacks > np.minimum(_STEP_SIZES.max() * deltas, 0), slacks, deltas
        ):
            trial_slack = slack.compress(is_active) - _STEP_SIZES[
                :, None
            ] * delta.compress(is_active)
            clipped = trial_slack.clip(0, 2 * smoothing)
            sums.append(
                np.einsum("ij,ij->i", clipped, trial_slack - clipped / 2)
                / (2 * smoothing)
            )
        return np.array(sums)

    gains = []
    summed_losses = _sum_over_rows(
        batches, groups, lambda _: len(_STEP_SIZES), compute_losses
    )
    for group, direction, loss in zip(groups, directions, summed_losses):
        trial_weights = (
            group.weights[:, None] + _STEP_SIZES[:, None] * direction[:, None]
        )
        objective = (
            group.costs[:, None] * loss
            + (_zero_intercept(trial_weights) ** 2).sum(axis=-1) / 2
        )
        group.weights = trial_weights[
            np.arange(len(trial_weights)), objective.argmin(axis=1)
        ]
        gains.append(
            np.max(
                (objective[:, 0] - objective.min(axis=1)) / (objective[:, 0] + 1e-12)
            )
        )
    return gains


def _zero_intercept(weights: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [weights[..., :-1], np.zeros_like(weights[..., -1:])], axis=-1
    )


def _sum_over_rows(
    batches: RDD,
    groups: Sequence[_SvmGroup],
    size_fn: Callable[[int], int],
    stats_fn: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    use_holdout: bool = False,
) -> list[np.ndarray]:
    """Sum ``stats_fn(group_idx, embedded, signs, margins)`` for every group in one scan, with one result row per SVM.

    ``signs`` is 0 for the rows that an SVM holds out or, with ``use_holdout``, for all other rows.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        vectors = to_matrix(batch[VECTOR_COL])
        class_nos = batch["class_no"].to_numpy()
        id_hashes = (splitmix64(batch["id"].to_numpy().view(np.uint64)) >> 1).view(
            np.int64
        )
        for group_idx, group in enumerate(groups):
            is_train = lists_missing_value(batch["held_out"], group.fold)
            embedded = _apply_feature_map(
                vectors[is_train], group.center, group.frequencies
            )
            signs = np.where(group.class_nos[:, None] == class_nos[is_train], 1.0, -1.0)
            if n_holdouts := group.left_out.max() + 1:
                signs *= (
                    group.left_out[:, None] == id_hashes[is_train] % n_holdouts
                ) == use_holdout
            yield stats_fn(
                group_idx, embedded, signs, _compute_margins(group.weights, embedded)
            )

    shapes = [(len(group.weights), size_fn(group.weights.shape[1])) for group in groups]
    return sum_over_batches(batches, shapes, compute_batch_stats)


def _margin_histograms(
    _: int, embedded: np.ndarray, signs: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return, for each SVM, the margin histogram of the negative rows followed by that of the positive rows."""
    bins = (
        ((margins / _MARGIN_RANGE + 1) * _MARGIN_BINS / 2)
        .clip(0, _MARGIN_BINS - 1)
        .astype(int)
    )
    offset_bins = bins + _MARGIN_BINS * (signs > 0)
    return np.array(
        [
            np.bincount(idx, mask, 2 * _MARGIN_BINS)
            for idx, mask in zip(offset_bins, np.abs(signs))
        ]
    )


def _fit_sigmoid(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to two margin histograms, with targets smoothed away from 0 and 1."""
    bin_centers = (
        (np.arange(_MARGIN_BINS) + 0.5) * 2 / _MARGIN_BINS - 1
    ) * _MARGIN_RANGE
    design = np.column_stack([bin_centers, np.ones(_MARGIN_BINS)])
    counts = negatives + positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    coefs = np.zeros(2)
    for _ in range(_SIGMOID_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * counts * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - counts * probs))[0]
        coefs += step / max(1.0, np.abs(step).max())
    return coefs
