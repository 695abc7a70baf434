"""Multinomial logistic regression. The fitted coefficients are stored as a standard linear scorer.

Two solvers minimize the same objective. ``newton`` fits all candidates and folds of a search in about a dozen shared
scans, at a cost quadratic in the number of coefficients. ``lbfgs`` uses MLlib, which takes from fifty to a thousand
scans per fit and suits models with more than a few hundred coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, lists_missing_value, to_matrix
from modelframes.functions.columns import nested_literal
from modelframes.functions.scoring import (
    SCORER_TYPE,
    linear_prediction,
    linear_probabilities,
)
from modelframes.models.base import Classifier, ModelFamily, Params, evaluate_cases
from modelframes.models.training_set import (
    TrainingSet,
    cached_batches,
    class_labels_literal,
    sum_over_batches,
)
from modelframes.session import run_concurrently

# Elastic-net mixing ratio (the weight of the L1 term) for each penalty.
L1_RATIOS = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}
SOLVERS = ("newton", "lbfgs")
_TOLERANCE = 1e-9
_L1_REWEIGHTINGS = 100
# Approximate limit on the pairwise feature or class products that a task computes at a time.
_MAX_PRODUCTS_PER_CHUNK = 4_000_000


class LogisticSetting(NamedTuple):
    c: float
    l1_share: float
    max_iter: int
    solver: str


@dataclass(frozen=True)
class SoftmaxClassifier(Classifier):
    scorer: Sequence[dict[str, Any]]

    def score_vectors(self, df: DataFrame) -> DataFrame:
        scorer = nested_literal(self.scorer, SCORER_TYPE)
        features = _feature_columns(self.features)
        return df.withColumns(
            {
                "prediction": linear_prediction(scorer, features),
                "probabilities": linear_probabilities(scorer, features),
            }
        )


@dataclass(frozen=True)
class LogisticFamily(ModelFamily[LogisticSetting]):
    """Logistic regression. ``C`` weights the summed loss against the penalty; intercepts are not regularized."""

    def _setting(self, params: Params, n_features: int) -> LogisticSetting:
        if params["penalty"] not in L1_RATIOS or params["C"] <= 0:
            raise ValueError(
                f"C must be positive and penalty one of {list(L1_RATIOS)}: {params}"
            )
        if params["solver"] not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}: {params}")
        return LogisticSetting(
            float(params["C"]),
            L1_RATIOS[params["penalty"]],
            params["max_iter"],
            params["solver"],
        )

    def _fit(
        self, data: TrainingSet, setting: LogisticSetting, fold: int
    ) -> SoftmaxClassifier:
        return self._fit_all(data, [setting], [fold])[0]

    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[LogisticSetting], with_train: bool
    ) -> DataFrame:
        scorers = (model.scorer for model in self._fit_all(data, settings, data.folds))
        classes = data.classes
        scorers_by_fold = dict(zip(data.folds, batched(scorers, len(settings))))

        def predict_class_indices(
            scorer: Sequence[dict[str, Any]], vectors: np.ndarray
        ) -> np.ndarray:
            scores = np.array(
                [entry["intercept"] + vectors @ entry["weights"] for entry in scorer]
            )
            return np.searchsorted(classes, [entry["class_label"] for entry in scorer])[
                scores.argmax(axis=0)
            ]

        def predict(fold: int, vectors: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    predict_class_indices(scorer, vectors)
                    for scorer in scorers_by_fold[fold]
                ]
            )

        return evaluate_cases(data.cases(with_train), classes, len(settings), predict)

    def _fit_all(
        self,
        data: TrainingSet,
        settings: Sequence[LogisticSetting],
        folds: Sequence[int],
    ) -> list[SoftmaxClassifier]:
        """Fit one model per fold and setting, and return them ordered by fold, then setting."""
        newton_settings = [
            setting for setting in settings if setting.solver == "newton"
        ]
        mllib_keys = list(
            product(
                folds, [setting for setting in settings if setting.solver == "lbfgs"]
            )
        )
        with data.cached() as cached:
            fit_tasks = [
                partial(_fit_with_mllib, cached, setting, fold)
                for fold, setting in mllib_keys
            ]
            models = dict(zip(mllib_keys, run_concurrently(data.spark, fit_tasks)))
            models.update(
                zip(
                    product(folds, newton_settings),
                    _fit_with_newton(cached, newton_settings, folds),
                )
            )
        return [models[key] for key in product(folds, settings)]


def _fit_with_mllib(
    data: TrainingSet, setting: LogisticSetting, fold: int
) -> SoftmaxClassifier:
    classes = _get_fold_classes(data, fold)
    if len(classes) == 1:
        return _build_classifier(
            data, fold, np.zeros(1), np.zeros((1, len(data.features)))
        )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / (setting.c * int(data.moments[fold].counts.sum())),
        elasticNetParam=setting.l1_share,
        maxIter=setting.max_iter,
        tol=_TOLERANCE,
        standardization=False,
    )
    class_idx = F.array_position(class_labels_literal(classes), F.col("label")) - 1.0
    model = estimator.fit(
        data.training_rows(fold).select(
            array_to_vector(F.col(VECTOR_COL)).alias("features"),
            class_idx.alias("label"),
        )
    )
    return _build_classifier(
        data, fold, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )


class _NewtonSolver:
    """Newton's method for all settings of one fold.

    Coefficients are indexed by setting, class and feature, with the intercept last.
    """

    def __init__(
        self, data: TrainingSet, settings: Sequence[LogisticSetting], fold: int
    ) -> None:
        self.fold = fold
        self.center = data.moments[fold].pooled()[0]
        self.class_nos = np.flatnonzero(data.moments[fold].counts)
        self.shape = (len(settings), len(self.class_nos), len(self.center) + 1)
        penalty_mask = np.tile(
            np.arange(self.shape[2]) < len(self.center), len(self.class_nos)
        )
        self.l1 = np.outer(
            [setting.l1_share / setting.c for setting in settings], penalty_mask
        )
        self.l2 = np.outer(
            [(1 - setting.l1_share) / setting.c for setting in settings], penalty_mask
        )
        self.best, self.trial = np.zeros_like(self.l1), np.zeros_like(self.l1)
        self.objective = np.full(len(settings), np.inf)
        self.steps_left = np.array([s.max_iter for s in settings])

    @property
    def n_statistics(self) -> int:
        n_settings, n_coefs = self.trial.shape
        return n_settings * (1 + n_coefs + n_coefs**2)

    def statistics(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the batch's loss, gradient and Hessian at each setting's trial coefficients."""
        chunk_size = max(_MAX_PRODUCTS_PER_CHUNK // max(self.shape[1:]) ** 2, 1)
        return sum(
            self._of_slice(batch.slice(start, chunk_size))
            for start in range(0, len(batch), chunk_size)
        )

    def _of_slice(self, batch: pa.RecordBatch) -> np.ndarray:
        (n_settings, n_classes, n_dims), is_train = self.shape, lists_missing_value(
            batch["held_out"], self.fold
        )
        design = np.hstack(
            [
                to_matrix(batch[VECTOR_COL])[is_train] - self.center,
                np.ones((is_train.sum(), 1)),
            ]
        )
        one_hot = self.class_nos[:, None] == batch["class_no"].to_numpy()[is_train]
        scores = self.trial.reshape(self.shape) @ design.T
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        probs = np.exp(scores)
        outer_products = (design[:, :, None] * design[:, None, :]).reshape(
            len(design), n_dims**2
        )
        hessians = np.array(
            [
                (p * (np.eye(n_classes)[:, :, None] - p[:, None])) @ outer_products
                for p in probs
            ]
        )
        hessians = hessians.reshape(
            n_settings, n_classes, n_classes, n_dims, n_dims
        ).swapaxes(2, 3)
        stats = (
            -(scores * one_hot).sum(axis=(1, 2)),
            (probs - one_hot) @ design,
            hessians,
        )
        return np.hstack([stat.reshape(n_settings, -1) for stat in stats]).ravel()

    def step(self, sums: np.ndarray) -> None:
        """Take a Newton step if the trial improved the objective; otherwise backtrack halfway to the best so far."""
        n_settings, n_coefs = self.trial.shape
        losses, gradients, hessians = np.split(
            sums.reshape(n_settings, -1), [1, 1 + n_coefs], axis=1
        )
        objective = losses[:, 0] + (
            self.l1 * np.abs(self.trial) + self.l2 * self.trial**2 / 2
        ).sum(axis=1)
        improved = (objective < self.objective) & (self.steps_left >= 0)
        converged = np.abs(objective - self.objective) <= _TOLERANCE * objective
        self.steps_left = np.where(converged, -1, self.steps_left - 1)
        self.best[improved], self.objective[improved] = (
            self.trial[improved],
            objective[improved],
        )
        next_trial = self._minimize_quadratic(
            gradients, hessians.reshape(n_settings, n_coefs, n_coefs)
        )
        self.trial = np.where(
            improved[:, None], next_trial, (self.best + self.trial) / 2
        )

    def _minimize_quadratic(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        """Minimize the quadratic approximation, treating the L1 term as an iteratively reweighted ridge penalty."""
        identity = np.eye(hessians.shape[1])
        # Softmax is invariant to adding a constant to all class scores, so the singular Hessian needs slight damping.
        hessians = (
            hessians
            + 1e-10 * (1 + hessians.diagonal(axis1=1, axis2=2)[:, None]) * identity
        )
        rhs = hessians @ self.trial[..., None] - gradients[..., None]
        solution = np.maximum(np.abs(self.trial), 1.0)
        for _ in range(_L1_REWEIGHTINGS if self.l1.any() else 1):
            ridge = self.l2 + self.l1 / np.maximum(np.abs(solution), 1e-12)
            solution = np.linalg.solve(hessians + ridge[:, None] * identity, rhs)[
                ..., 0
            ]
        return solution


def _fit_with_newton(
    data: TrainingSet, settings: Sequence[LogisticSetting], folds: Sequence[int]
) -> list[SoftmaxClassifier]:
    solvers = [_NewtonSolver(data, settings, fold) for fold in folds]
    with cached_batches(
        data.rows.select(VECTOR_COL, "class_no", "held_out")
    ) as batches:
        while active := [
            solver for solver in solvers if (solver.steps_left >= 0).any()
        ]:
            sizes = [solver.n_statistics for solver in active]
            sums = sum_over_batches(
                batches,
                sizes,
                lambda batch: [solver.statistics(batch) for solver in active],
            )
            for solver, solver_sums in zip(active, sums):
                solver.step(solver_sums)
    return [
        _build_classifier(
            data,
            solver.fold,
            coefs[:, -1] - coefs[:, :-1] @ solver.center,
            coefs[:, :-1],
        )
        for solver in solvers
        for coefs in solver.best.reshape(solver.shape)
    ]


def _get_fold_classes(data: TrainingSet, fold: int) -> tuple[int, ...]:
    return tuple(
        label for label, count in zip(data.classes, data.moments[fold].counts) if count
    )


def _build_classifier(
    data: TrainingSet, fold: int, intercepts: np.ndarray, weights: np.ndarray
) -> SoftmaxClassifier:
    classes = _get_fold_classes(data, fold)
    scorer = [
        {"class_label": label, "intercept": intercept, "weights": coefs}
        for label, intercept, coefs in zip(
            classes, intercepts.tolist(), weights.tolist()
        )
    ]
    return SoftmaxClassifier(data.features, classes, scorer)


def _feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.col(VECTOR_COL)[i] for i in range(len(features))]
