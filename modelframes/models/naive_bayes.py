"""Gaussian naive Bayes. Fitting reuses the single aggregation that every training set computes for all its folds.

Scoring is vectorized in NumPy. The equivalent column expression would grow with classes times features, and even a
small model makes Spark generate a method too large for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, to_lists, to_matrix
from modelframes.models.base import (
    Classifier,
    ModelFamily,
    Params,
    evaluate_cases,
    argmax_class,
    map_vectors,
)
from modelframes.models.gaussian_flips import compute_leave_one_out_effects
from modelframes.models.training_set import ALL_ROWS, Moments, TrainingSet
from modelframes.operators.left_out import LeaveOneOutEffects

# Fraction of the largest overall feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9
MIN_PROBABILITY = 1e-12

# If no variance exceeds this, all features count as constant. Smoothing is then 1, so the priors decide the prediction.
_MIN_VARIANCE = 1e-90
# Larger vectors are rescaled to this max norm, which avoids overflow but preserves their direction and predicted class.
_MAX_FEATURE_VALUE = 1e100
# Subtracting a row loses too much precision if less than this fraction of a variance would remain.
_MIN_REMAINING_VARIANCE_RATIO = 1e-6


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def score_vectors(self, df: DataFrame) -> DataFrame:
        moments = Moments(self.counts, self.means, self.variances)
        scored_df = df.withColumn(
            "probabilities",
            map_vectors(partial(_posteriors, moments, moments.pooled()[1])),
        )
        return scored_df.withColumn(
            "prediction", argmax_class(self.classes, "probabilities")
        )


class NaiveBayesFamily(ModelFamily[tuple]):
    def leave_one_out(
        self, data: TrainingSet, params: Params | None = None
    ) -> DataFrame:
        """Score each row with that row subtracted from the statistics. The result includes ``probabilities``."""
        per_class, overall, refits = _leave_one_out_statistics(data)
        dominant_ids = list(refits)

        @F.arrow_udf("array<double>")
        def posteriors_udf(
            ids: pa.Array, vectors: pa.Array, class_nos: pa.Array
        ) -> pa.Array:
            matrix = to_matrix(vectors)
            probs = np.empty((len(ids), len(per_class.counts)))
            for class_no in np.unique(class_nos):
                class_rows = np.flatnonzero(class_nos.to_numpy() == class_no)
                probs[class_rows] = _leave_one_out_posteriors(
                    per_class, overall, class_no, matrix[class_rows]
                )
            for row in np.flatnonzero(np.isin(ids, dominant_ids)):
                refit = refits[ids[row].as_py()]
                probs[row] = _posteriors(refit, refit.pooled()[1], matrix[[row]])[0]
            return to_lists(probs)

        scored_df = data.rows.withColumn(
            "probabilities",
            posteriors_udf.asNondeterministic()("id", VECTOR_COL, "class_no"),
        )
        prediction = argmax_class(data.classes, "probabilities").alias("prediction")
        return scored_df.select(
            "id", F.col("label").alias("actual"), prediction, "probabilities"
        )

    def left_out_effects(
        self, data: TrainingSet, params: Params | None = None
    ) -> LeaveOneOutEffects:
        per_class, overall, _ = statistics = _leave_one_out_statistics(data)
        full_model = per_class._replace(
            variances=per_class.variances + _variance_smoothing(overall.variances)
        )
        return compute_leave_one_out_effects(
            data, full_model, partial(_build_fold_models, statistics)
        )

    def _setting(self, params: Params, n_features: int) -> tuple:
        return ()

    def _fit(self, data: TrainingSet, setting: tuple, fold: int) -> NaiveBayes:
        return NaiveBayes(data.features, data.classes, *data.moments[fold])

    def _cross_validate(
        self, data: TrainingSet, settings: Sequence[tuple], with_train: bool
    ) -> DataFrame:
        moments = data.moments

        def predict(fold: int, vectors: np.ndarray) -> np.ndarray:
            return _posteriors(
                moments[fold], moments[fold].pooled()[1], vectors
            ).argmax(axis=1, keepdims=True)

        return evaluate_cases(data.cases(with_train), data.classes, 1, predict)


def _leave_one_out_statistics(
    data: TrainingSet,
) -> tuple[Moments, Moments, dict[int, Moments]]:
    """Return the per-class and overall moments to subtract rows from, plus refitted moments keyed by row ID.

    A row that accounts for nearly all of a variance cannot be subtracted accurately. There are at most two such rows
    per variance, and each is held out in its own fold and refitted instead.
    """
    if data.n_rows < 2:
        raise ValueError("Leaving one row out needs at least two.")
    per_class = data.moments[ALL_ROWS]
    overall = Moments(np.array([data.n_rows]), *np.atleast_2d(*per_class.pooled()))

    @F.arrow_udf("boolean")
    def is_dominant(vectors: pa.Array, class_nos: pa.Array) -> pa.Array:
        moments = overall, Moments(
            *(values[class_nos.to_numpy()] for values in per_class)
        )
        unstable = [
            _subtract_rows(m, to_matrix(vectors)).variances
            < _MIN_REMAINING_VARIANCE_RATIO * m.variances
            for m in moments
        ]
        return pa.array(np.any(unstable, axis=(0, 2)))

    max_rows = 2 * len(data.features) * (len(data.classes) + 1)
    dominant_ids = [
        row.id
        for row in data.rows.where(is_dominant(VECTOR_COL, "class_no"))
        .orderBy("id")
        .take(max_rows)
    ]
    held_out_folds = F.array_remove(
        F.array(F.array_position(F.lit(dominant_ids), F.col("id"))), 0
    )
    refits = (
        data.with_folds(len(dominant_ids), held_out_folds).moments[1:]
        if dominant_ids
        else ()
    )
    return per_class, overall, dict(zip(dominant_ids, refits))


def _build_fold_models(
    statistics: tuple[Moments, Moments, dict[int, Moments]],
    ids: np.ndarray,
    vectors: np.ndarray,
    class_nos: np.ndarray,
) -> Moments:
    """Return, for each given row, the smoothed moments of all classes with that row left out."""
    per_class, overall, refits = statistics
    folds = Moments(*(values[None].repeat(len(ids), axis=0) for values in per_class))
    for stacked, updated in zip(
        folds,
        _subtract_rows(Moments(*(values[class_nos] for values in per_class)), vectors),
    ):
        stacked[np.arange(len(ids)), class_nos] = updated
    overall_variances = _subtract_rows(overall, vectors).variances
    for row in np.flatnonzero(np.isin(ids, list(refits))):
        folds.counts[row], folds.means[row], folds.variances[row] = refit = refits[
            ids[row]
        ]
        overall_variances[row] = refit.pooled()[1]
    return folds._replace(
        variances=folds.variances + _variance_smoothing(overall_variances)[..., None]
    )


def _variance_smoothing(overall_variances: np.ndarray) -> np.ndarray:
    max_variance = overall_variances.max(axis=-1, keepdims=True)
    return np.where(
        max_variance > _MIN_VARIANCE, VARIANCE_SMOOTHING * max_variance, 1.0
    )


def _posteriors(
    per_class: Moments, overall_variances: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute class probabilities for each row. Means and variances may be shared by all rows or given per row."""
    smoothing = _variance_smoothing(overall_variances)
    vectors = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True) / _MAX_FEATURE_VALUE, 1
    )
    scores = np.empty((len(per_class.counts), len(vectors)))
    for class_scores, count, means, variances in zip(scores, *per_class):
        deviance = (
            np.log(variances + smoothing)
            + (vectors - means) ** 2 / (variances + smoothing)
        ).sum(axis=1)
        class_scores[:] = np.log(count) - deviance / 2 if count else -np.inf
    exp_scores = np.exp(scores - scores.max(axis=0))
    probs = (exp_scores / exp_scores.sum(axis=0)).T
    return np.where(probs < MIN_PROBABILITY, 0.0, probs)


def _leave_one_out_posteriors(
    per_class: Moments, overall: Moments, class_no: int, vectors: np.ndarray
) -> np.ndarray:
    moments = Moments(*map(list, per_class))
    updated = _subtract_rows(
        Moments(*(values[[class_no]] for values in per_class)), vectors
    )
    moments.counts[class_no], moments.means[class_no], moments.variances[class_no] = (
        updated.counts[0],
        *updated[1:],
    )
    return _posteriors(moments, _subtract_rows(overall, vectors).variances, vectors)


def _subtract_rows(moments: Moments, vectors: np.ndarray) -> Moments:
    """Return the moments with each row removed in turn. ``moments`` has one entry per row, or one shared by all."""
    counts = moments.counts[:, None]
    deltas = vectors - moments.means
    n_remaining = np.maximum(counts - 1, 1)
    variances = (
        np.maximum(moments.variances - deltas**2 / n_remaining, 0)
        * counts
        / n_remaining
    )
    return Moments(moments.counts - 1, moments.means - deltas / n_remaining, variances)
