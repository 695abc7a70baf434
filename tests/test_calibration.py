"""Test that SVM probabilities are calibrated on out-of-fold margins."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from modelframes.functions.arrays import splitmix64
from modelframes.models import svm
from modelframes.models.catalog import SVM_LINEAR, SVM_RBF
from modelframes.models.training_set import TrainingSet
from modelframes.roles import Roles
from tests.support import collect_tuples

ROLES = Roles("id", tuple(f"x{i}" for i in range(40)), "label")
_rng = np.random.default_rng(3)
# The label depends on two features plus noise. The other 38 let an SVM overfit a small training set.
VECTORS = _rng.normal(size=(1_120, 40))
LABELS = np.digitize(
    VECTORS[:, :2].sum(axis=1) + _rng.normal(size=len(VECTORS)), [-0.7, 0.7]
)
N_TRAIN = 120


@pytest.fixture(scope="module")
def rows(spark):
    samples = [
        (i, *vector, label)
        for i, (vector, label) in enumerate(zip(VECTORS.tolist(), LABELS.tolist()))
    ]
    return (
        spark.createDataFrame(samples, [ROLES.id, *ROLES.features, ROLES.label])
        .coalesce(2)
        .checkpoint()
    )


@pytest.mark.parametrize(
    "family, params", [(SVM_LINEAR, {}), (SVM_RBF, {"C": 30})], ids=["linear", "radial"]
)
def test_out_of_fold_calibration_lowers_holdout_log_loss(rows, family, params):
    def log_loss(model) -> float:
        scored = collect_tuples(
            model.transform(rows.where(f"id >= {N_TRAIN}")), "label", "probabilities"
        )
        return -np.mean(
            [np.log(probabilities[label]) for label, probabilities in scored]
        )

    training_set = TrainingSet.of(rows.where(f"id < {N_TRAIN}"), ROLES)
    cross_fitted = family.fit(training_set, params)
    in_sample = replace(family, calibration_folds=0).fit(training_set, params)
    assert log_loss(cross_fitted) < np.log(3) < log_loss(in_sample)
    assert cross_fitted.weights == pytest.approx(in_sample.weights, abs=0.05)


def test_sigmoids_match_separate_per_fold_fits(rows):
    folds, counts = (splitmix64(np.arange(len(LABELS), dtype=np.uint64)) >> 1) % 2, 0
    for fold in (0, 1):
        train_df = rows.where(rows["id"].isin(np.flatnonzero(folds != fold).tolist()))
        fold_model = replace(SVM_LINEAR, calibration_folds=0).fit(
            TrainingSet.of(train_df, ROLES)
        )
        margins = (
            fold_model.weights[:, :-1] @ (VECTORS[folds == fold] - fold_model.center).T
            + fold_model.weights[:, -1:]
        )
        counts += svm._margin_histograms(
            0,
            None,
            np.where(np.arange(3)[:, None] == LABELS[folds == fold], 1, -1),
            margins,
        )
    cross_fitted = replace(SVM_LINEAR, calibration_folds=2).fit(
        TrainingSet.of(rows, ROLES)
    )
    expected = np.array(
        [svm._fit_sigmoid(*class_counts.reshape(2, -1)) for class_counts in counts]
    )
    # The middle class is not linearly separable. Its margins are all near -1, so its sigmoid is only constrained there.
    assert cross_fitted.sigmoids[::2] == pytest.approx(expected[::2], abs=0.05)
    assert cross_fitted.sigmoids[1] @ [-1, 1] == pytest.approx(
        expected[1] @ [-1, 1], abs=0.05
    )
