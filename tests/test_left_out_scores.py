"""Tests for the training scores of all leave-one-out folds, checked against a brute-force refit per row."""

from __future__ import annotations

import numpy as np
import pytest

from modelframes.models.catalog import KNN, NAIVE_BAYES
from modelframes.models.training_set import TrainingSet
from modelframes.queries.selection import leave_one_out_overfitting
from modelframes.queries.shared import read_usable_specimens
from modelframes.sources.tables import FEATURES
from tests.support import assert_same_rows, collect_tuples
from tests.test_models import ROLES, make_features_df, make_blobs


def by_neighbors(
    train: np.ndarray, labels: np.ndarray, cases: np.ndarray
) -> np.ndarray:
    nearest = (
        np.square(cases[:, None] - train)
        .sum(axis=-1)
        .round(9)
        .argsort(axis=1, kind="stable")[:, :5]
    )
    classes = np.unique(labels)
    return classes[(labels[nearest][..., None] == classes).sum(axis=1).argmax(axis=1)]


def by_gaussians(
    train: np.ndarray, labels: np.ndarray, cases: np.ndarray
) -> np.ndarray:
    scores = []
    for class_vectors in (train[labels == label] for label in np.unique(labels)):
        variances = class_vectors.var(axis=0) + 1e-9 * train.var(axis=0).max()
        scores.append(
            np.log(len(class_vectors))
            - (
                np.log(variances)
                + (cases - class_vectors.mean(axis=0)) ** 2 / variances
            ).sum(1)
            / 2
        )
    return np.unique(labels)[np.argmax(scores, axis=0)]


def fold_scores(
    predict, vectors: np.ndarray, labels: np.ndarray, held_out_idx: int
) -> tuple[dict[str, float], float]:
    actual = np.delete(labels, held_out_idx)
    all_predictions = predict(np.delete(vectors, held_out_idx, axis=0), actual, vectors)
    predicted = np.delete(all_predictions, held_out_idx)
    is_actual, is_predicted = (
        y == np.union1d(actual, predicted)[:, None] for y in (actual, predicted)
    )
    n_correct = (is_actual & is_predicted).sum(axis=1)
    support = is_actual.sum(axis=1)
    n_predicted = is_predicted.sum(axis=1)
    train_scores = {
        "accuracy": np.mean(actual == predicted),
        "precision_macro": np.mean(n_correct / np.maximum(n_predicted, 1)),
        "recall_macro": np.mean(n_correct / np.maximum(support, 1)),
        "f1_macro": np.mean(2 * n_correct / (support + n_predicted)),
    }
    return train_scores, float(all_predictions[held_out_idx] == labels[held_out_idx])


@pytest.mark.parametrize(
    "family, predict",
    [(KNN, by_neighbors), (NAIVE_BAYES, by_gaussians)],
    ids=["knn", "bayes"],
)
@pytest.mark.parametrize("outlier", [9.0, 1e7])
def test_leave_one_out_scores_match_refits(spark, family, predict, outlier):
    blob_vectors, labels = make_blobs(150, seed=6)
    vectors = (
        (blob_vectors + np.random.default_rng(0).normal(scale=3, size=(150, 3)))
        .round(1)
        .tolist()
    )
    # Edge cases: a one-row class, a two-row class, more duplicate vectors than k neighbors, and an outlier.
    vectors += [
        [2.0, 2.0, 2.0],
        [7.0, 7.0, 7.0],
        [7.0, 7.5, 7.0],
        *[[2.0, 0.0, 10.5]] * 9,
        [outlier, 0.0, 10.0],
    ]
    labels += [50, 60, 60, *[0, -3, -3] * 3, 0]
    expected = []
    for held_out_idx in range(len(labels)):
        train_scores, test_score = fold_scores(
            predict, np.array(vectors), np.array(labels), held_out_idx
        )
        expected += [
            (held_out_idx, metric_name, score, test_score)
            for metric_name, score in train_scores.items()
        ]

    effects = family.left_out_effects(
        TrainingSet.of(make_features_df(spark, vectors, labels), ROLES)
    )
    assert effects.changes.where("n > 0").count() > 10
    assert_same_rows(
        collect_tuples(
            effects.scores(), "id", "metric_name", "train_score", "test_score"
        ),
        expected,
    )


def test_naive_bayes_rescores_few_rows_per_fold_regardless_of_table_size(spark):
    def mean_rescored_rows_per_fold(n_rows: int) -> float:
        effects_df = NAIVE_BAYES.left_out_effects(
            TrainingSet.of(make_features_df(spark, *make_blobs(n_rows, seed=1)), ROLES)
        ).rows
        slack, influence = np.array(collect_tuples(effects_df, "slack", "influence")).T
        return np.searchsorted(slack, influence, side="right").mean()

    assert (
        max(mean_rescored_rows_per_fold(2_000), mean_rescored_rows_per_fold(40_000))
        < 12
    )


def test_leave_one_out_overfitting_on_specimens_matches_refits(spark, data_dir, output):
    specimens_df = read_usable_specimens(spark, data_dir)
    ids, labels, *feature_values = map(
        np.array,
        zip(*collect_tuples(specimens_df, "specimen_id", "class_label", *FEATURES)),
    )
    result = leave_one_out_overfitting(spark, data_dir)
    actual_scores = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert len(actual_scores) == 2 * len(ids)
    for model_name, predict, step in (
        ("NaiveBayes", by_gaussians, 1),
        ("KNN", by_neighbors, 10),
    ):
        for held_out_idx in range(0, len(ids), step):
            train_scores, test_score = fold_scores(
                predict, np.column_stack(feature_values), labels, held_out_idx
            )
            expected = (
                train_scores["accuracy"],
                train_scores["f1_macro"],
                test_score,
                train_scores["accuracy"] - test_score,
            )
            assert actual_scores[model_name, ids[held_out_idx]] == pytest.approx(
                expected, abs=1e-9
            )

    specimens_df.limit(1).write.parquet(f"{output}/specimens.parquet")
    single_row_result = leave_one_out_overfitting(spark, output)
    assert single_row_result.isEmpty() and single_row_result.dtypes == result.dtypes
