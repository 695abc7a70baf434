"""Tests for leaf refinement: trees split within a bin when bin edges cannot separate the classes."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from modelframes.models.catalog import DECISION_TREE, RANDOM_FOREST
from modelframes.models.training_set import ALL_ROWS, TrainingSet
from modelframes.models.trees.bins import CellCounts, bin_vectors
from tests.test_models import ROLES, make_features_df, collect_predictions


def make_collinear_table(spark, values, labels):
    return make_features_df(
        spark,
        [[float(value), 0.0, 1.0] for value in values],
        [int(label) for label in labels],
    )


def count_misclassified(model, df) -> int:
    return model.transform(df).where("prediction != label").count()


@pytest.mark.parametrize(
    "family", [DECISION_TREE, RANDOM_FOREST], ids=lambda family: family.name
)
def test_separates_alternating_classes_within_one_bin(spark, family):
    def make_labels(values):
        return ((values > 1_100) & (values < 1_160) & (values // 10 % 2 == 0)) | (
            np.abs(values - 2_000) > 1_500
        )

    train_values = np.arange(4_000) + 0.5
    test_values = np.arange(1_085, 1_185, 10)
    train_df = make_collinear_table(spark, train_values, make_labels(train_values))
    coarse_family = replace(family, max_bins=8)
    training_set = TrainingSet.of(train_df, ROLES)
    test_df = make_collinear_table(spark, test_values, make_labels(test_values))
    assert (
        len(
            np.unique(
                bin_vectors(
                    test_values[:, None],
                    CellCounts.of(training_set, [ALL_ROWS], 8).edges[ALL_ROWS][:1],
                )
            )
        )
        == 1
    )

    assert (
        count_misclassified(coarse_family.fit(training_set), train_df.union(test_df))
        == 0
    )
    assert (
        count_misclassified(
            replace(coarse_family, refine_leaves=False).fit(training_set), test_df
        )
        == 3
    )


def test_splits_adjacent_doubles_despite_outliers_but_not_identical_values(spark):
    values = [-1e150, *(1 + np.arange(12) * 2.0**-52), 7.0, 7.0, 7.0, 1e150]
    df = make_collinear_table(spark, values, [1, *[0, 1] * 6, 0, 0, 1, 1])
    predictions = collect_predictions(
        replace(DECISION_TREE, max_bins=2).fit(TrainingSet.of(df, ROLES)), df
    )
    assert [probabilities[1] for *_, probabilities in predictions] == pytest.approx(
        [1, *[0, 1] * 6, *[1 / 3] * 3, 1]
    )


@pytest.mark.parametrize(
    "params", [{}, {"min_samples_leaf": 6, "max_depth": 6}], ids=["pure", "limited"]
)
def test_scan_based_refinement_of_oversized_cell_matches_in_task_refinement(
    spark, params
):
    vectors = np.random.default_rng(8).normal(size=(1_500, 3))
    df = make_features_df(
        spark,
        vectors.tolist(),
        (np.sin(4 * vectors).sum(axis=1) > 0).astype(int).tolist(),
    )
    training_set = TrainingSet.of(df.where("fold > 1"), ROLES)
    family = replace(RANDOM_FOREST, max_bins=2)
    families = family, replace(family, branch_values=60)
    in_task_model, scan_model = (
        variant.fit(training_set, {"n_estimators": 3, **params}) for variant in families
    )
    assert len(scan_model.crown) > 3 * 2**4
    assert collect_predictions(scan_model, df) == collect_predictions(in_task_model, df)


def test_rejects_max_depth_above_limit(spark):
    with pytest.raises(ValueError, match="must not exceed 30"):
        DECISION_TREE.fit(
            TrainingSet.of(make_collinear_table(spark, [1], [0]), ROLES),
            {"max_depth": 31},
        )
