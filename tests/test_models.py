"""Tests for the classifier families: holdout accuracy, parity with reference implementations, and persistence."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from modelframes.models import boosting, catalog, training_set
from modelframes.models.external import predict_with_model
from modelframes.models.training_set import TrainingSet
from modelframes.models.trees.bins import CellCounts
from modelframes.models.trees.votes import TreeSelection
from modelframes.operators.evaluation import confusion_cells
from modelframes.roles import Roles
from modelframes.session import create_local_df
from modelframes.sources.model_store import get_input_example, load_model, save_model
from modelframes.sources.output import OutputFolder
from tests.support import NAN, assert_same_rows, records, collect_tuples

ROLES = Roles("id", ("a", "b (cm)", "c.d"), "label")
SCHEMA = "id bigint, a double, `b (cm)` double, `c.d` double, label bigint, fold int"
CLASSES = np.array([-3, 0, 40])


def make_features_df(spark, vectors, labels):
    rows = [
        {
            "id": i,
            **dict(zip(ROLES.features, vector)),
            "label": label,
            "fold": i % 3 + 1,
        }
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return create_local_df(spark, rows, SCHEMA)


def make_blobs(n_rows, seed):
    """Generate three overlapping, imbalanced classes, randomizing every 50th label to add noise."""
    rng = np.random.default_rng(seed)
    class_idx = rng.choice(3, n_rows, p=[0.5, 0.35, 0.15])
    vectors = (
        np.array([[0, 0, 10], [4, 0, 11], [0, 4, 12]])[class_idx]
        + rng.normal(size=(n_rows, 3))
    ).round(2)
    class_idx[::50] = rng.choice(3, len(class_idx[::50]))
    return vectors.tolist(), CLASSES[class_idx].tolist()


@pytest.fixture(scope="module")
def train(spark):
    return make_features_df(spark, *make_blobs(900, seed=1))


@pytest.fixture(scope="module")
def data(train):
    return TrainingSet.of(train, ROLES, n_folds=3)


@pytest.fixture(scope="module")
def holdout(spark):
    return make_features_df(spark, *make_blobs(400, seed=2))


def collect_predictions(model, df):
    return collect_tuples(model.transform(df), "id", "prediction", "probabilities")


@pytest.mark.parametrize(
    "family", catalog.FAMILIES.values(), ids=list(catalog.FAMILIES)
)
def test_family_accuracy_edge_cases_and_save_load_round_trip(
    spark, train, data, holdout, output, family
):
    edge_df = make_features_df(
        spark,
        [
            [NAN, 0.0, 0.0],
            [None, 0.0, 0.0],
            [100.5, 9992.4, 3000.8],
            [1e200, -1e200, 0.0],
        ],
        [0] * 4,
    )
    df = holdout.union(edge_df.withColumn("id", F.col("id") + 1000))
    model = family.fit(data)
    *holdout_rows, with_nan, with_null, outlier, extreme_outlier = results = (
        collect_predictions(model, df)
    )

    assert (
        np.mean(
            [row[1] for row in holdout_rows] == np.array(make_blobs(400, seed=2)[1])
        )
        > 0.88
    )
    assert (
        np.mean([CLASSES[np.argmax(row[2])] == row[1] for row in holdout_rows]) > 0.95
    )
    assert with_nan[1:] == with_null[1:] == (None, None)
    for _, prediction, probabilities in [*holdout_rows, outlier, extreme_outlier]:
        assert (
            prediction in CLASSES
            and min(probabilities) >= 0
            and sum(probabilities) == pytest.approx(1)
        )

    folder = OutputFolder(spark, output)
    with folder.commit() as commit:
        save_model(commit, "run", model, get_input_example(train, ROLES))
    loaded_model = load_model(folder, "run")
    assert collect_predictions(loaded_model, df) == results
    with pytest.raises(ValueError, match=r"lacks columns.*c\.d"):
        loaded_model.transform(df.drop("c.d"))


@pytest.mark.parametrize(
    "family", catalog.FAMILIES.values(), ids=list(catalog.FAMILIES)
)
def test_family_handles_constant_features_and_single_class_fold(spark, family):
    df = make_features_df(spark, [[1.0, 1.0, 1.0]] * 9, [2, 5, 5, 5, 5, 5, 5, 5, 5])
    params = {"n_estimators": 9} if "n_estimators" in family.defaults else {}
    confusion_df = family.cross_validate(TrainingSet.of(df, ROLES, n_folds=3), [params])
    assert collect_tuples(confusion_df.groupBy("actual", "prediction").sum("n")) == [
        (2, 5, 1),
        (5, 5, 8),
    ]


@pytest.mark.parametrize(
    ("family", "candidates"),
    [
        (
            catalog.DECISION_TREE,
            [
                {},
                {"max_depth": 3},
                {"min_samples_split": 40},
                {"criterion": "entropy", "min_samples_leaf": 8},
            ],
        ),
        (
            catalog.RANDOM_FOREST,
            [
                {"n_estimators": 30},
                {"n_estimators": 3, "max_depth": 2},
                {"n_estimators": 7, "min_samples_leaf": 4},
            ],
        ),
        (
            catalog.GRADIENT_BOOSTING,
            [
                {"n_estimators": 2},
                {"n_estimators": 30},
                {"n_estimators": 4, "max_depth": 5, "learning_rate": 0.3},
            ],
        ),
        (catalog.SVM_RBF, [{"C": 0.1}, {"C": 10, "gamma": 1}]),
        (catalog.LOGISTIC_REGRESSION, [{"C": 0.01, "penalty": "l1"}, {"C": 10}]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_shared_scan_cross_validation_matches_separate_fits(
    train, data, family, candidates
):
    cells = collect_tuples(
        family.cross_validate(data, candidates).where("fold = 2"),
        "candidate_no",
        "actual",
        "prediction",
        "n",
    )
    for candidate_no, params in enumerate(candidates, 1):
        model = family.fit(TrainingSet.of(train.where("fold != 2"), ROLES), params)
        expected = collect_tuples(
            confusion_cells(model.transform(train.where("fold = 2")), actual="label")
        )
        assert [cell[1:] for cell in cells if cell[0] == candidate_no] == expected


def test_rejects_unknown_parameters_and_empty_input(train, data):
    with pytest.raises(ValueError, match="no parameters"):
        catalog.KNN.fit(data, {"depth": 3})
    with pytest.raises(ValueError, match="at least one row"):
        TrainingSet.of(train.limit(0), ROLES)


def test_partial_sums_are_merged_in_stages(spark, monkeypatch):
    monkeypatch.setattr(training_set, "_MERGE_FAN_IN", 3)
    with training_set.cached_batches(spark.range(1_000, numPartitions=20)) as batches:
        total, count = training_set.sum_over_batches(
            batches, [1, 1], lambda batch: [batch["id"].to_numpy().sum(), len(batch)]
        )
    assert (total[0], count[0]) == (499_500, 1_000)


def test_large_partial_sums_are_merged_before_collect(spark, collected_bytes):
    with training_set.cached_batches(spark.range(5, numPartitions=8)) as batches:
        (total,) = training_set.sum_over_batches(
            batches, [100_000], lambda batch: [len(batch)]
        )
    assert set(total) == {5} and sum(collected_bytes) < 1.1 * total.nbytes


def test_forest_predictions_match_across_training_and_scoring_strategies(data, holdout):
    params = {"n_estimators": 8}
    forest = catalog.RANDOM_FOREST.fit(data, params)
    small_subtree_forest = replace(
        catalog.RANDOM_FOREST, branch_values=40 * len(CLASSES)
    ).fit(data, params)
    assert len(small_subtree_forest.crown) > 5 * len(forest.crown)
    assert collect_predictions(small_subtree_forest, holdout) == collect_predictions(
        forest, holdout
    )

    selections = [
        TreeSelection(range(8)),
        TreeSelection(range(2, 5), max_depth=2),
        TreeSelection(range(8), min_samples_split=15),
    ]
    sharded_forest = replace(
        small_subtree_forest, broadcast_bytes=small_subtree_forest.branch_bytes - 1
    )
    broadcast_scores, shuffle_scores, sharded_scores = (
        collect_tuples(
            model.score_selections(data.rows, selections),
            "id",
            "setting_no",
            "probabilities",
        )
        for model in (
            forest,
            replace(small_subtree_forest, broadcast_bytes=0),
            sharded_forest,
        )
    )
    assert_same_rows(shuffle_scores, broadcast_scores)
    assert_same_rows(sharded_scores, broadcast_scores)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_decision_tree_matches_exhaustive_split_search(spark, criterion):
    vectors, labels = map(np.array, make_blobs(600, seed=3))
    vectors = (vectors * 2).round()

    def weighted_impurity(rows):
        probs = np.unique(labels[rows], return_counts=True)[1] / len(rows)
        return len(rows) * (
            1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
        )

    def fit_predict(rows, depth):
        splits = [
            (rows[values <= threshold], rows[values > threshold])
            for values in vectors[rows].T
            for threshold in np.unique(values)
        ]
        valid_splits = [split for split in splits if min(map(len, split)) >= 25]
        if depth == 0 or not valid_splits:
            return [
                (row, (labels[rows, None] == CLASSES).mean(axis=0).tolist())
                for row in rows.tolist()
            ]
        return [
            prediction
            for child in min(
                valid_splits, key=lambda split: sum(map(weighted_impurity, split))
            )
            for prediction in fit_predict(child, depth - 1)
        ]

    df = make_features_df(spark, vectors.tolist(), labels.tolist())
    tree = catalog.DECISION_TREE.fit(
        TrainingSet.of(df, ROLES),
        {"criterion": criterion, "max_depth": 3, "min_samples_leaf": 25},
    )
    assert_same_rows(
        collect_tuples(tree.transform(df), "id", "probabilities"),
        fit_predict(np.arange(600), 3),
    )


@pytest.mark.parametrize(
    "family",
    [catalog.DECISION_TREE, catalog.RANDOM_FOREST],
    ids=lambda family: family.name,
)
def test_tree_models_learn_rare_separable_class(spark, family):
    uniform_cols = [
        F.pmod(F.xxhash64("id", F.lit(name)), 2**30) / 2**30 for name in ROLES.features
    ]
    df = spark.range(50_000).withColumns(dict(zip(ROLES.features, uniform_cols)))
    df = df.withColumn("label", (F.col("a") > 0.995).cast("bigint"))
    model = family.fit(
        TrainingSet.of(df, ROLES),
        {"n_estimators": 9} if "n_estimators" in family.defaults else {},
    )
    (*majority, _), (*minority, n_minority) = collect_tuples(
        confusion_cells(model.transform(df), actual="label")
    )
    assert (majority, minority) == ([0, 0], [1, 1]) and n_minority > 200


def test_higher_max_bins_resolves_finer_class_boundaries(spark):
    df = make_features_df(
        spark,
        [[float(i), 0.0, 0.0] for i in range(200)],
        [i // 20 % 2 for i in range(200)],
    )
    unrefined = replace(catalog.DECISION_TREE, refine_leaves=False)
    coarse, fine = (
        replace(unrefined, max_bins=n).fit(TrainingSet.of(df, ROLES)) for n in (4, 256)
    )
    assert [
        model.transform(df).where("prediction != label").isEmpty()
        for model in (coarse, fine)
    ] == [False, True]


def test_batched_forest_training_matches_unbatched(data):
    candidates = [{"n_estimators": 5}, {"n_estimators": 2, "min_samples_leaf": 4}]
    batched_df = replace(catalog.RANDOM_FOREST, wave_cells=4 * 900).cross_validate(
        data, candidates
    )
    assert collect_tuples(batched_df) == collect_tuples(
        catalog.RANDOM_FOREST.cross_validate(data, candidates)
    )


def test_boosting_matches_sequential_reference(spark):
    vectors, labels = map(np.array, make_blobs(600, seed=7))
    vectors, y_one_hot = (vectors * 2).round(), labels[:, None] == CLASSES

    def build_leaves(rows, residuals, depth):
        splits = [
            (rows[values <= threshold], rows[values > threshold])
            for values in vectors[rows].T
            for threshold in np.unique(values)
        ]
        valid_splits = [split for split in splits if min(map(len, split)) >= 30]
        if depth == 0 or not valid_splits:
            return [rows]
        best_split = max(
            valid_splits,
            key=lambda split: sum(
                (residuals[child].sum(axis=0) ** 2).sum() / len(child)
                for child in split
            ),
        )
        return [
            leaf
            for child in best_split
            for leaf in build_leaves(child, residuals, depth - 1)
        ]

    def softmax(margins):
        return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)

    margins = np.tile(np.log(y_one_hot.mean(axis=0)), (600, 1))
    for _ in range(6):
        probs = softmax(margins)
        for leaf in build_leaves(np.arange(600), y_one_hot - probs, 3):
            margins[leaf] += (
                0.3
                * 2
                / 3
                * (y_one_hot - probs)[leaf].sum(axis=0)
                / ((probs * (1 - probs))[leaf].sum(axis=0) + 1)
            )

    df = make_features_df(spark, vectors.tolist(), labels.tolist())
    params = {"n_estimators": 6, "learning_rate": 0.3, "min_samples_leaf": 30}
    actual = collect_predictions(
        catalog.GRADIENT_BOOSTING.fit(TrainingSet.of(df, ROLES), params), df
    )
    assert np.array([row[2] for row in actual]) == pytest.approx(
        softmax(margins), abs=1e-4
    )


def test_boosting_training_loss_decreases_with_more_stages(train, data):
    model = catalog.GRADIENT_BOOSTING.fit(data, {"n_estimators": 60})
    class_indices = np.searchsorted(CLASSES, make_blobs(900, seed=1)[1])
    losses = []
    for n_stages in (1, 2, 10, 24, 30, 60):
        truncated = replace(model, leaf_values=model.leaf_values[:n_stages])
        losses.append(
            -np.mean(
                [
                    np.log(row[2][idx])
                    for row, idx in zip(
                        collect_predictions(truncated, train), class_indices
                    )
                ]
            )
        )
    assert losses == sorted(losses, reverse=True)
    assert losses[-1] < 0.15


def test_data_parallel_boosting_search_matches_candidate_parallel(data, monkeypatch):
    candidates = [
        {"n_estimators": 3},
        {"n_estimators": 6},
        {"n_estimators": 4, "max_depth": 5, "min_samples_leaf": 9},
    ]
    candidate_parallel_df = catalog.GRADIENT_BOOSTING.cross_validate(
        data, candidates, with_train=True
    )
    monkeypatch.setattr("modelframes.models.trees.margins._LEVELS_PER_UPDATE", 5)
    monkeypatch.setattr(boosting, "_VALUES_PER_SCAN", 1)
    data_parallel_df = replace(
        catalog.GRADIENT_BOOSTING, small_fold_values=0
    ).cross_validate(data, candidates, with_train=True)
    assert collect_tuples(data_parallel_df) == collect_tuples(candidate_parallel_df)


def test_duplicate_rows_aggregate_into_one_cell_and_keep_bootstrap_weight(spark):
    df = make_features_df(
        spark,
        [[0.0, 0.0, 0.0]] * 2_000 + [[1.0, 1.0, 1.0]] * 20,
        [0] * 1_500 + [40] * 520,
    )
    data = TrainingSet.of(df, ROLES)
    assert collect_tuples(CellCounts.of(data, [0]).cells, "n_train") == [
        (20,),
        (500,),
        (1_500,),
    ]

    forest = catalog.RANDOM_FOREST.fit(data, {"n_estimators": 400})
    bootstrap_counts = forest.crown["counts"][forest.crown["depth"] == 1].reshape(
        400, 4
    )[:, [0, 1, 3]]
    assert bootstrap_counts.mean(axis=0) == pytest.approx([1_500, 500, 20], rel=0.03)
    assert bootstrap_counts.var(axis=0) == pytest.approx([1_500, 500, 20], rel=0.2)


def test_rbf_svm_outperforms_linear_svm_on_concentric_classes(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 3))
    df = make_features_df(
        spark,
        vectors.tolist(),
        (np.linalg.norm(vectors, axis=1) > 1.5).astype(int).tolist(),
    )
    data = TrainingSet.of(df.where("fold != 1"), ROLES)
    test_df = df.where("fold = 1")
    rbf_correct, linear_correct = (
        family.fit(data).transform(test_df).where("prediction = label").count()
        for family in (catalog.SVM_RBF, catalog.SVM_LINEAR)
    )
    assert rbf_correct > 0.9 * 200 > 0.7 * 200 > linear_correct


def test_svm_limits_are_configurable_and_non_convergence_is_logged(data, caplog):
    assert catalog.SVM_RBF.fit(data, {"n_frequencies": 7}).frequencies.shape == (3, 7)
    assert "converged" not in caplog.text
    catalog.SVM_LINEAR.fit(data, {"max_iter": 2})
    assert "has not converged in 2 iterations" in caplog.text


def test_linear_svm_matches_mllib_hinge_objective(data):
    vectors, labels = map(np.array, make_blobs(900, seed=1))
    signs = np.where(labels == CLASSES[0], 1, -1)

    def objective(weights, intercept):
        return (
            weights @ weights / 2
            + np.maximum(1 - signs * (vectors @ weights + intercept), 0).sum()
        )

    binary_df = data.rows.select(
        array_to_vector(F.col("feature_vector")).alias("features"),
        F.expr("double(class_no = 0) AS label"),
    )
    mllib_model = LinearSVC(regParam=1 / 900, standardization=False).fit(
        binary_df.coalesce(1)
    )
    model = catalog.SVM_LINEAR.fit(data)
    weights = model.weights[0, :-1]
    intercept = model.weights[0, -1]
    assert objective(weights, intercept - weights @ model.center) < 1.005 * objective(
        mllib_model.coefficients.toArray(), mllib_model.intercept
    )


@pytest.mark.parametrize(
    "params",
    [{}, {"C": 0.02, "penalty": "l1"}, {"C": 0.1, "penalty": "elasticnet"}],
    ids=str,
)
def test_logistic_regression_newton_solver_matches_mllib(data, holdout, params):
    newton_model = catalog.LOGISTIC_REGRESSION.fit(data, params)
    mllib_model = catalog.LOGISTIC_REGRESSION.fit(data, {**params, "solver": "lbfgs"})
    assert_same_rows(
        *(
            collect_tuples(model.transform(holdout), "id", "probabilities")
            for model in (newton_model, mllib_model)
        ),
        tolerance=1e-3,
    )


def test_naive_bayes_leave_one_out_matches_refitting(spark):
    vectors, labels = make_blobs(60, seed=6)
    # Edge cases: a one-row class, a two-row class, and an outlier that dominates a feature's variance.
    vectors += [[2.0, 2.0, 2.0], [7.0, 7.0, 7.0], [7.0, 7.5, 7.0], [1e12, 0.0, 10.0]]
    labels += [50, 60, 60, 0]
    actual = records(
        catalog.NAIVE_BAYES.leave_one_out(
            TrainingSet.of(make_features_df(spark, vectors, labels), ROLES)
        ),
        "id",
    )

    for row, vector in zip(actual, vectors, strict=True):
        train_vectors = np.delete(vectors, row["id"], axis=0)
        train_labels = np.delete(labels, row["id"])
        scores = {}
        for label in np.unique(train_labels):
            class_vectors = train_vectors[train_labels == label]
            variances = (
                class_vectors.var(axis=0) + 1e-9 * train_vectors.var(axis=0).max()
            )
            scores[label] = (
                np.log(len(class_vectors))
                - (
                    np.log(variances)
                    + (vector - class_vectors.mean(axis=0)) ** 2 / variances
                ).sum()
                / 2
            )
        assert row["prediction"] == max(scores, key=scores.get)
        assert max(row["probabilities"]) == pytest.approx(
            1 / np.exp(np.array([*scores.values()]) - max(scores.values())).sum()
        )


def test_external_model_only_receives_rows_without_missing_features(spark):
    class SignClassifier:
        def predict(self, batch):
            assert list(batch.columns) == ["a", "c.d"] and not batch.isna().any(
                axis=None
            )
            return np.where(batch["a"] + batch["c.d"] > 0, "plus", "minus")

    df = make_features_df(
        spark,
        [[NAN, 0.0, 1.0], [1.0, None, 1.0], [1.0, 1.0, None], [-3.0, 0.0, 1.0]],
        [2**60 + 1] * 4,
    )
    for partitioned_df in (df.coalesce(1), df.repartition(4)):
        predictions_df = predict_with_model(
            partitioned_df, SignClassifier(), ["a", "c.d"], "string"
        )
        assert collect_tuples(predictions_df, "id", "prediction") == [
            (0, None),
            (1, "plus"),
            (2, None),
            (3, "minus"),
        ]
        assert predictions_df.first().label == 2**60 + 1
