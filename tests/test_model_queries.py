"""Tests for model-fitting queries with no SQL equivalent, using holdout accuracy or brute-force references."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from modelframes.models.catalog import FAMILIES
from modelframes.operators.csv_lines import parse_label_line, parse_lines
from modelframes.queries import classifiers, deployment, selection, serving
from modelframes.queries.shared import read_task_uploads
from modelframes.session import union_all
from modelframes.sources.tables import FEATURE_HEADERS, FEATURES
from tests.support import records, collect_tuples

SLOW = pytest.mark.slow
RANK_CHECK = "score_rank == mean_score.rank(method='min', ascending=False)"
GRID_IS_BEST_CHECK = "search_type == 'random' or cv_score == best_of_family"
DISCORDANT_PAIRS_CHECK = "abs((challenger_accuracy - champion_accuracy) * test_samples - (challenger_only - champion_only)) < 1e-6"


def read_usable(data_dir):
    specimens = pd.read_parquet(f"{data_dir}/specimens.parquet").dropna(
        subset=[*FEATURES, "class_label"]
    )
    return specimens.astype({"class_label": int}).sort_values("specimen_id")


@pytest.fixture(scope="module")
def usable(data_dir):
    return read_usable(data_dir)


@pytest.fixture(scope="module")
def train(usable):
    return usable[usable.source_set == "train"]


@pytest.fixture(scope="module")
def held_out(usable):
    return usable[usable.source_set == "test"]


def vectors(pdf):
    return pdf[list(FEATURES)].to_numpy()


def squared_distances(queries, points):
    return ((vectors(queries)[:, None] - vectors(points)) ** 2).sum(axis=2).round(9)


def assert_columns(df, schema):
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def reference_logistic_probabilities(x_train, x_test, y_one_hot):
    """Fit a reference logistic regression with C=1 and return the class probabilities for `x_test`."""

    def build_design_matrix(x):
        return np.column_stack([x - x_train.mean(axis=0), np.ones(len(x))])

    def predict_proba(x, weights):
        exp_logits = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    x = build_design_matrix(x_train)
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    weights, preconditioner = np.zeros((x.shape[1], y_one_hot.shape[1])), np.linalg.inv(
        x.T @ x / 2 + penalty
    )
    for _ in range(20_000):
        weights -= preconditioner @ (
            x.T @ (predict_proba(x, weights) - y_one_hot) + penalty @ weights
        )
    return predict_proba(build_design_matrix(x_test), weights)


def majority_vote(labels):
    return min(Counter(labels).items(), key=lambda vote: (-vote[1], vote[0]))[0]


@pytest.mark.parametrize(
    ("query", "floor"),
    [
        (classifiers.random_forest, 0.93),
        (classifiers.decision_tree, 0.89),
        (classifiers.gradient_boosting, 0.93),
        (classifiers.svm_linear, 0.93),
        (classifiers.svm_rbf, 0.93),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_classifier_meets_minimum_accuracy_on_large_test_set(
    spark, data_dir, query, floor
):
    large_data_dir = data_dir.replace("sf0.001", "sf0.01")
    test_set = read_usable(large_data_dir).query("source_set == 'test'")
    result_df = query(spark, large_data_dir)
    assert_columns(
        result_df,
        "specimen_id bigint, class_label bigint, prediction bigint, probabilities array<double>",
    )
    actual = result_df.toPandas().sort_values("specimen_id")
    assert list(actual.specimen_id) == list(test_set.specimen_id) and len(actual) > 1000
    assert (
        np.mean(actual.prediction.to_numpy() == test_set.class_label.to_numpy())
        >= floor
    )
    assert np.stack(actual.probabilities).sum(axis=1) == pytest.approx(1)


def test_holdout_report_covers_20_percent_of_rows(spark, data_dir, usable):
    report = {
        row["entry"]: row
        for row in records(classifiers.holdout_report(spark, data_dir))
    }
    assert report["accuracy"]["f1_score"] > 0.85 and report["accuracy"][
        "support"
    ] == math.ceil(len(usable) / 5)


def test_training_job_accuracy_matches_its_predictions(spark, data_dir, usable):
    result = classifiers.train_and_log_model(spark, data_dir).toPandas()
    test_split = result[result.split == "test"]
    assert sorted(result.specimen_id) == list(
        usable.specimen_id
    ) and result.prediction.count() == len(test_split)
    assert set(result.accuracy) == {
        np.mean(test_split.prediction == test_split.class_label)
    }


def test_leave_one_out_mean_and_std_match_per_row_results(spark, data_dir, usable):
    correct = selection.leave_one_out_naive_bayes(spark, data_dir).toPandas().correct
    comparison = (
        selection.cv_comparison(spark, data_dir).toPandas().set_index("cv_strategy")
    )
    assert (
        len(correct) == len(usable)
        and len(comparison) == 4
        and comparison.accuracy_mean.min() >= 0.88
    )
    actual = comparison.loc["LeaveOneOut", ["accuracy_mean", "accuracy_std"]]
    assert list(actual) == pytest.approx([correct.mean(), correct.std(ddof=0)])


def test_model_saved_with_preprocessing_predicts_class_names_for_raw_rows(
    spark, data_dir
):
    species = pd.read_parquet(f"{data_dir}/species.parquet")
    rows = (
        pd.read_parquet(f"{data_dir}/specimens.parquet")
        .merge(species, how="left")
        .sort_values("specimen_id")
    )
    labeled = rows.query("source_set == 'train'").dropna(subset="class_name")
    raw = rows.query("source_set == 'test'")
    means = labeled[list(FEATURES)].mean()
    y_one_hot = pd.get_dummies(labeled.class_name)
    stddevs = vectors(labeled.fillna(means)).std(axis=0)
    scaled = [vectors(split.fillna(means)) / stddevs for split in (labeled, raw)]
    expected = reference_logistic_probabilities(*scaled, y_one_hot.to_numpy())

    actual = (
        deployment.train_with_preprocessing(spark, data_dir)
        .toPandas()
        .sort_values("specimen_id")
    )
    assert np.stack(actual.probabilities) == pytest.approx(expected, abs=1e-4)
    assert list(actual.predicted_class) == list(
        y_one_hot.columns[expected.argmax(axis=1)]
    )
    assert list(actual.n_imputed) == list(np.isnan(vectors(raw)).sum(axis=1))


def test_registered_forest_scores_all_valid_lines_and_requests(spark, data_dir):
    result_df = deployment.predict_with_trained_model(spark, data_dir)
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    key_ddl = "source string, source_id bigint, row_no int, model_version int"
    assert_columns(
        result_df,
        f"{key_ddl}, {feature_ddl}, prediction bigint, predicted_class string",
    )
    actual = result_df.toPandas()
    versions = pd.read_parquet(f"{data_dir}/model_versions.parquet").query(
        "model_name == 'bloom-sorter'"
    )
    assert set(actual.model_version) == {versions.model_version.max() + 1}
    class_names = (
        pd.read_parquet(f"{data_dir}/species.parquet")
        .set_index("class_label")
        .class_name
    )
    assert list(actual.predicted_class) == list(class_names[actual.prediction])

    lines_df = parse_lines(
        read_task_uploads(spark, data_dir).lines, FEATURE_HEADERS, parse_label_line()
    )
    valid_lines = (
        lines_df.where("problem IS NULL")
        .withColumnRenamed("batch_id", "source_id")
        .toPandas()
    )
    joined = valid_lines.merge(
        actual[actual.source == "file"],
        on=["source_id", "row_no", *FEATURES],
        how="outer",
    )
    assert len(joined) == joined.prediction.count() == len(valid_lines)
    assert joined.dropna(subset="actual").eval("actual == prediction").mean() >= 0.9
    parsers = (
        serving.parse_single_requests,
        serving.parse_batch_requests,
        serving.parse_feature_lines,
    )
    valid_requests_df = union_all(parse(spark, data_dir) for parse in parsers).where(
        "status = 'ok'"
    )
    assert collect_tuples(
        result_df.where("source = 'request'"), "source_id", *FEATURES
    ) == collect_tuples(valid_requests_df, "request_id", *FEATURES)


def test_logistic_regression_matches_gradient_descent_reference(
    spark, data_dir, train, held_out
):
    expected = reference_logistic_probabilities(
        vectors(train), vectors(held_out), pd.get_dummies(train.class_label).to_numpy()
    )
    actual = (
        classifiers.logistic_regression(spark, data_dir)
        .toPandas()
        .sort_values("specimen_id")
    )
    assert np.stack(actual.probabilities) == pytest.approx(expected, abs=1e-4)


def test_knn_queries_match_brute_force(spark, data_dir, usable, train, held_out):
    def brute_force_knn(distances, points):
        nearest = distances.argsort(axis=1, kind="stable")[:, :5]
        return [
            (
                list(points.specimen_id.iloc[idx]),
                majority_vote(points.class_label.iloc[idx]),
            )
            for idx in nearest
        ]

    def run_query(query):
        return [
            (row["neighbor_ids"], row["prediction"])
            for row in records(query(spark, data_dir), "specimen_id")
        ]

    distances = squared_distances(held_out, train)
    assert run_query(classifiers.knn) == brute_force_knn(distances, train)
    loo_distances = squared_distances(usable, usable) + np.diag(
        np.full(len(usable), np.inf)
    )
    assert run_query(selection.leave_one_out_knn) == brute_force_knn(
        loo_distances, usable
    )

    approx_rows = records(classifiers.knn_approx(spark, data_dir), "specimen_id")
    neighbor_indices = np.searchsorted(
        train.specimen_id, [row["neighbor_ids"] for row in approx_rows]
    )
    true_distances = np.take_along_axis(distances, neighbor_indices, axis=1) ** 0.5
    assert np.array([row["distances"] for row in approx_rows]) == pytest.approx(
        true_distances
    )
    assert np.mean(true_distances <= np.sort(distances)[:, [4]] ** 0.5 + 1e-9) >= 0.9


def test_compare_models_evaluates_all_families_on_same_holdout(spark, data_dir, usable):
    comparison = selection.compare_models(spark, data_dir).toPandas()
    assert list(comparison.model_name) == list(FAMILIES)
    assert set(comparison.test_samples) == {math.ceil(len(usable) / 5)}
    assert comparison[["accuracy", "cv_accuracy"]].min(axis=None) >= 0.8
    assert list(comparison.index[comparison.is_best]) == [comparison.accuracy.idxmax()]


def test_unpruned_tree_train_score_exceeds_test_score_in_every_fold(spark, data_dir):
    folds = records(
        selection.cross_validate(spark, data_dir).where("metric_name = 'accuracy'")
    )
    assert len(folds) == 5
    assert all(row["train_score"] > row["test_score"] > 0.8 for row in folds)


def test_random_search_selects_best_of_ten_distinct_candidates(spark, data_dir):
    candidates = selection.random_search(spark, data_dir).toPandas()
    assert candidates.params.nunique() == len(candidates) == 10
    assert (
        candidates.mean_score[candidates.is_best].item()
        == candidates.mean_score.max()
        > 0.88
    )
