"""Queries that fit each classifier family on the training specimens and score the test specimens."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL
from modelframes.functions.columns import finite_or_null, most_frequent
from modelframes.models import catalog
from modelframes.models.base import Classifier, ModelFamily
from modelframes.models.external import predict_with_model
from modelframes.models.training_set import TrainingSet
from modelframes.operators import evaluation
from modelframes.operators.csv_lines import parse_lines
from modelframes.operators.inverted_file import with_approximate_neighbors
from modelframes.operators.relational import with_class_names
from modelframes.operators.splitting import stratified_split
from modelframes.plans.training import fit_and_save, train_and_log
from modelframes.queries.shared import (
    CLEAN_SPECIMENS_CTE,
    CSV_LINES_CTE,
    naive_bayes_sql,
    per_feature,
    read_task_uploads,
    read_usable_specimens,
)
from modelframes.session import new_scratch_path, repartition_small_scan
from modelframes.sources.model_store import load_model
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import (
    FEATURE_HEADERS,
    FEATURES,
    SPECIMEN_ROLES,
    read_table,
)

_TRAINING_ROWS_SQL = "(SELECT *, 0 AS fit FROM usable WHERE source_set = 'train')"
_TEST_ROWS_SQL = "(SELECT *, 0 AS fit FROM usable WHERE source_set = 'test')"


def _fit_classifier(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> Classifier:
    return family.fit(
        TrainingSet.of(read_usable_specimens(spark, data_dir, "train"), SPECIMEN_ROLES)
    )


def _score_test_set(spark: SparkSession, data_dir: str, model: Classifier) -> DataFrame:
    test_df = repartition_small_scan(
        read_usable_specimens(spark, data_dir, "test"), "specimen_id"
    )
    return model.transform(test_df).withColumn("confidence", evaluation.confidence())


def _fit_and_predict(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    scored = _score_test_set(spark, data_dir, _fit_classifier(spark, data_dir, family))
    return scored.select("specimen_id", "class_label", "prediction", "probabilities")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on a stratified split and return the classification report for the holdout set."""
    split_df = stratified_split(
        read_usable_specimens(spark, data_dir), "specimen_id", "class_label"
    )
    model = catalog.NAIVE_BAYES.fit(
        TrainingSet.of(split_df.where("split = 'train'"), SPECIMEN_ROLES)
    )
    cells = evaluation.confusion_cells(
        model.transform(split_df.where("split = 'test'")), actual="class_label"
    )
    return evaluation.with_report_class_names(
        evaluation.classification_report(cells), read_table(spark, data_dir, "species")
    )


def train_and_log_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic training job and return each specimen used with its split, prediction and the run metrics."""
    result = train_and_log(
        read_table(spark, data_dir, "specimens"),
        SPECIMEN_ROLES,
        new_scratch_path(spark, "training"),
    )
    metrics = result.run.metrics
    sample_counts = {
        name: F.lit(metrics[name]).cast("bigint")
        for name in ("total_samples", "training_samples", "test_samples")
    }
    return result.rows.withColumns(
        {**sample_counts, "accuracy": F.lit(metrics["accuracy"])}
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest of 100 fully grown trees fitted on bootstrap samples."""
    return _fit_and_predict(spark, data_dir, catalog.RANDOM_FOREST)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a fully grown decision tree split by Gini impurity."""
    return _fit_and_predict(spark, data_dir, catalog.DECISION_TREE)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with gradient-boosted trees (100 stages, depth 3)."""
    return _fit_and_predict(spark, data_dir, catalog.GRADIENT_BOOSTING)


def svm_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a linear SVM with calibrated probabilities."""
    return _fit_and_predict(spark, data_dir, catalog.SVM_LINEAR)


def svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with an SVM that uses an approximate RBF kernel and calibrated probabilities."""
    return _fit_and_predict(spark, data_dir, catalog.SVM_RBF)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with L2-regularized multinomial logistic regression on unscaled features."""
    scored = _score_test_set(
        spark, data_dir, _fit_classifier(spark, data_dir, catalog.LOGISTIC_REGRESSION)
    )
    return scored.select(
        "specimen_id", "class_label", "prediction", "confidence", "probabilities"
    )


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with Gaussian naive Bayes, adding the predicted class's name and posterior probability."""
    scored = _score_test_set(
        spark, data_dir, _fit_classifier(spark, data_dir, catalog.NAIVE_BAYES)
    )
    enriched = with_class_names(
        scored, read_table(spark, data_dir, "species"), "prediction", "predicted_class"
    )
    return enriched.select(
        "specimen_id",
        "class_label",
        "prediction",
        "predicted_class",
        "confidence",
        "probabilities",
    )


NAIVE_BAYES_PREDICTIONS_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE},
    scored AS ({naive_bayes_sql(_TRAINING_ROWS_SQL, _TEST_ROWS_SQL, "specimen_id")})
    SELECT specimen_id, usable.class_label, prediction, class_name AS predicted_class, confidence, probabilities
    FROM scored JOIN usable USING (specimen_id) LEFT JOIN species ON species.class_label = prediction"""


def predict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class name and confidence for every specimen, labeled or not. Both are null if a feature is missing."""
    scored = _fit_classifier(spark, data_dir, catalog.NAIVE_BAYES).transform(
        read_table(spark, data_dir, "specimens")
    )
    enriched = with_class_names(
        scored, read_table(spark, data_dir, "species"), "prediction", "predicted_class"
    )
    return enriched.select(
        "specimen_id",
        "prediction",
        "predicted_class",
        evaluation.confidence().alias("prediction_confidence"),
    )


PREDICTION_CONFIDENCE_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}, measured AS (SELECT *, 0 AS fit FROM clean WHERE {per_feature("{f}", " + ")} IS NOT NULL),
    scored AS ({naive_bayes_sql(_TRAINING_ROWS_SQL, "measured", "specimen_id")})
    SELECT specimen_id, prediction, class_name AS predicted_class, confidence AS prediction_confidence
    FROM specimens LEFT JOIN scored USING (specimen_id) LEFT JOIN species ON species.class_label = prediction"""


def knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with exact k-nearest neighbors (k=5)."""
    scored = _score_test_set(
        spark, data_dir, _fit_classifier(spark, data_dir, catalog.KNN)
    )
    neighbor_ids = F.col("neighbors.id").alias("neighbor_ids")
    return scored.select(
        "specimen_id", "class_label", neighbor_ids, "prediction", "confidence"
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with approximate k-nearest neighbors (k=5), probing fewer cells than the exact search."""
    model = replace(_fit_classifier(spark, data_dir, catalog.KNN), reach=0.5)
    return _score_test_set(spark, data_dir, model).select(
        "specimen_id",
        "class_label",
        F.col("neighbors.id").alias("neighbor_ids"),
        F.transform(
            "neighbors.distance", lambda squared_distance: F.sqrt(squared_distance)
        ).alias("distances"),
        "prediction",
    )


def classify_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every finite embedding, labeled or not, by a vote of its five approximate nearest neighbors.

    Neighbors are drawn from the other labeled embeddings of the same dimension.
    """
    is_finite = F.forall(
        "embedding", lambda value: finite_or_null(value).isNotNull()
    ) & (F.size("embedding") > 0)
    embeddings = read_table(spark, data_dir, "embeddings").where(is_finite)
    vectors = embeddings.selectExpr(
        "vec_id AS id",
        "bigint(label) AS label",
        f"CAST(embedding AS array<double>) AS {VECTOR_COL}",
    )
    return with_approximate_neighbors(vectors, k=5).select(
        F.col("id").alias("vec_id"),
        F.col("label").cast("int"),
        F.col("neighbors.id").alias("neighbor_ids"),
        F.transform(
            "neighbors.distance", lambda squared_distance: F.sqrt(squared_distance)
        ).alias("distances"),
        most_frequent(F.col("neighbors.label")).cast("int").alias("prediction"),
    )


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a naive Bayes model under a run ID, reload it and score the valid lines of all uploaded files."""
    output_path = new_scratch_path(spark, "models")
    run = fit_and_save(
        read_usable_specimens(spark, data_dir, "train"),
        SPECIMEN_ROLES,
        catalog.NAIVE_BAYES,
        output_path,
    )
    valid_lines = parse_lines(
        read_task_uploads(spark, data_dir).lines, FEATURE_HEADERS
    ).where(F.col("problem").isNull())
    scored = load_model(OutputFolder(spark, output_path), run.run_id).transform(
        valid_lines
    )
    return scored.select(
        "batch_id", "row_no", "prediction", evaluation.confidence().alias("confidence")
    )


UPLOAD_POSTERIORS_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}, {CSV_LINES_CTE}, good_lines AS (SELECT *, 0 AS fit FROM csv_lines WHERE good)
    SELECT batch_id, row_no, prediction, confidence
    FROM ({naive_bayes_sql(_TRAINING_ROWS_SQL, "good_lines", "batch_id, row_no")})"""


class PetalRule:
    """Rule-based classifier on petal size, used as an example of an external model."""

    def predict(self, batch: pd.DataFrame) -> np.ndarray:
        return np.select(
            [batch["petal_length"] < 4.0, batch["petal_width"] < 2.1], [0, 1], default=2
        )


def predict_with_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every specimen with an external model that only exposes ``predict``."""
    specimens = SPECIMEN_ROLES.clean(read_table(spark, data_dir, "specimens")).select(
        "specimen_id", *FEATURES, "class_label"
    )
    return predict_with_model(specimens, PetalRule(), FEATURES)


PETAL_RULE_SQL = f"""
    WITH {CLEAN_SPECIMENS_CTE}
    SELECT specimen_id, {per_feature("{f}")}, class_label,
        CASE WHEN {per_feature("{f} IS NULL", " OR ")} THEN NULL
             WHEN petal_length < 4.0 THEN 0 WHEN petal_width < 2.1 THEN 1 ELSE 2 END::BIGINT AS prediction
    FROM clean"""
