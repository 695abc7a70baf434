"""Queries that evaluate served models using logged predictions and delayed ground truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.operators import challenge, evaluation
from modelframes.operators.relational import with_class_names
from modelframes.queries.shared import (
    LABELED_PREDICTIONS_CTE,
    class_scores_sql,
    model_comparison_sql,
    overall_scores_sql,
)
from modelframes.session import materialize
from modelframes.sources.tables import read_table

_VERSION_KEY = ("model_name", "model_version")
_COMPARISON_KEY = ("model_name", "champion_version", "challenger_version")

_CLASS_SCORES_SQL = class_scores_sql("labeled", "model_name, model_version")
_OVERALL_SCORES_SQL = overall_scores_sql("labeled", "model_name, model_version")
_PAIRS_CTE = f"""{LABELED_PREDICTIONS_CTE},
    pairs AS (
        SELECT sample_id, model_name, a.model_version AS champion_version, b.model_version AS challenger_version,
            a.prediction AS champion, b.prediction AS challenger, a.actual
        FROM labeled a JOIN labeled b USING (sample_id, model_name)
        WHERE a.arm = 'champion' AND b.arm = 'challenger' AND a.prediction + b.prediction + a.actual IS NOT NULL),
    contests AS ({model_comparison_sql("pairs", "model_name, champion_version, challenger_version")})"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.deduplicate_predictions(
        read_table(spark, data_dir, "prediction_log")
    )


def _read_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "prediction_log")
    ground_truth = read_table(spark, data_dir, "ground_truth")
    return evaluation.labeled_predictions(
        predictions, ground_truth, [*_VERSION_KEY, "prediction"]
    )


def _compute_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_cells(
        _read_labeled_predictions(spark, data_dir), _VERSION_KEY
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the sample's latest ground truth label, if there is one."""
    enriched = with_class_names(
        _read_labeled_predictions(spark, data_dir),
        read_table(spark, data_dir, "species"),
        "actual",
        "actual_name",
    )
    is_correct = (F.col("prediction") == F.col("actual")).alias("correct")
    return enriched.select(
        "sample_id",
        "arm",
        *_VERSION_KEY,
        "prediction",
        "actual",
        "actual_name",
        "labeled_at",
        is_correct,
    )


LABELED_PREDICTIONS_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT sample_id, arm, model_name, model_version, prediction, actual, class_name AS actual_name, labeled_at,
        prediction = actual AS correct
    FROM labeled LEFT JOIN species ON class_label = actual"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each model version."""
    return evaluation.confusion_matrix(
        materialize(_compute_confusion_cells(spark, data_dir)), _VERSION_KEY
    )


CONFUSION_MATRIX_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE}, used AS (FROM labeled WHERE actual IS NOT NULL AND prediction IS NOT NULL),
    classes AS (SELECT model_name, model_version, list_distinct(list(actual) || list(prediction)) AS seen FROM used
        GROUP BY ALL),
    grid AS (SELECT *, unnest(seen) AS prediction FROM (SELECT *, unnest(seen) AS actual FROM classes))
    SELECT model_name, model_version, actual, prediction AS predicted, count(sample_id) AS n_samples
    FROM grid LEFT JOIN used USING (model_name, model_version, actual, prediction) GROUP BY ALL"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy on its labeled predictions."""
    return evaluation.accuracy(_compute_confusion_cells(spark, data_dir), _VERSION_KEY)


ACCURACY_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT model_name, model_version, count(*) AS n_samples, count(*) FILTER (actual = prediction) AS n_right,
        avg((actual = prediction)::INT) AS accuracy
    FROM labeled WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and the underlying counts per model version and class."""
    return evaluation.class_scores(
        _compute_confusion_cells(spark, data_dir), _VERSION_KEY
    )


PER_CLASS_METRICS_SQL = f"WITH {LABELED_PREDICTIONS_CTE} {_CLASS_SCORES_SQL}"


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged precision, recall and F1 per model version, weighting all classes equally."""
    return evaluation.overall_scores(
        _compute_confusion_cells(spark, data_dir), _VERSION_KEY
    ).select(*_VERSION_KEY, "n_samples", *evaluation.MACRO_SCORES)


MACRO_METRICS_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT model_name, model_version, n_samples, precision_macro, recall_macro, f1_macro FROM ({_OVERALL_SCORES_SQL})"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per model version."""
    return evaluation.weighted_scores(
        _compute_confusion_cells(spark, data_dir), _VERSION_KEY
    )


WEIGHTED_METRICS_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE} SELECT * EXCLUDE (precision_macro, recall_macro, f1_macro)
    FROM ({_OVERALL_SCORES_SQL})"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report per model version: per-class metrics, accuracy, and macro and weighted averages."""
    return evaluation.classification_report(
        _compute_confusion_cells(spark, data_dir), _VERSION_KEY
    )


CLASSIFICATION_REPORT_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE}, overall AS ({_OVERALL_SCORES_SQL})
    SELECT model_name, model_version, class_label::VARCHAR AS entry, precision_score, recall_score, f1_score, support
    FROM ({_CLASS_SCORES_SQL})
    UNION ALL SELECT model_name, model_version, 'accuracy', NULL, NULL, accuracy, n_samples FROM overall
    UNION ALL SELECT model_name, model_version, 'macro avg', precision_macro, recall_macro, f1_macro, n_samples
    FROM overall
    UNION ALL SELECT model_name, model_version, 'weighted avg', precision_score, recall_score, f1_score, n_samples
    FROM overall"""


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each predicted class per scored batch. Does not require labels."""
    return evaluation.prediction_distribution(
        _read_predictions(spark, data_dir), ["batch_id", *_VERSION_KEY]
    )


PREDICTION_DISTRIBUTION_SQL = """
    SELECT batch_id, model_name, model_version, prediction, count(*) AS n_predictions,
        (sum(count(*)) OVER (PARTITION BY batch_id, model_name, model_version))::BIGINT AS batch_size,
        100 * n_predictions / batch_size AS pct
    FROM (SELECT DISTINCT * FROM prediction_log WHERE prediction IS NOT NULL)
    GROUP BY batch_id, model_name, model_version, prediction"""


def average_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prediction confidence (highest class probability) per model version."""
    predictions = read_table(spark, data_dir, "prediction_log").withColumn(
        "confidence", evaluation.confidence()
    )
    return evaluation.average_confidence(
        evaluation.deduplicate_predictions(predictions), _VERSION_KEY
    )


AVERAGE_CONFIDENCE_SQL = """
    SELECT model_name, model_version, count(*) AS n_rows, count(confidence) AS n_with_confidence,
        avg(confidence) AS average_confidence
    FROM (SELECT DISTINCT *, list_max([p FOR p IN probabilities IF NOT isnan(p)]) AS confidence FROM prediction_log)
    GROUP BY ALL"""


def probabilities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged probability vectors into one row per sample, arm and class, and add class names."""
    vectors = (
        read_table(spark, data_dir, "prediction_log")
        .select("sample_id", "arm", "probabilities")
        .distinct()
    )
    exploded = evaluation.explode_probabilities(vectors, ["sample_id", "arm"])
    enriched = with_class_names(
        exploded, read_table(spark, data_dir, "species"), "class_label"
    )
    return enriched.select(
        "sample_id", "arm", "class_label", "class_name", "probability"
    )


CLASS_PROBABILITIES_SQL = """
    SELECT sample_id, arm, class_label, class_name, nullif(probability, 'NaN') AS probability
    FROM (SELECT sample_id, arm, generate_subscripts(probabilities, 1) - 1 AS class_label,
        unnest(probabilities) AS probability
          FROM (SELECT DISTINCT * FROM prediction_log))
    LEFT JOIN species USING (class_label)"""


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion prediction, challenger prediction and true label for each sample that has all three."""
    return challenge.pair_predictions(
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, "ground_truth"),
    )


PREDICTION_PAIRS_SQL = f"WITH {_PAIRS_CTE} FROM pairs"


def _compute_paired_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return challenge.paired_cells(pair_predictions(spark, data_dir), _COMPARISON_KEY)


def paired_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each champion/challenger pair, count the samples where both, neither or only one is correct."""
    return challenge.paired_outcomes(
        _compute_paired_cells(spark, data_dir), _COMPARISON_KEY
    )


PAIRED_OUTCOMES_SQL = f"""
    WITH {_PAIRS_CTE}
    SELECT model_name, champion_version, challenger_version, n_samples, both_correct, both_wrong, champion_only,
        challenger_only
    FROM contests"""


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for a significant difference between champion and challenger on live traffic."""
    return challenge.with_mcnemar_test(paired_outcomes(spark, data_dir)).drop(
        "n_samples"
    )


MCNEMAR_TEST_SQL = f"""
    WITH {_PAIRS_CTE}
    SELECT model_name, champion_version, challenger_version, both_correct, both_wrong, champion_only, challenger_only,
        chi2, p_value, p_value < 0.05 AS is_significant
    FROM contests"""


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger metrics on the live samples that both scored."""
    return challenge.compare_metrics(
        challenge.scorecard(_compute_paired_cells(spark, data_dir), _COMPARISON_KEY),
        _COMPARISON_KEY,
    )


METRIC_COMPARISON_SQL = f"""
    WITH {_PAIRS_CTE}
    SELECT *, round(challenger - champion, 12) AS difference,
        coalesce(100 * difference / nullif(champion, 0), 0) AS pct_change,
        CASE WHEN difference > 0 THEN 'Challenger' WHEN difference < 0 THEN 'Champion' ELSE 'Tie' END AS winner
    FROM (SELECT model_name, champion_version, challenger_version,
        unnest(['accuracy', 'precision', 'recall', 'f1_score']) AS metric,
              unnest(champion_metrics) AS champion, unnest(challenger_metrics) AS challenger FROM contests)"""


def promotion_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to promote each challenger based on live traffic."""
    scorecards = challenge.with_recommendation(
        challenge.scorecard(_compute_paired_cells(spark, data_dir), _COMPARISON_KEY)
    )
    should_promote = (F.col("recommendation") == "promote").alias("should_promote")
    return scorecards.select(
        *_COMPARISON_KEY,
        "n_samples",
        "p_value",
        "challenger_wins",
        "recommendation",
        should_promote,
    )


PROMOTION_RECOMMENDATION_SQL = f"""
    WITH {_PAIRS_CTE}
    SELECT model_name, champion_version, challenger_version, n_samples, p_value, challenger_wins, recommendation,
        recommendation = 'promote' AS should_promote
    FROM contests"""
