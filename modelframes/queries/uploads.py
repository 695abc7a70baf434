"""Queries over uploaded CSV files: validation, ingestion, batch scoring and model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelframes.operators.csv_lines import infer_column_types
from modelframes.plans import batch_scoring, ingestion, tracking, validation
from modelframes.queries.shared import (
    CSV_LINES_CTE,
    IN_LAST_30_DAYS,
    LAST_30_DAYS,
    LOG_ENTRIES_CTE,
    LATEST_STAGE_VERSIONS_CTE,
    model_comparison_sql,
    degradation_sql,
    parse_integer_sql,
    parse_double_sql,
    overall_scores_sql,
    per_feature,
    prediction_sql,
    read_registry_tables,
    resolve_version_sql,
    score_sql,
    read_task_uploads,
)
from modelframes.session import new_scratch_path
from modelframes.sources.tables import FEATURES, read_table

_SCORED_LINES_CTE = f"""{CSV_LINES_CTE}, {LATEST_STAGE_VERSIONS_CTE},
    files AS (
        SELECT f.*, coalesce(f.run_id, resolved_run_id) AS used_run_id, scorer
        FROM ({resolve_version_sql("batch_files")}) f LEFT JOIN runs ON runs.run_id = coalesce(f.run_id, resolved_run_id)),
    scored AS (
        SELECT l.*, used_run_id, scorer, CASE WHEN good THEN {prediction_sql("scorer")} END AS prediction
        FROM csv_lines l JOIN files USING (batch_id)),
    tracked AS (
        SELECT batch_id, received_at AS logged_at, model_name,
            CASE WHEN run_id IS NULL THEN resolved_version::VARCHAR END AS version_text, batch_size,
            n_samples IS NOT NULL AS has_labels, accuracy, precision_score, recall_score, f1_score,
                file_path AS data_source
        FROM files JOIN (SELECT batch_id, count(prediction) AS batch_size FROM scored GROUP BY ALL) USING (batch_id)
        LEFT JOIN ({overall_scores_sql("scored", "batch_id")}) USING (batch_id)
        WHERE task = 'track' AND batch_size > 0)"""


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and inferred type of each column in each uploaded file."""
    uploads = read_task_uploads(spark, data_dir)
    return infer_column_types(uploads.files, uploads.lines)


CSV_COLUMN_TYPES_SQL = f"""
    WITH {CSV_LINES_CTE},
    cells AS (
        SELECT *, field IN ('', 'NaN', 'n/a') AS missing
        FROM (SELECT batch_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
              FROM raw_lines WHERE len(fields) = len(header)))
    SELECT batch_id, column_no::INT AS column_no, column_name,
        CASE WHEN count(*) FILTER (NOT missing) = 0 THEN 'empty'
             WHEN bool_and(missing OR {parse_integer_sql("field")} IS NOT NULL) THEN 'long'
             WHEN bool_and(missing OR {parse_double_sql("field")} IS NOT NULL) THEN 'double'
                 ELSE 'string' END AS inferred_type,
        count(field) AS n_rows, count(*) FILTER (missing) AS n_missing
    FROM (SELECT batch_id, generate_subscripts(data[1], 1) AS column_no, unnest(data[1]) AS column_name FROM texts)
    LEFT JOIN cells USING (batch_id, column_no) GROUP BY batch_id, column_no, column_name"""


def ingest_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labeled files and return each line as a typed row or with its quarantine reason."""
    return ingestion.ingest_uploads(
        read_task_uploads(spark, data_dir, "validate"),
        new_scratch_path(spark, "ingestion"),
    )


INGESTED_LINES_SQL = f"""
    WITH {CSV_LINES_CTE}
    SELECT batch_id, row_no,
        CASE WHEN NOT list_has_all(header, [{per_feature("'{h}'")}]) THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
             WHEN NOT good THEN 'bad_number' WHEN actual IS NULL THEN 'bad_label' ELSE 'ok' END AS status,
        {per_feature("CASE WHEN status = 'ok' THEN {f} END AS {f}")},
            CASE WHEN status = 'ok' THEN actual END AS class_label
    FROM csv_lines WHERE task = 'validate'"""


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line of the prediction uploads with the model or run specified for its file."""
    uploads = read_task_uploads(spark, data_dir, "predict")
    output_path = new_scratch_path(spark, "predictions")
    predictions = batch_scoring.predict_uploads(
        uploads, *read_registry_tables(spark, data_dir), output_path
    )
    return predictions.select(
        "batch_id",
        "row_no",
        *FEATURES,
        "run_id",
        "status",
        "prediction",
        "prediction_timestamp",
    )


# Covers every output column except prediction_timestamp.
LINE_PREDICTIONS_SQL = f"""
    WITH {_SCORED_LINES_CTE}
    SELECT batch_id, row_no, {per_feature("CASE WHEN good THEN {f} END AS {f}")}, used_run_id AS run_id,
        CASE WHEN scorer IS NULL THEN 'no_model' WHEN NOT good THEN 'bad_row' ELSE 'ok' END AS status, prediction
    FROM scored WHERE task = 'predict'"""


def try_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and confidence for each valid test line, using its experiment's latest model."""
    runs = read_table(spark, data_dir, "runs")
    species = read_table(spark, data_dir, "species")
    predictions = batch_scoring.evaluate_model_on_uploads(
        read_task_uploads(spark, data_dir, "test"),
        runs,
        species,
        new_scratch_path(spark, "trials"),
    )
    return predictions.select(
        "batch_id",
        "row_no",
        "run_id",
        "prediction",
        "predicted_class",
        "prediction_confidence",
    )


LATEST_MODEL_TRIALS_SQL = f"""
    WITH {CSV_LINES_CTE}, saved AS (FROM runs WHERE scorer IS NOT NULL),
    newest AS (SELECT experiment, last(run_id ORDER BY start_time, run_id) AS newest_run_id FROM saved GROUP BY ALL),
    tried AS (
        SELECT batch_id, row_no, saved.run_id, {prediction_sql("scorer")} AS prediction,
            [{score_sql("e")} FOR e IN scorer] AS scores
        FROM batch_files f LEFT JOIN newest USING (experiment) JOIN saved
            ON saved.run_id = coalesce(f.run_id, newest_run_id)
        JOIN csv_lines USING (batch_id) WHERE f.task = 'test' AND good)
    SELECT batch_id, row_no, run_id, prediction, class_name AS predicted_class,
        1 / list_sum([exp(s - list_max(scores)) FOR s IN scores]) AS prediction_confidence
    FROM tried LEFT JOIN species ON class_label = prediction"""


def track_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance log entry produced for each tracked file."""
    uploads = read_task_uploads(spark, data_dir, "track")
    log = read_table(spark, data_dir, "performance_log")
    return tracking.track_uploads(
        uploads,
        *read_registry_tables(spark, data_dir),
        log,
        new_scratch_path(spark, "monitoring"),
    )


TRACKED_ENTRIES_SQL = f"WITH {_SCORED_LINES_CTE} FROM tracked"


def score_track_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tracked files, log their metrics, and check each model for degradation using the updated log."""
    uploads = read_task_uploads(spark, data_dir, "track")
    log = read_table(spark, data_dir, "performance_log")
    output_path = new_scratch_path(spark, "monitoring")
    results = tracking.score_track_and_check(
        uploads, *read_registry_tables(spark, data_dir), log, output_path, LAST_30_DAYS
    )
    return results.select(
        "model_name",
        "n_batches",
        "new_batches",
        "labeled_batches",
        "baseline_performance",
        "current_performance",
        "degraded",
    )


VERDICTS_AFTER_TRACKING_SQL = f"""
    WITH {_SCORED_LINES_CTE}, {LOG_ENTRIES_CTE},
    merged AS (
        FROM (FROM entries ANTI JOIN tracked USING (batch_id) UNION ALL BY NAME SELECT *, true AS from_file
            FROM tracked)
        WHERE model_name IS NOT NULL AND {IN_LAST_30_DAYS})
    SELECT model_name, n_batches, new_batches, labeled_batches, baseline_performance, current_performance, degraded
    FROM ({degradation_sql("merged")})
    JOIN (SELECT model_name, count(from_file) AS new_batches FROM merged GROUP BY ALL) USING (model_name)"""


def validate_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Staging with Production on each labeled file using McNemar's test, and return a recommendation."""
    uploads = read_task_uploads(spark, data_dir, "validate")
    output_path = new_scratch_path(spark, "validation")
    return validation.validate_uploads(
        uploads, *read_registry_tables(spark, data_dir), output_path
    ).select(
        "batch_id",
        "model_name",
        "champion_version",
        "challenger_version",
        "n_samples",
        "champion_accuracy",
        "challenger_accuracy",
        "champion_only",
        "challenger_only",
        "chi2",
        "p_value",
        "challenger_wins",
        "recommendation",
    )


def _paired_predictions_sql(version_pairs: str) -> str:
    """Build SQL that scores valid, labeled lines with each champion and challenger run in ``version_pairs``."""
    return f"""
    SELECT batch_id, c.*, actual, {prediction_sql("a.scorer")} AS champion, {prediction_sql("b.scorer")} AS challenger
    FROM {version_pairs} c JOIN batch_files f USING (model_name) JOIN csv_lines USING (batch_id)
    JOIN runs a ON a.run_id = champion_run_id JOIN runs b ON b.run_id = challenger_run_id
    WHERE f.task = 'validate' AND good AND actual IS NOT NULL AND a.scorer IS NOT NULL AND b.scorer IS NOT NULL"""


CHALLENGER_VALIDATIONS_SQL = f"""
    WITH {CSV_LINES_CTE}, {LATEST_STAGE_VERSIONS_CTE},
    contests AS (
        SELECT model_name, p.model_version AS champion_version, p.run_id AS champion_run_id,
            s.model_version AS challenger_version, s.run_id AS challenger_run_id
        FROM heads p JOIN heads s USING (model_name) WHERE p.stage = 'Production' AND s.stage = 'Staging'),
    pairs AS ({_paired_predictions_sql("contests")})
    SELECT batch_id, model_name, champion_version, challenger_version, n_samples, champion_accuracy,
        challenger_accuracy,
        champion_only, challenger_only, chi2, p_value, challenger_wins, recommendation
    FROM ({model_comparison_sql("pairs", "batch_id, model_name, champion_version, challenger_version")})"""


def rollback_on_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back each degraded model whose previous version significantly outperforms Production."""
    log = read_table(spark, data_dir, "performance_log")
    uploads = read_task_uploads(spark, data_dir, "validate")
    return validation.roll_back_degraded(
        log,
        uploads,
        *read_registry_tables(spark, data_dir),
        new_scratch_path(spark, "registry"),
        LAST_30_DAYS,
    )


ROLLBACK_DECISIONS_SQL = f"""
    WITH {CSV_LINES_CTE}, {LATEST_STAGE_VERSIONS_CTE}, {LOG_ENTRIES_CTE},
    contests AS (
        SELECT d.model_name, degradation, p.model_version AS current_version, p.run_id AS champion_run_id,
            a.model_version AS previous_version, a.run_id AS challenger_run_id
        FROM ({degradation_sql("recent")}) d JOIN heads p
            ON p.model_name = d.model_name AND p.stage = 'Production' AND degraded
        LEFT JOIN model_versions a
            ON a.model_name = d.model_name AND a.stage = 'Archived' AND a.model_version < p.model_version
        QUALIFY row_number() OVER (PARTITION BY d.model_name ORDER BY a.model_version DESC) = 1),
    pairs AS (SELECT model_name, actual, champion, challenger FROM ({_paired_predictions_sql("contests")}))
    SELECT *, previous_only > current_only
            AND pow(previous_only - current_only - 1, 2) / (previous_only + current_only) > 3.841459 AS rolled_back,
        CASE WHEN rolled_back THEN previous_version ELSE current_version END AS live_version
    FROM (SELECT model_name, degradation, current_version, previous_version, count(actual) AS n_samples,
              count(*) FILTER (champion = actual AND challenger <> actual) AS current_only,
              count(*) FILTER (champion <> actual AND challenger = actual) AS previous_only
          FROM contests LEFT JOIN pairs USING (model_name) GROUP BY ALL)"""
