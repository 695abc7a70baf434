"""Queries that update the performance log, read its history and detect model degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelframes.operators import monitoring
from modelframes.operators.monitoring import ENTRY_KEY, METRICS, DegradationRule
from modelframes.plans.tracking import log_prediction_batches
from modelframes.queries.shared import (
    LABELED_PREDICTIONS_CTE,
    LAST_30_DAYS,
    LOG_ENTRIES_CTE,
    degradation_sql,
    overall_scores_sql,
)
from modelframes.session import new_scratch_path
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import read_table, stream_table
from modelframes.streaming import monitoring as streams

_LOG_COLUMNS = (
    *ENTRY_KEY,
    "logged_at",
    "batch_size",
    "has_labels",
    *METRICS,
    "data_source",
    "n_failed",
)

_BATCH_ENTRIES_CTE = f"""{LABELED_PREDICTIONS_CTE}, {LOG_ENTRIES_CTE},
    batches AS (
        SELECT batch_id, model_name, model_version::VARCHAR AS version_text, logged_at, batch_size,
            n_samples IS NOT NULL AS has_labels, accuracy, precision_score, recall_score, f1_score, n_failed
        FROM (SELECT batch_id, model_name, model_version, min(scored_at) AS logged_at, count(prediction) AS batch_size,
                  count(*) - count(prediction) AS n_failed FROM labeled GROUP BY ALL)
        LEFT JOIN ({overall_scores_sql("labeled", "batch_id, model_name, model_version")})
        USING (batch_id, model_name, model_version))"""


def _read_recent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAST_30_DAYS.entries(read_table(spark, data_dir, "performance_log"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a performance log entry for each batch of logged predictions."""
    predictions = read_table(spark, data_dir, "prediction_log")
    ground_truth = read_table(spark, data_dir, "ground_truth")
    return monitoring.entries_from_predictions(predictions, ground_truth)


BATCH_METRICS_SQL = f"WITH {_BATCH_ENTRIES_CTE} FROM batches"


def append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the performance log with the batch metrics by column name, keeping both provisional and final entries."""
    log_df = read_table(spark, data_dir, "performance_log")
    return monitoring.append_entries(log_df, batch_metrics(spark, data_dir)).select(
        *_LOG_COLUMNS
    )


APPENDED_LOG_SQL = f"WITH {_BATCH_ENTRIES_CTE} SELECT {', '.join(_LOG_COLUMNS)} FROM (FROM entries UNION ALL BY NAME FROM batches)"


def upsert_performance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch metrics into the performance log by batch ID and return the stored log."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("prediction_log", "ground_truth", "performance_log")
    )
    return log_prediction_batches(
        *tables, new_scratch_path(spark, "monitoring")
    ).select(*_LOG_COLUMNS)


MERGED_LOG_SQL = f"""
    WITH {_BATCH_ENTRIES_CTE}
    SELECT {", ".join(_LOG_COLUMNS)}
    FROM (FROM entries ANTI JOIN batches USING (batch_id) UNION ALL BY NAME FROM batches)"""


def performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's log entries from the last 30 days, numbered in chronological order."""
    return monitoring.with_entry_numbers(_read_recent_entries(spark, data_dir)).select(
        *ENTRY_KEY,
        "entry_no",
        "version_entry_no",
        "logged_at",
        "batch_size",
        "has_labels",
        *METRICS,
        "data_source",
    )


PERFORMANCE_HISTORY_SQL = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT batch_id, model_name, version_text,
        row_number() OVER (PARTITION BY model_name ORDER BY logged_at, batch_id) AS entry_no,
        row_number() OVER (PARTITION BY model_name, version_text ORDER BY logged_at, batch_id) AS version_entry_no,
        logged_at, batch_size, has_labels, accuracy, precision_score, recall_score, f1_score, data_source
    FROM recent"""


def labeled_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metric time series for charting, with one row per labeled entry and metric."""
    return monitoring.metric_series(_read_recent_entries(spark, data_dir))


METRIC_SERIES_SQL = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT batch_id, model_name, logged_at, batch_index, metric, metric_value
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY logged_at, batch_id) - 1 AS batch_index
          FROM recent WHERE has_labels)
    UNPIVOT (metric_value FOR metric IN (accuracy, precision_score, recall_score, f1_score))"""


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a least-squares trend line to each metric time series."""
    return monitoring.with_trend(labeled_metric_series(spark, data_dir)).select(
        "batch_id",
        "metric",
        "model_name",
        "batch_index",
        "metric_value",
        "slope",
        "intercept",
        "trend_value",
    )


METRIC_TREND_SQL = f"""
    SELECT batch_id, metric, model_name, batch_index, metric_value,
        CASE WHEN count(*) OVER series > 1 THEN regr_slope(metric_value, batch_index) OVER series END AS slope,
        avg(metric_value) OVER series - slope * avg(batch_index) OVER series AS intercept,
        intercept + slope * batch_index AS trend_value
    FROM ({METRIC_SERIES_SQL}) WINDOW series AS (PARTITION BY model_name, metric)"""


def check_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models for retraining if their accuracy dropped by more than 0.05 within the last 30 days."""
    return monitoring.check_degradation(
        read_table(spark, data_dir, "performance_log"), LAST_30_DAYS
    )


DEGRADATION_VERDICTS_SQL = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT model_name, coalesce(d.n_batches, 0) AS n_batches, coalesce(d.labeled_batches, 0) AS labeled_batches,
        baseline_performance, current_performance, degradation,
        CASE WHEN baseline_performance > 0 THEN 100 * degradation / baseline_performance
            ELSE 0 * degradation END AS degradation_pct,
        CASE WHEN coalesce(d.n_batches, 0) < 10 THEN 'insufficient_data'
            WHEN degradation IS NULL THEN 'insufficient_labeled_data'
             WHEN d.degraded THEN 'retrain' ELSE 'stable' END AS verdict,
        verdict = 'retrain' AS degraded
    FROM (SELECT DISTINCT model_name FROM performance_log)
    LEFT JOIN ({degradation_sql("recent")}) d USING (model_name)"""


def detect_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect F1 degradation per model version, to distinguish model decay from the effect of a version change."""
    degradation_df = monitoring.detect_degradation(
        _read_recent_entries(spark, data_dir),
        DegradationRule("f1_score"),
        ["model_name", "version_text"],
    )
    return degradation_df.drop("degradation_pct", "verdict")


VERSION_DEGRADATION_SQL = f"WITH {LOG_ENTRIES_CTE} {degradation_sql('recent', 'model_name, version_text', 'f1_score')}"


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-day report per model with prediction volumes, metric statistics and degradation status."""
    log_df = read_table(spark, data_dir, "performance_log")
    versions = read_table(spark, data_dir, "model_versions")
    return monitoring.monitoring_report(log_df, versions, LAST_30_DAYS)


_METRIC_STATISTICS_SQL = ", ".join(
    f"""avg({name}) FILTER (has_labels) AS {name}_mean,
        round(stddev_samp({name}) FILTER (has_labels), 12) AS {name}_std,
        min({name}) FILTER (has_labels) AS {name}_min, max({name}) FILTER (has_labels) AS {name}_max"""
    for name in METRICS
)
MONITORING_REPORT_SQL = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT model_name, CASE WHEN count(batch_id) > 0 THEN 'ok' ELSE 'No data available' END AS status,
        count(batch_id) AS total_batches, coalesce(sum(batch_size), 0)::BIGINT AS total_predictions,
        count(*) FILTER (has_labels) AS labeled_batches,
        coalesce(sum(batch_size) FILTER (has_labels), 0)::BIGINT AS labeled_predictions,
        {_METRIC_STATISTICS_SQL}, coalesce(bool_or(degraded), false) AS degradation_detected
    FROM (SELECT model_name FROM performance_log UNION SELECT model_name FROM model_versions)
    LEFT JOIN recent USING (model_name) LEFT JOIN ({degradation_sql("recent")}) USING (model_name)
    GROUP BY model_name"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all predictions and ground truth labels, then return the daily metrics per model version."""
    output_folder = OutputFolder(spark, new_scratch_path(spark, "daily-metrics"))
    predictions, ground_truth = (
        stream_table(spark, data_dir, name)
        for name in ("prediction_log", "ground_truth")
    )
    streams.track_daily_metrics(
        predictions, ground_truth, output_folder.root
    ).awaitTermination()
    return (
        streams.get_daily_log_table(output_folder)
        .read()
        .select(
            *streams.DAILY_ENTRY_KEY, "batch_size", "n_labeled", "has_labels", *METRICS
        )
    )


DAILY_METRICS_SQL = f"""
    WITH {LABELED_PREDICTIONS_CTE},
    dated AS (SELECT *, to_timestamp(floor(epoch(scored_at) / 86400) * 86400) AS window_start FROM labeled
        WHERE prediction IS NOT NULL)
    SELECT model_name, model_version, window_start, batch_size, n_labeled, n_labeled > 0 AS has_labels,
        accuracy, precision_score, recall_score, f1_score
    FROM (SELECT model_name, model_version, window_start, count(*) AS batch_size, count(actual) AS n_labeled FROM dated
        GROUP BY ALL)
    LEFT JOIN ({overall_scores_sql("dated", "model_name, model_version, window_start")})
    USING (model_name, model_version, window_start)"""


def stream_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full performance log, then return the latest degradation status per model."""
    output_folder = OutputFolder(spark, new_scratch_path(spark, "degradation"))
    streams.watch_degradation(
        stream_table(spark, data_dir, "performance_log"), output_folder.root
    ).awaitTermination()
    return (
        streams.get_verdicts_table(output_folder)
        .read()
        .select(
            "model_name",
            "as_of",
            "n_batches",
            "labeled_batches",
            "baseline_performance",
            "current_performance",
            "degradation",
            "degraded",
        )
    )


LATEST_VERDICTS_SQL = f"""
    WITH {LOG_ENTRIES_CTE},
    own_month AS (
        SELECT *, max(logged_at) OVER (PARTITION BY model_name) AS as_of FROM entries
        QUALIFY epoch_us(as_of) - epoch_us(logged_at) <= 720 * 3600000000)
    {degradation_sql("own_month", "model_name, as_of")}"""
