"""Leaderboard and export queries over logged training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelframes.operators import runs
from modelframes.plans import exports
from modelframes.queries.shared import FINAL_METRICS_CTE
from modelframes.session import new_scratch_path
from modelframes.sources.tables import read_table

_LEADERBOARD_CTE = f"""{FINAL_METRICS_CTE},
    board AS (
        SELECT run_id, experiment, model_type, start_time,
            max(metric_value) FILTER (metric_name = 'accuracy') AS accuracy,
            max(metric_value) FILTER (metric_name = 'f1_macro') AS f1_macro,
            max(metric_value) FILTER (metric_name = 'training_time_seconds') AS seconds
        FROM runs LEFT JOIN final_metrics USING (run_id) WHERE run_status = 'FINISHED' GROUP BY ALL)"""


def _read_run_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "runs"), read_table(
        spark, data_dir, "run_metrics"
    )


def leaderboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model count, accuracy statistics and mean training time per experiment."""
    return runs.leaderboard_stats(runs.leaderboard(*_read_run_tables(spark, data_dir)))


LEADERBOARD_STATS_SQL = f"""
    WITH {_LEADERBOARD_CTE}
    SELECT experiment, count(*) AS total_models, max(accuracy) AS best_accuracy, min(accuracy) AS worst_accuracy,
        avg(accuracy) AS average_accuracy, round(stddev_samp(accuracy), 12) AS accuracy_std,
            avg(seconds) AS average_training_time
    FROM board WHERE accuracy IS NOT NULL GROUP BY experiment"""


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three runs by accuracy for each experiment."""
    top_runs = runs.top_models(
        runs.leaderboard(*_read_run_tables(spark, data_dir)), k=3
    )
    return top_runs.select(
        "experiment", "place", "run_id", "model_type", "accuracy", "f1_macro"
    )


TOP_MODELS_SQL = f"""
    WITH {_LEADERBOARD_CTE}
    SELECT experiment, (row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, start_time,
        run_id))::INT AS place,
        run_id, model_type, accuracy, f1_macro
    FROM board WHERE accuracy IS NOT NULL QUALIFY place <= 3"""


def experiment_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's most accurate, best-F1, fastest, slowest, fast-and-accurate and latest runs."""
    return runs.experiment_winners(runs.leaderboard(*_read_run_tables(spark, data_dir)))


def _best_run_sql(
    category: str, score_col: str, sort_order: str, condition: str = "true"
) -> str:
    return f"""
    SELECT experiment, '{category}' AS award, run_id, model_type, {score_col} AS score FROM board
    WHERE {score_col} IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY {score_col} {sort_order}, start_time, run_id) = 1"""


EXPERIMENT_WINNERS_SQL = f"""
    WITH {_LEADERBOARD_CTE}
    {_best_run_sql("best_accuracy", "accuracy", "DESC")} UNION ALL {_best_run_sql("best_f1", "f1_macro", "DESC")}
    UNION ALL {_best_run_sql("fastest", "seconds", "ASC")} UNION ALL {_best_run_sql("slowest", "seconds", "DESC")}
    UNION ALL {_best_run_sql("fast_and_accurate", "accuracy", "DESC", "accuracy >= 0.95 AND seconds <= 0.01")}
    UNION ALL SELECT experiment, 'latest', run_id, model_type, NULL FROM board
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) = 1"""


def fast_and_accurate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best run for frequent retraining (accuracy >= 0.9, training time <= 1 second)."""
    best_runs = runs.experiment_winners(
        runs.leaderboard(*_read_run_tables(spark, data_dir)),
        min_accuracy=0.9,
        max_seconds=1.0,
    )
    return (
        best_runs.where("award = 'fast_and_accurate'")
        .drop("award")
        .withColumnRenamed("score", "accuracy")
    )


FAST_AND_ACCURATE_SQL = f"""
    WITH {_LEADERBOARD_CTE}
    SELECT experiment, run_id, model_type, score AS accuracy
    FROM ({_best_run_sql("fast_and_accurate", "accuracy", "DESC", "accuracy >= 0.9 AND seconds <= 1")})"""


def best_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs with the highest and lowest value for each experiment and metric."""
    return runs.best_runs_by_metric(*_read_run_tables(spark, data_dir))


METRIC_EXTREMES_SQL = f"""
    WITH {FINAL_METRICS_CTE}
    SELECT experiment, metric_name,
        first(run_id ORDER BY metric_value DESC, start_time, run_id) AS highest_run_id,
            max(metric_value) AS highest_value,
        first(run_id ORDER BY metric_value, start_time, run_id) AS lowest_run_id, min(metric_value) AS lowest_value
    FROM runs JOIN final_metrics USING (run_id) WHERE run_status = 'FINISHED' GROUP BY ALL"""


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest run with a saved model. This is the model used to score test files."""
    return runs.latest_saved_runs(read_table(spark, data_dir, "runs"))


LATEST_SAVED_RUNS_SQL = """
    SELECT experiment, start_time, run_id FROM runs WHERE scorer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) = 1"""


def export_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all runs with their parameters and final metrics to nested JSON and read the export back."""
    return exports.export_run_results(
        *_read_run_tables(spark, data_dir),
        new_scratch_path(spark, "run-results"),
        source=data_dir,
    )


RUN_RESULTS_SQL = f"""
    WITH {FINAL_METRICS_CTE}
    SELECT run_id, experiment, model_type, start_time, list_sort(coalesce(params, [])) AS params,
        coalesce(listed, []) AS metrics
    FROM runs LEFT JOIN (
        SELECT run_id, list(struct_pack(metric_name, metric_value) ORDER BY metric_name) AS listed FROM final_metrics
        GROUP BY run_id
    ) USING (run_id)"""


def log_run_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run parameters and latest metrics into a long-format fact table and return it."""
    return exports.load_run_facts(
        *_read_run_tables(spark, data_dir), new_scratch_path(spark, "run-facts")
    )


RUN_FACTS_SQL = f"""
    WITH {FINAL_METRICS_CTE}
    SELECT run_id, 'param' AS fact_kind, p.param_name AS fact_name, experiment, p.param_value AS text_value,
        NULL::DOUBLE AS number_value, start_time AS logged_at
    FROM (SELECT *, unnest(params) AS p FROM runs)
    UNION ALL
    SELECT run_id, 'metric', metric_name, experiment, NULL, metric_value, logged_at
    FROM runs JOIN final_metrics USING (run_id)"""
