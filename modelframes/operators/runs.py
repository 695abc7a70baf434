"""Analytics over training runs and their logged metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import round_for_comparison
from modelframes.operators.relational import lookup_join, top_k_per_group
from modelframes.session import union_all

TRAINING_TIME = "training_time_seconds"
FACT_KEY = ("run_id", "fact_kind", "fact_name")


def final_metrics(run_metrics: DataFrame) -> DataFrame:
    """Return the latest value per run and metric, breaking ties by highest value. Nulls and NaNs are ignored."""
    latest = (
        _filter_valid_metrics(run_metrics)
        .groupBy("run_id", "metric_name")
        .agg(F.max(_timestamped_value()).alias("last"))
    )
    return latest.select("run_id", "metric_name", "last.*")


def pivot_metrics(run_metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot the final values of the given metrics into one row per run and one column per metric."""
    selected_metrics = _filter_valid_metrics(run_metrics).where(
        F.col("metric_name").isin(*metric_names)
    )
    return selected_metrics.groupBy("run_id").agg(
        *[
            F.max(F.when(F.col("metric_name") == name, _timestamped_value()))[
                "metric_value"
            ].alias(name)
            for name in metric_names
        ]
    )


def leaderboard(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return finished runs with their accuracy, macro F1 and training time. Metrics that were not logged are null."""
    finished_runs = runs.where(F.col("run_status") == "FINISHED").select(
        "run_id", "experiment", "model_type", "start_time"
    )
    return finished_runs.join(
        pivot_metrics(run_metrics, ["accuracy", "f1_macro", TRAINING_TIME]),
        "run_id",
        "left",
    )


def leaderboard_stats(board: DataFrame) -> DataFrame:
    """Compute summary statistics per experiment, excluding runs with null accuracy."""
    return (
        board.where(F.col("accuracy").isNotNull())
        .groupBy("experiment")
        .agg(
            F.count("*").alias("total_models"),
            F.max("accuracy").alias("best_accuracy"),
            F.min("accuracy").alias("worst_accuracy"),
            F.avg("accuracy").alias("average_accuracy"),
            round_for_comparison(F.stddev_samp("accuracy")).alias("accuracy_std"),
            F.avg(TRAINING_TIME).alias("average_training_time"),
        )
    )


def top_models(board: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` runs per experiment by accuracy, ranked in ``place``. Ties go to the earlier run."""
    runs_with_accuracy = board.where(F.col("accuracy").isNotNull())
    return top_k_per_group(
        runs_with_accuracy,
        ["experiment"],
        [F.desc("accuracy"), "start_time", "run_id"],
        k,
    )


def experiment_winners(
    board: DataFrame, min_accuracy: float = 0.95, max_seconds: float = 0.01
) -> DataFrame:
    """Select the winning run for each experiment and ``award`` in a single aggregation.

    ``min_accuracy`` and ``max_seconds`` are the thresholds for ``fast_and_accurate``. Score ties go to the earlier run.
    """
    accuracy = F.col("accuracy")
    training_time = F.col(TRAINING_TIME)

    def award_struct(award: str, score: Column) -> Column:
        return F.struct(
            F.lit(award).alias("award"), "run_id", "model_type", score.alias("score")
        )

    def select_winner(award: str, score: Column, sort_key: Column) -> Column:
        return F.min_by(
            award_struct(award, score),
            F.when(sort_key.isNotNull(), F.struct(sort_key, "start_time", "run_id")),
        )

    winners = F.array(
        select_winner("best_accuracy", accuracy, -accuracy),
        select_winner("best_f1", F.col("f1_macro"), -F.col("f1_macro")),
        select_winner("fastest", training_time, training_time),
        select_winner("slowest", training_time, -training_time),
        select_winner(
            "fast_and_accurate",
            accuracy,
            F.when(
                (accuracy >= min_accuracy) & (training_time <= max_seconds), -accuracy
            ),
        ),
        F.max_by(
            award_struct("latest", F.lit(None).cast("double")),
            F.struct("start_time", "run_id"),
        ),
    )
    per_experiment = board.groupBy("experiment").agg(winners.alias("winners"))
    return per_experiment.select("experiment", F.inline(F.array_compact("winners")))


def best_runs_by_metric(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return the finished runs with the highest and lowest final value for each experiment and metric."""
    finished_runs = runs.where(F.col("run_status") == "FINISHED").select(
        "run_id", "experiment", "start_time"
    )
    value = F.col("metric_value")
    return (
        lookup_join(final_metrics(run_metrics), finished_runs, "run_id", "inner")
        .groupBy("experiment", "metric_name")
        .agg(
            F.min_by("run_id", F.struct(-value, "start_time", "run_id")).alias(
                "highest_run_id"
            ),
            F.max(value).alias("highest_value"),
            F.min_by("run_id", F.struct(value, "start_time", "run_id")).alias(
                "lowest_run_id"
            ),
            F.min(value).alias("lowest_value"),
        )
    )


def has_model(runs: DataFrame) -> Column:
    """Check whether a run has a linear ``scorer`` or a classifier ``model_path``. The latter column is optional."""
    has_scorer = F.col("scorer").isNotNull()
    return (
        has_scorer | F.col("model_path").isNotNull()
        if "model_path" in runs.columns
        else has_scorer
    )


def saved_model_struct(runs: DataFrame) -> Column:
    """Pack ``scorer`` and ``model_path``, where present, into a struct as the fields ``linear`` and ``path``."""
    fields = {"scorer": "linear", "model_path": "path"}
    return F.struct(
        *[
            F.col(name).alias(field)
            for name, field in fields.items()
            if name in runs.columns
        ]
    )


def latest_saved_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run with a saved model for each experiment, breaking ties by highest run id."""
    latest_run = F.max(F.struct("start_time", "run_id")).alias("run")
    return (
        runs.where(has_model(runs))
        .groupBy("experiment")
        .agg(latest_run)
        .select("experiment", "run.*")
    )


def nest_run_results(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return one record per run, with its parameters and final metrics nested as arrays sorted by name."""
    metrics = (
        final_metrics(run_metrics)
        .groupBy("run_id")
        .agg(F.collect_list(F.struct("metric_name", "metric_value")).alias("metrics"))
    )
    return runs.join(metrics, "run_id", "left").select(
        "run_id",
        "experiment",
        "model_type",
        "start_time",
        *[
            F.sort_array(F.coalesce(name, F.array())).alias(name)
            for name in ("params", "metrics")
        ],
    )


def build_run_facts(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Union run parameters and final metrics into a long-format fact table."""
    params = runs.select(
        "run_id", "experiment", "start_time", F.inline("params")
    ).select(
        "run_id",
        F.lit("param").alias("fact_kind"),
        F.col("param_name").alias("fact_name"),
        "experiment",
        F.col("param_value").alias("text_value"),
        F.lit(None).cast("double").alias("number_value"),
        F.col("start_time").alias("logged_at"),
    )
    metrics = (
        lookup_join(
            final_metrics(run_metrics),
            runs.select("run_id", "experiment"),
            "run_id",
            "inner",
        )
        .withColumnsRenamed(
            {"metric_name": "fact_name", "metric_value": "number_value"}
        )
        .withColumn("fact_kind", F.lit("metric"))
    )
    return union_all([params, metrics])


def upsert_facts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert facts, keeping the latest value per key. The merge is idempotent and independent of load order."""
    payload = F.struct("logged_at", "number_value", "text_value", "experiment")
    merged = (
        existing.unionByName(incoming)
        .groupBy(*FACT_KEY)
        .agg(F.max(payload).alias("fact"))
    )
    return merged.select(*FACT_KEY, "fact.*").select(*incoming.columns)


def _filter_valid_metrics(run_metrics: DataFrame) -> DataFrame:
    return run_metrics.where(
        F.col("metric_value").isNotNull() & ~F.isnan("metric_value")
    )


def _timestamped_value() -> Column:
    return F.struct("logged_at", "metric_value")
