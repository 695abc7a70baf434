"""Build the performance log (one entry per scored batch) and monitor model performance over time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import measured, round_for_comparison, snap_to_zero
from modelframes.operators.evaluation import labeled_predictions, weighted_scores
from modelframes.operators.relational import (
    RunningSum,
    lookup_join,
    with_row_numbers,
    top_k_per_group,
    with_running_sums,
)
from modelframes.session import union_all

METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")
ENTRY_KEY = ("batch_id", "model_name", "version_text")
ENTRY_ORDER = ("logged_at", "batch_id", "version_text")


@dataclass(frozen=True)
class LookBack:
    """A window of ``days`` days up to and including ``as_of``, optionally filtered by model and version."""

    as_of: datetime
    days: int = 30
    model_name: str | None = None
    version: str | int | None = None

    def covers_model(self) -> Column:
        return (
            F.lit(True)
            if self.model_name is None
            else F.col("model_name") == self.model_name
        )

    def entries(self, log: DataFrame) -> DataFrame:
        """Return the deduplicated log entries in this window. The filters are pushed down to the scan."""
        in_window = F.col("logged_at").between(
            self.as_of - timedelta(days=self.days), self.as_of
        )
        matches_version = (
            F.lit(True)
            if self.version is None
            else F.col("version_text") == str(self.version)
        )
        return deduplicate_entries(
            log.where(in_window & self.covers_model() & matches_version)
        )


@dataclass(frozen=True)
class DegradationRule:
    """A model is degraded if ``metric`` fell by more than ``threshold`` from its first to its last labeled batches."""

    metric: str = "accuracy"
    threshold: float = 0.05
    window_size: int = 5


def deduplicate_entries(log: DataFrame) -> DataFrame:
    """Deduplicate the log on ``ENTRY_KEY`` and replace NaN metrics with null."""
    return log.withColumns({name: measured(name) for name in METRICS}).dropDuplicates(
        list(ENTRY_KEY)
    )


def batch_confusion_cells(
    predictions: DataFrame, by: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Count rows per confusion matrix cell, including rows with a null ``actual`` or ``prediction``."""
    return predictions.groupBy(*by, "actual", "prediction").agg(
        F.count("*").alias("n"), *aggregates
    )


def batch_metrics(
    cells: DataFrame, by: Sequence[str], earliest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``batch_confusion_cells`` into one entry per group, with row counts, ``has_labels`` and metrics.

    Metrics cover labeled rows only. Columns listed in ``earliest`` are aggregated with ``min``.
    """
    has_prediction = F.col("prediction").isNotNull()
    cells_with_counts = cells.withColumns(
        {
            "batch_size": F.when(has_prediction, F.col("n")).otherwise(0),
            "n_failed": F.when(has_prediction, 0).otherwise(F.col("n")),
        }
    )
    extra_aggregates = {
        "batch_size": F.sum,
        "n_failed": F.sum,
        **dict.fromkeys(earliest, F.min),
    }
    entries = weighted_scores(
        cells_with_counts, by, extra_aggregates
    ).withColumnRenamed("n_samples", "n_labeled")
    return entries.withColumn("has_labels", F.col("n_labeled") > 0)


def entries_from_predictions(
    prediction_log: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Build one performance log entry per batch and model version from logged predictions."""
    batch_keys = ["batch_id", "model_name", "model_version"]
    labeled = labeled_predictions(
        prediction_log, ground_truth, [*batch_keys, "scored_at", "prediction"]
    )
    cells = batch_confusion_cells(
        labeled, batch_keys, F.min("scored_at").alias("logged_at")
    )
    return (
        batch_metrics(cells, batch_keys, earliest=["logged_at"])
        .withColumn("version_text", F.col("model_version").cast("string"))
        .select(
            *ENTRY_KEY, "logged_at", "batch_size", "has_labels", *METRICS, "n_failed"
        )
    )


def append_entries(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Union the deduplicated log with ``entries`` by column name. Either side may have extra columns."""
    return union_all([deduplicate_entries(log), entries])


def with_entry_numbers(entries: DataFrame) -> DataFrame:
    """Number the entries from 1, oldest first: per model as ``entry_no``, per version as ``version_entry_no``."""
    per_version = RunningSum("version_entry_no", within=("version_text",))
    return with_running_sums(
        entries, ["model_name"], ENTRY_ORDER, RunningSum("entry_no"), per_version
    )


def metric_series(entries: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot labeled entries to one row per non-null metric; ``batch_index`` numbers them per model from 0."""
    metric_cols = [name for name in metrics if name in entries.columns]
    labeled = entries.where("has_labels").select(
        "model_name", *ENTRY_ORDER, *metric_cols
    )
    return (
        with_row_numbers(labeled, ["model_name"], ENTRY_ORDER, "batch_index")
        .withColumn("batch_index", F.col("batch_index") - 1)
        .unpivot(
            ["batch_id", "model_name", "logged_at", "batch_index"],
            metric_cols,
            "metric",
            "metric_value",
        )
        .where(F.col("metric_value").isNotNull())
    )


def with_trend(series: DataFrame) -> DataFrame:
    """Fit each series against ``batch_index`` by least squares and add ``slope``, ``intercept`` and ``trend_value``."""
    coefficients = series.groupBy("model_name", "metric").agg(
        F.regr_slope("metric_value", "batch_index").alias("slope"),
        F.regr_intercept("metric_value", "batch_index").alias("intercept"),
    )
    fitted = lookup_join(series, coefficients, ["model_name", "metric"]).withColumn(
        "trend_value", F.col("intercept") + F.col("slope") * F.col("batch_index")
    )
    return fitted.withColumns(
        {
            name: snap_to_zero(F.col(name), 1e-12)
            for name in ("slope", "intercept", "trend_value")
        }
    )


def detect_degradation(
    entries: DataFrame,
    rule: DegradationRule = DegradationRule(),
    by: Sequence[str] = ("model_name",),
    also: Sequence[Column] = (),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Compare the first and last labeled entries of each series and assign a ``verdict``.

    ``also`` lists additional aggregates to compute per series. ``expected`` lists the series to report on, including
    any without entries. Only the first and last ``rule.window_size`` entries are gathered, regardless of series length.
    """
    summary = entries.groupBy(*by).agg(
        F.count("*").alias("n_batches"),
        F.count_if("has_labels").alias("labeled_batches"),
        *also,
    )
    if expected is not None:
        summary = expected.join(summary, list(by), "left").fillna(
            0, ["n_batches", "labeled_batches"]
        )

    min_batches = 2 * rule.window_size
    for name, direction in (
        ("baseline_performance", F.asc),
        ("current_performance", F.desc),
    ):
        window_df = top_k_per_group(
            entries.where("has_labels"),
            by,
            [direction(key) for key in ENTRY_ORDER],
            rule.window_size,
        )
        summary = summary.join(
            window_df.groupBy(*by).agg(F.avg(rule.metric).alias(name)), list(by), "left"
        )
        summary = summary.withColumn(
            name, F.when(F.col("labeled_batches") >= min_batches, F.col(name))
        )

    baseline = F.col("baseline_performance")
    degradation = F.col("degradation")
    verdict = (
        F.when(F.col("n_batches") < min_batches, "insufficient_data")
        .when(degradation.isNull(), "insufficient_labeled_data")
        .when(degradation > rule.threshold, "retrain")
        .otherwise("stable")
    )
    return (
        summary.withColumn(
            "degradation", round_for_comparison(baseline - F.col("current_performance"))
        )
        .withColumn(
            "degradation_pct",
            F.when(baseline > 0, 100 * degradation / baseline).when(
                degradation.isNotNull(), 0.0
            ),
        )
        .withColumn("verdict", verdict)
        .withColumn("degraded", F.col("verdict") == "retrain")
    )


def check_degradation(
    log: DataFrame, lookback: LookBack, rule: DegradationRule = DegradationRule()
) -> DataFrame:
    """Return a degradation verdict per logged model, including models with no entries in the lookback window."""
    models = log.where(lookback.covers_model()).select("model_name").distinct()
    return detect_degradation(lookback.entries(log), rule, expected=models)


def monitoring_report(
    log: DataFrame,
    versions: DataFrame,
    lookback: LookBack,
    rule: DegradationRule = DegradationRule(),
) -> DataFrame:
    """Report prediction volumes, metric statistics and degradation status for each logged or registered model."""
    has_labels = F.col("has_labels")
    volumes = {
        "total_predictions": F.sum("batch_size"),
        "labeled_predictions": F.sum(F.when(has_labels, F.col("batch_size"))),
    }
    statistics = {}
    for metric in METRICS:
        value = F.when(has_labels, F.col(metric))
        statistics[f"{metric}_mean"] = F.avg(value)
        statistics[f"{metric}_std"] = round_for_comparison(F.stddev_samp(value))
        statistics[f"{metric}_min"] = F.min(value)
        statistics[f"{metric}_max"] = F.max(value)

    models = (
        log.select("model_name")
        .union(versions.select("model_name"))
        .where(lookback.covers_model())
        .distinct()
    )
    aggregates = [
        value.alias(name) for name, value in {**volumes, **statistics}.items()
    ]
    report = detect_degradation(
        lookback.entries(log), rule, also=aggregates, expected=models
    )
    return report.fillna(0, list(volumes)).select(
        "model_name",
        F.when(F.col("n_batches") > 0, "ok")
        .otherwise("No data available")
        .alias("status"),
        F.col("n_batches").alias("total_batches"),
        "total_predictions",
        "labeled_batches",
        "labeled_predictions",
        *statistics,
        F.col("degraded").alias("degradation_detected"),
    )
