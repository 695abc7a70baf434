"""Batch scoring of uploaded CSV files, using the model requested for each file."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.operators import csv_lines, evaluation
from modelframes.operators.registry import with_resolved_model, with_saved_model
from modelframes.operators.relational import lookup_join, with_class_names
from modelframes.operators.runs import latest_saved_runs
from modelframes.operators.splitting import head_rows
from modelframes.plans.run_models import RequiredScorers, with_predictions
from modelframes.session import run_concurrently
from modelframes.sources.files import TIMESTAMP_FORMAT
from modelframes.sources.output import Commit, OutputFolder
from modelframes.sources.run_records import record_file_runs
from modelframes.sources.tables import FEATURE_HEADERS
from modelframes.sources.uploads import Uploads, write_extended_csv

_LINE_KEY = ("batch_id", "row_no")


def predict_uploads(
    uploads: Uploads,
    versions: DataFrame,
    runs: DataFrame,
    output: str,
    headers: Mapping[str, str] = FEATURE_HEADERS,
    preview: int = 0,
    tie_tolerance: float = 0.0,
) -> DataFrame:
    """Incrementally score new files and return all lines in the output folder with their ``status``.

    Commits ``files``, ``lines``, ``predictions`` (CSV with every input column), ``rejected_lines``, ``rejected_files``
    and one ``runs`` record per file. ``preview`` is the number of predictions to print. For linear scorers, classes
    within ``tie_tolerance`` of the highest score are tied, and the lowest class label is chosen.
    """
    folder = OutputFolder(uploads.spark, output)
    processed_files = folder.appended("files")
    new_uploads = uploads.without(processed_files)
    if processed_files is None or not new_uploads.files.isEmpty():
        with folder.commit() as commit:
            files = commit.table(
                "files",
                validate_files(
                    with_resolved_model(new_uploads.files, versions, runs), headers
                ),
            )
            scored = score_lines(
                new_uploads, files, headers, tie_tolerance=tie_tolerance
            )
            lines = commit.table(
                "lines",
                scored.withColumn(
                    "prediction_timestamp", F.lit(datetime.now(timezone.utc))
                ),
            )
            predictions = lines.where("status = 'ok'")
            extra_cols = {
                "prediction": F.col("prediction"),
                "prediction_timestamp": F.date_format(
                    "prediction_timestamp", TIMESTAMP_FORMAT
                ),
            }
            run_concurrently(
                folder.spark,
                [
                    lambda: write_extended_csv(
                        predictions,
                        extra_cols,
                        commit.path("predictions"),
                        uploads.dialect,
                    ),
                    lambda: write_rejected_lines(commit, lines, files),
                    lambda: set_aside_files(commit, files),
                    lambda: _record_runs(
                        commit, "batch-predictions", files, predictions
                    ),
                ],
            )
    lines = folder.appended("lines")
    if preview:
        preview_df = lines.where("status = 'ok'").select(
            "batch_id", "row_no", *map(column, headers), "prediction"
        )
        head_rows(preview_df, ["batch_id", "row_no"], preview).show(preview)
    return lines


def evaluate_model_on_uploads(
    uploads: Uploads,
    runs: DataFrame,
    classes: DataFrame,
    output: str,
    headers: Mapping[str, str] = FEATURE_HEADERS,
) -> DataFrame:
    """Score each file with its run's model, defaulting to the latest saved model in its experiment.

    Adds confidence and class names. Names saved with the model are used if present, otherwise those in ``classes``.

    Commits ``files``, ``lines``, ``results`` (CSV), ``probabilities``, ``rejected_lines``, ``rejected_files`` and one
    ``runs`` record per file. Returns the successfully scored lines.
    """
    folder = OutputFolder(uploads.spark, output)
    latest_runs = latest_saved_runs(runs).select(
        "experiment", F.col("run_id").alias("newest_run_id")
    )
    resolved_files = lookup_join(uploads.files, latest_runs, "experiment").withColumn(
        "run_id", F.coalesce("run_id", "newest_run_id")
    )

    with folder.commit() as commit:
        files = commit.table(
            "files",
            validate_files(
                with_saved_model(resolved_files.drop("newest_run_id"), runs), headers
            ),
        )
        scored = score_lines(uploads, files, headers, with_probabilities=True)
        with_confidence = scored.withColumn(
            "prediction_confidence", F.array_max("probabilities")
        )
        lines = commit.table(
            "lines",
            _resolve_class_names(
                with_confidence, classes, "prediction", "predicted_class"
            ),
        )
        predictions = lines.where("status = 'ok'")
        features = [
            column(feature).alias(header) for feature, header in headers.items()
        ]
        results = predictions.select(
            *_LINE_KEY,
            *features,
            "prediction",
            "predicted_class",
            "prediction_confidence",
        )
        class_probabilities = F.inline(F.arrays_zip("classes", "probabilities")).alias(
            "class_label", "probability"
        )
        per_class = _resolve_class_names(
            predictions.select("*", class_probabilities),
            classes,
            "class_label",
            "class_name",
        )
        per_class = per_class.select(
            *_LINE_KEY, "class_label", "probability", "class_name"
        )
        run_concurrently(
            folder.spark,
            [
                lambda: commit.csv("results", results),
                lambda: commit.table("probabilities", per_class),
                lambda: write_rejected_lines(commit, lines, files),
                lambda: set_aside_files(commit, files),
                lambda: _record_runs(
                    commit,
                    "model-testing",
                    files,
                    predictions,
                    F.col("prediction_confidence"),
                ),
            ],
        )
    return folder.latest("lines").where("status = 'ok'")


def validate_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add ``missing_columns`` and ``problem``, the reason for rejecting the whole file (null if it is valid)."""
    rejection_reason = (
        F.when(F.col("is_hidden"), "hidden_name")
        .when(
            F.col("model").isNull() if "model" in files.columns else F.lit(False),
            "no_model",
        )
        .when(F.col("n_lines") == 0, "no_data")
        .when(F.size("missing_columns") > 0, "bad_header")
    )
    return files.withColumn(
        "missing_columns", csv_lines.missing_columns(headers)
    ).withColumn("problem", rejection_reason)


def score_lines(
    uploads: Uploads,
    files: DataFrame,
    headers: Mapping[str, str],
    with_probabilities: bool = False,
    tie_tolerance: float = 0.0,
) -> DataFrame:
    """Return every line with its features, ``actual`` class, ``run_id``, ``status`` and, if ``ok``, ``prediction``."""
    lines = uploads.lines_with(files.select("batch_id", "run_id", "model"))
    label = csv_lines.parse_label_line(uploads.dialect)
    parsed = csv_lines.parse_lines(lines, headers, label, uploads.dialect).drop(
        "label_line"
    )
    status = (
        F.when(F.col("model").isNull(), "no_model")
        .when(F.col("problem").isNotNull(), "bad_row")
        .otherwise("ok")
    )
    with_status = parsed.withColumn("status", status)
    scorers = RequiredScorers.of(files, tie_tolerance=tie_tolerance)
    return with_predictions(
        with_status, list(headers), scorers, with_probabilities
    ).drop("model")


def set_aside_files(commit: Commit, files: DataFrame) -> None:
    rejected = files.where(F.col("problem").isNotNull())
    commit.table(
        "rejected_files",
        rejected.select(
            "batch_id", "file_path", F.col("problem").alias("reason"), "missing_columns"
        ),
    )


def write_rejected_lines(commit: Commit, lines: DataFrame, files: DataFrame) -> None:
    rejected = lines.where(F.col("problem").isNotNull()).select(
        "batch_id", "row_no", "line", F.col("problem").alias("reason")
    )
    commit.table(
        "rejected_lines",
        lookup_join(rejected, files.select("batch_id", "file_path"), "batch_id"),
    )


def _resolve_class_names(
    scored: DataFrame, classes: DataFrame, label: str, name: str
) -> DataFrame:
    model_class_name = F.get(
        "class_names", F.array_position("classes", F.col(label)).cast("int") - 1
    )
    resolved_name = F.when(
        F.col("class_names").isNotNull(), model_class_name
    ).otherwise(F.col(name))
    return with_class_names(scored, classes, label, name).withColumn(
        name, resolved_name
    )


def _record_runs(
    commit: Commit,
    experiment: str,
    files: DataFrame,
    predictions: DataFrame,
    confidence: Column | None = None,
) -> None:
    """Log one run per file that has a model.

    Its metrics are the prediction count, each class's count and percentage, and the mean confidence if available.
    """
    confidence_sum = F.sum(F.lit(confidence).cast("double")).alias("confidence")
    counts = evaluation.prediction_distribution(
        predictions, ["batch_id"], confidence_sum
    )

    def class_metric_map(suffix: str, value_col: str) -> Column:
        metric_name = F.concat(F.lit("class_"), F.col("prediction"), F.lit(suffix))
        return F.map_from_entries(
            F.collect_list(F.struct(metric_name, F.col(value_col).cast("double")))
        )

    per_file = counts.groupBy("batch_id", "batch_size").agg(
        F.map_concat(
            class_metric_map("_count", "n_predictions"),
            class_metric_map("_percent", "pct"),
        ).alias("class_metrics"),
        (F.sum("confidence") / F.col("batch_size")).alias("average_confidence"),
    )
    overall_metrics = F.create_map(
        F.lit("n_predictions"),
        F.coalesce("batch_size", F.lit(0)).cast("double"),
        F.lit("average_confidence"),
        F.col("average_confidence"),
    )
    param_cols = (
        "model_name",
        "resolved_version",
        "resolved_stage",
        "experiment",
        "run_id",
        "file_path",
        "n_lines",
    )
    record_file_runs(
        commit,
        files.where(F.col("model").isNotNull()).join(per_file, "batch_id", "left"),
        experiment,
        {name: F.col(name) for name in param_cols if name in files.columns},
        F.map_concat(overall_metrics, F.coalesce("class_metrics", F.create_map())),
    )
