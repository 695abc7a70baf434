"""Queries that export tables to CSV and JSON and read them back to verify a lossless round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.plans.exports import export_csv, export_json
from modelframes.queries.profiling import load_labeled_table
from modelframes.session import new_scratch_path
from modelframes.sources.tables import FEATURE_HEADERS, read_table


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labeled table to CSV using the feature header names, then read it back."""
    labeled_df = load_labeled_table(spark, data_dir)
    return export_csv(
        labeled_df.withColumnsRenamed(FEATURE_HEADERS),
        new_scratch_path(spark, "export"),
        "specimens",
    ).toDF(*labeled_df.columns)


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export logged predictions as nested JSON with source, export time and count metadata, then read them back."""
    predictions = read_table(spark, data_dir, "prediction_log").distinct()
    records = predictions.select(
        "sample_id",
        "arm",
        "scored_at",
        F.struct("model_name", "model_version").alias("model"),
        "prediction",
    )
    exported_df = export_json(
        records, new_scratch_path(spark, "export"), "predictions", source=data_dir
    )
    return exported_df.select("sample_id", "arm", "scored_at", "model.*", "prediction")


EXPORTED_PREDICTIONS_SQL = "SELECT DISTINCT sample_id, arm, scored_at, model_name, model_version, prediction FROM prediction_log"
