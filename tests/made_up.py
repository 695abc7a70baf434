"""Synthetic test data for a minimal platform: a model registry, uploads and performance log entries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelframes.sources.uploads import Uploads
from tests.support import HEADER, timestamp_at_hour, table

# Predicts 1 if the first feature is above 5, otherwise 0.
ACCURATE_SCORER = [
    {"class_label": 1, "intercept": -10.0, "weights": [2.0, 0.0, 0.0, 0.0]},
    {"class_label": 0, "intercept": 0.0, "weights": [0.0, 0.0, 0.0, 0.0]},
]
# The class scores always tie, so it always predicts 0.
CONSTANT_SCORER = [
    {"class_label": label, "intercept": 0.0, "weights": [0.0] * 4} for label in (1, 0)
]


def version(
    model_name: str, model_version: int, stage: str, run_id: str | None = None
) -> dict[str, Any]:
    timestamps = {
        "creation_timestamp": 1_000 * model_version,
        "last_updated_timestamp": 2_000 * model_version,
    }
    return {
        "model_name": model_name,
        "model_version": model_version,
        "stage": stage,
        "run_id": run_id,
        **timestamps,
    }


def make_registry_with_scorers(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build a registry where ``sorter`` has a constant model in Production and accurate ones before and after it."""
    versions = [
        version("sorter", 1, "Production"),
        version("sorter", 2, "Archived", "sound"),
        version("sorter", 9, "Production", "blind"),
        version("sorter", 10, "Staging", "sound"),
        version("unsaved", 1, "Production", "unsaved"),
    ]
    runs = [
        {
            "run_id": "blind",
            "experiment": "trials",
            "start_time": timestamp_at_hour(-3),
            "scorer": CONSTANT_SCORER,
        },
        {
            "run_id": "sound",
            "experiment": "trials",
            "start_time": timestamp_at_hour(-2),
            "scorer": ACCURATE_SCORER,
        },
        {
            "run_id": "unsaved",
            "experiment": "trials",
            "start_time": timestamp_at_hour(-1),
        },
    ]
    return table(spark, "model_versions", versions), table(spark, "runs", runs)


def make_uploads(spark: SparkSession, *files: dict[str, Any]) -> Uploads:
    """Build uploads with batch ids starting at 1 and ``sorter`` as the default model name."""
    rows = [
        {
            "batch_id": i,
            "file_path": f"in/{i}.csv",
            "received_at": timestamp_at_hour(-i / 100),
            "model_name": "sorter",
            **file,
        }
        for i, file in enumerate(files, 1)
    ]
    return Uploads.from_table(table(spark, "batch_files", rows))


def make_labeled_csv(n_negative: int, n_positive: int) -> str:
    """Build labeled CSV text that only ``ACCURATE_SCORER`` classifies without errors."""
    return "\n".join(
        [f"{HEADER},class", *["1,0,0,0,0"] * n_negative, *["9,0,0,0,1"] * n_positive]
    )


def make_log_entries(
    model_name: str, accuracies: list[float | None], first_id: int = 1_000
) -> list[dict[str, Any]]:
    """Build hourly log entries ending an hour before March 1. An accuracy of None marks an unlabeled batch."""
    return [
        {
            "batch_id": first_id + i,
            "logged_at": timestamp_at_hour(i - len(accuracies)),
            "model_name": model_name,
            "version_text": "9",
            "batch_size": 10,
            "has_labels": accuracy is not None,
            "accuracy": accuracy,
        }
        for i, accuracy in enumerate(accuracies)
    ]
