"""Record job runs and read them back as the ``runs`` and ``run_metrics`` tables used by run analytics."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.scoring import SCORER_TYPE
from modelframes.session import create_local_df
from modelframes.sources.output import Commit, OutputFolder

RECORD_SCHEMA = """
    run_id string, experiment string, run_name string, model_type string, start_time timestamp,
    params map<string, string>, metrics map<string, double>, model_path string"""


@dataclass(frozen=True)
class Run:
    """Metadata for one experiment run. If ``model_type`` is set, the run saves a model under its ``run_id``."""

    experiment: str
    run_name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float]
    model_type: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def with_metrics(self, extra_metrics: Mapping[str, float]) -> Run:
        return replace(self, metrics={**self.metrics, **extra_metrics})


def record_runs(commit: Commit, runs: Iterable[Run]) -> None:
    """Write a training job's runs to the ``runs`` table. Intended for a small number of runs."""
    rows = [
        {
            **asdict(run),
            "params": {name: str(value) for name, value in run.params.items()},
            "model_path": (
                f"{commit.destination}/models/{run.run_id}" if run.model_type else None
            ),
        }
        for run in runs
    ]
    commit.table("runs", create_local_df(commit.spark, rows, RECORD_SCHEMA).coalesce(1))


def record_file_runs(
    commit: Commit,
    files: DataFrame,
    experiment: str,
    params: Mapping[str, Column],
    metrics: Column,
) -> None:
    """Record one run per row of ``files``. Run ids hash the experiment and batch id, so they are stable on retry."""
    params_map = F.create_map(
        *[
            part
            for name, value in params.items()
            for part in (F.lit(name), value.cast("string"))
        ]
    )
    records = files.select(
        F.md5(F.concat_ws(":", F.lit(experiment), "batch_id")).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        F.col("file_path").alias("run_name"),
        F.lit(None).cast("string").alias("model_type"),
        F.current_timestamp().alias("start_time"),
        F.map_filter(params_map, lambda _, value: value.isNotNull()).alias("params"),
        F.map_filter(metrics, lambda _, value: value.isNotNull()).alias("metrics"),
        F.lit(None).cast("string").alias("model_path"),
    )
    commit.table("runs", records)


def read_recorded_runs(folder: OutputFolder) -> DataFrame:
    """Read the runs recorded in ``folder``. Only successful jobs commit, so every run has status ``FINISHED``."""
    params = F.map_entries("params").cast(
        "array<struct<param_name string, param_value string>>"
    )
    columns = {
        "run_status": F.lit("FINISHED"),
        "params": params,
        "scorer": F.lit(None).cast(SCORER_TYPE),
    }
    return folder.appended("runs").withColumns(columns).drop("metrics")


def read_recorded_metrics(folder: OutputFolder) -> DataFrame:
    return folder.appended("runs").select(
        "run_id",
        F.explode("metrics").alias("metric_name", "metric_value"),
        F.col("start_time").alias("logged_at"),
    )
