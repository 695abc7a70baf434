"""Shared output location that lets each job read the results of earlier jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelframes.plans.tracking import stored_log
from modelframes.session import create_local_df, union_all
from modelframes.sources import files
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import read_recorded_metrics, read_recorded_runs
from modelframes.sources.tables import SCHEMAS, read_table

# Output folder names for the registry and the performance log.
REGISTRY, MONITORING = "registry", "monitoring"


@dataclass(frozen=True)
class Workspace:
    """A root directory with one output folder per job type.

    ``tables`` optionally points to existing platform tables, which are used as read-only initial state.
    """

    spark: SparkSession
    root: str
    tables: str | None = None

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a platform table, or return an empty DataFrame if it does not exist."""
        if self.tables and files.exists(self.spark, f"{self.tables}/{name}.parquet"):
            return read_table(self.spark, self.tables, name)
        return create_local_df(self.spark, [], SCHEMAS[name])

    def runs(self) -> DataFrame:
        outputs = self._folder("*")
        return (
            union_all([self.table("runs"), read_recorded_runs(outputs)])
            if outputs.paths("runs")
            else self.table("runs")
        )

    def run_metrics(self) -> DataFrame:
        outputs = self._folder("*")
        base_metrics = self.table("run_metrics")
        return (
            base_metrics.unionByName(read_recorded_metrics(outputs))
            if outputs.paths("runs")
            else base_metrics
        )

    def versions(self) -> DataFrame:
        return (
            self._folder(REGISTRY)
            .latest("model_versions", self.table("model_versions"))
            .drop("is_new")
        )

    def commands(self) -> DataFrame:
        """Return the registry commands that were applied successfully."""
        command_log = self._folder(REGISTRY).appended("commands")
        return (
            self.table("registry_events").limit(0)
            if command_log is None
            else command_log.where("rejection IS NULL")
        )

    def performance_log(self) -> DataFrame:
        return stored_log(self._folder(MONITORING)).read(self.table("performance_log"))

    def _folder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.output(name))
