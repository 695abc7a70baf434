"""Output directories with atomic commits of job results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelframes.sources import files


@dataclass(frozen=True)
class Commit:
    """The named outputs of one job execution, staged under ``root`` and moved to ``destination`` on commit."""

    spark: SparkSession
    root: str
    destination: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, df: DataFrame, **options: Any) -> DataFrame:
        """Write ``df`` as Parquet and read it back. The returned DataFrame is valid only until the commit completes."""
        df.write.options(**options).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        files.write_csv(df, self.path(name))

    def json(self, name: str, df: DataFrame) -> None:
        files.write_json(df, self.path(name))

    def document(self, name: str, content: Any) -> None:
        files.write_json_document(self.spark, content, self.path(name))


@dataclass(frozen=True)
class OutputFolder:
    """A single-writer directory of numbered commits, laid out as ``commit-00000001/<result>``.

    A job writes to a staging directory that is renamed once all outputs are complete. Readers never see partial
    output from a failed job, and nothing is overwritten or deleted.
    """

    spark: SparkSession
    root: str

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Commit]:
        """Stage the next commit and publish it on success. Pass ``number`` to avoid listing existing commits."""
        number = number or self.last_commit() + 1
        staging_dir = f"{self.root}/staging-{uuid.uuid4().hex}"
        file_system, source = files.resolve_hadoop_path(self.spark, staging_dir)
        _, target = files.resolve_hadoop_path(self.spark, self._commit_path(number))
        file_system.mkdirs(source)
        yield Commit(
            self.spark,
            staging_dir,
            file_system.makeQualified(target).toString(),
            number,
        )
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"Another job has committed to {self.root} in the meantime.")

    def has_commit(self, number: int) -> bool:
        return files.exists(self.spark, self._commit_path(number))

    def paths_in(self, number: int, name: str) -> list[str]:
        """Return the output paths matching ``name`` in the given commit."""
        return self._glob(f"commit-{number:08d}/{name}")

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max(
            (int(path.rsplit("-", 1)[1]) for path in self._glob("commit-*")), default=0
        )

    def paths(self, name: str) -> list[str]:
        """Return the output paths matching ``name`` across all commits, oldest first."""
        return self._glob(f"commit-*/{name}")

    def latest_path(self, name: str) -> str:
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"No commit in {self.root} holds {name}.")
        return paths[-1]

    def latest(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Read the latest version of a table written as full snapshots, or return ``default`` if there is none."""
        paths = self.paths(name)
        return self.spark.read.parquet(paths[-1]) if paths else default

    def appended(self, name: str) -> DataFrame | None:
        """Read an append-only table across all commits, or return ``None`` if no commit contains it."""
        paths = self.paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commit-{number:08d}"

    def _glob(self, pattern: str) -> list[str]:
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.spark, f"{self.root}/{pattern}"
        )
        return sorted(
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path) or []
        )
