"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from modelframes.session import create_local_df
from modelframes.sources.output import Commit, OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS, SCHEMAS

NAN = float("nan")
HEADER = ",".join(FEATURE_HEADERS.values())
MARCH_1 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at_hour(offset: float) -> datetime:
    return MARCH_1 + timedelta(hours=offset)


def table(spark: SparkSession, name: str, rows: list[dict[str, Any]]) -> DataFrame:
    """Create a DataFrame with the named platform table's schema. Columns missing from a row are null."""
    return create_local_df(spark, rows, SCHEMAS[name])


def records(df: DataFrame, *order_by: str) -> list[dict[str, Any]]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def files_added(folder: str, pattern: str = "*") -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the sizes of the new files under ``folder``."""
    existing_paths = set(Path(folder).rglob(pattern))
    sizes = []
    yield sizes
    sizes += [
        path.stat().st_size
        for path in set(Path(folder).rglob(pattern)) - existing_paths
        if path.is_file()
    ]


def crash_before_commit(successful_commits: int = 0) -> AbstractContextManager:
    """Inject and expect a failure after the job has staged its output but before it commits."""
    return _inject_commit_failure(2 * successful_commits)


def crash_after_commit() -> AbstractContextManager:
    """Inject and expect a failure right after the job's first commit."""
    return _inject_commit_failure(1)


@contextmanager
def _inject_commit_failure(moment: int) -> Iterator[None]:
    original_commit = OutputFolder.commit
    failpoint_counter = itertools.count()

    def maybe_fail() -> None:
        if next(failpoint_counter) == moment:
            raise RuntimeError("stopped for the test")

    @contextmanager
    def failing_commit(
        folder: OutputFolder, number: int | None = None
    ) -> Iterator[Commit]:
        with original_commit(folder, number) as staged:
            yield staged
            maybe_fail()
        maybe_fail()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(OutputFolder, "commit", failing_commit)
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (0,) if value is None else (2, value)


def _normalize_type(data_type: pa.DataType) -> Any:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type).removeprefix("large_")


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
