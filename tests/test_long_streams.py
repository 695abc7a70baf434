"""Tests that a stream's reads per micro-batch stay bounded over twenty micro-batches and a restart."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.models.catalog import KNN, RANDOM_FOREST
from modelframes.plans import run_models
from modelframes.plans.training import fit_and_save
from modelframes.queries.monitoring import DAILY_METRICS_SQL
from modelframes.shipping import Shipped
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import read_recorded_runs
from modelframes.sources.tables import FEATURES, SPECIMEN_ROLES, stream_table
from modelframes.streaming.deliveries import StateStore
from modelframes.streaming.monitoring import get_daily_log_table, track_daily_metrics
from modelframes.streaming.serving import read_line_predictions, serve_lines
from tests.made_up import version
from tests.support import (
    timestamp_at_hour,
    settings,
    crash_before_commit,
    table,
    collect_tuples,
)
from tests.test_streams import assert_equals_sql

N_DELIVERIES, ROWS = 20, 3_000


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scan, before any filter is applied."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture
def rows_read(monkeypatch) -> dict[int, int]:
    """Record the number of state rows each micro-batch scans, keyed by zero-based batch index."""
    scanned_by_batch = {}
    original_exchange = StateStore.exchange

    def spy_exchange(store, rows, commit):
        state_df = original_exchange(store, rows, commit)
        scanned_by_batch[commit.number - 1] = (
            0 if state_df is None else count_scanned_rows(state_df.select())
        )
        return state_df

    monkeypatch.setattr(StateStore, "exchange", spy_exchange)
    return scanned_by_batch


def write_input_batch(input_dir: Path, name: str, batch_id: int, **columns) -> None:
    n_rows = len(next(iter(columns.values())))
    path = input_dir / f"{name}.parquet" / f"{batch_id}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    column_values = {
        col_name: values if np.ndim(values) else [values] * n_rows
        for col_name, values in columns.items()
    }
    pq.write_table(pa.table(column_values), path)
    os.utime(path, (batch_id + 1, batch_id + 1))


def run_with_restart(spark, start_query) -> None:
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"},
    ):
        with crash_before_commit(successful_commits=N_DELIVERIES // 2):
            start_query().awaitTermination()
        start_query().awaitTermination()


def test_daily_metrics_scan_only_key_ranges_of_late_labels_and_duplicates(
    spark, tmp_path, output, rows_read
):
    input_dir = tmp_path / "inbox"
    model_columns = {
        "arm": "champion",
        "model_name": "sorter",
        "model_version": np.int32(1),
    }
    for batch_id in range(N_DELIVERIES):
        # Each batch labels the previous batch's samples, duplicates a very early sample and corrects another's label.
        ids = np.append(batch_id * ROWS + np.arange(ROWS), batch_id)
        timestamps = [timestamp_at_hour(sample_id / 500) for sample_id in ids.tolist()]
        write_input_batch(
            input_dir,
            "prediction_log",
            batch_id,
            sample_id=ids,
            scored_at=timestamps,
            prediction=ids % 3,
            **model_columns,
        )
        labeled_ids = np.append((batch_id - 1) * ROWS + np.arange(ROWS), 100 + batch_id)
        labels = (labeled_ids + batch_id * (labeled_ids % 4 == 0)) % 3
        write_input_batch(
            input_dir,
            "ground_truth",
            batch_id,
            sample_id=labeled_ids,
            class_label=labels,
            labeled_at=timestamp_at_hour(batch_id),
        )

    streams = [
        stream_table(spark, str(input_dir), name, 1)
        for name in ("prediction_log", "ground_truth")
    ]
    run_with_restart(spark, lambda: track_daily_metrics(*streams, output))
    assert_equals_sql(
        get_daily_log_table(OutputFolder(spark, output)).read(),
        DAILY_METRICS_SQL,
        str(input_dir),
    )
    assert (
        len(rows_read) == N_DELIVERIES and max(rows_read.values()) < 4 * ROWS
    ), rows_read
    assert ROWS <= rows_read[N_DELIVERIES - 1] < 1.05 * rows_read[3]


def test_request_stream_loads_each_model_once_and_drops_very_late_duplicates(
    spark, tmp_path, output, rows_read, monkeypatch
):
    feature_exprs = [f"id AS {name}" for name in FEATURES]
    train_df = spark.range(40).selectExpr(
        "id AS specimen_id", "id DIV 20 AS class_label", *feature_exprs
    )
    models_dir = str(tmp_path / "models")
    input_dir = tmp_path / "inbox"
    runs = [
        fit_and_save(train_df, SPECIMEN_ROLES, family, models_dir)
        for family in (RANDOM_FOREST, KNN)
    ]
    versions_df = table(
        spark,
        "model_versions",
        [version("m", i, "None", run.run_id) for i, run in enumerate(runs)],
    )
    for batch_id in range(N_DELIVERIES):
        ids = np.append(
            batch_id * ROWS // 10 + np.arange(-10 * bool(batch_id), ROWS // 10),
            batch_id,
        )
        request_columns = {
            "model_name": "m",
            "model_version": (ids // 2 % 2).astype(np.int32),
            "endpoint": "line",
        }
        timestamps = [
            timestamp_at_hour(request_id / 1e4) for request_id in ids.tolist()
        ]
        payloads = np.where(ids % 2, "35,35,35,35", "5,5,5,5")
        write_input_batch(
            input_dir,
            "serving_requests",
            batch_id,
            request_id=ids,
            received_at=timestamps,
            payload=payloads,
            **request_columns,
        )

    call_counts = Counter()
    original_load = run_models.load_model_at
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        run_models,
        "load_model_at",
        lambda *args: call_counts.update([args[1]]) or original_load(*args),
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: call_counts.update([type(value)]) or original_broadcast(value),
    )
    request_stream = stream_table(spark, str(input_dir), "serving_requests", 1)
    recorded_runs = read_recorded_runs(OutputFolder(spark, models_dir))
    run_with_restart(
        spark, lambda: serve_lines(request_stream, versions_df, recorded_runs, output)
    )

    predictions = collect_tuples(
        read_line_predictions(spark, output), "request_id", "prediction"
    )
    assert predictions == [
        (request_id, request_id % 2) for request_id in range(N_DELIVERIES * ROWS // 10)
    ]
    assert list(call_counts.values()) == [
        2,
        2,
        2,
        2,
    ], "each of two starts loads and broadcasts each of two models once"
    assert rows_read[N_DELIVERIES - 1] < 1.05 * rows_read[3], rows_read


def test_state_store_persists_sparse_null_and_extreme_keys(spark, output):
    extreme_keys_df = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "key bigint"
    )
    keys_df = (
        spark.range(20_000)
        .select(F.shiftleft(F.xxhash64("id"), 30).alias("key"))
        .union(extreme_keys_df)
    )
    folder = OutputFolder(spark, output)
    for expected in (None, collect_tuples(keys_df)):
        with folder.commit() as commit:
            state_df = StateStore(folder, "keys", F.col("key"), 22).exchange(
                keys_df, commit
            )
        assert (state_df and collect_tuples(state_df)) == expected


def test_worker_cache_evicts_least_recently_used_model(spark):
    def access_models(_):
        return [broadcasts[name].get() for name in "abacab"]

    broadcasts = {
        name: Shipped(spark, name, lambda value: (value, os.urandom(8)), 100 << 20)
        for name in "abc"
    }
    instances = spark.sparkContext.parallelize([0], 1).flatMap(access_models).collect()
    assert Counter(name for name, _ in set(instances)) == {"a": 1, "b": 2, "c": 1}
