"""Tests that streaming results match batch results regardless of micro-batch order, size or a mid-stream failure."""

from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelframes.models.logistic import SoftmaxClassifier
from modelframes.queries import monitoring, serving
from modelframes.queries.shared import read_registry_tables
from modelframes.sources.model_store import save_model
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import Run, record_runs, read_recorded_runs
from modelframes.sources.tables import FEATURES, stream_files, stream_table
from modelframes.streaming.monitoring import (
    get_daily_log_table,
    track_daily_metrics,
    get_verdicts_table,
    watch_degradation,
)
from modelframes.streaming.serving import (
    read_line_predictions,
    read_responses,
    serve_lines,
    serve_requests,
)
from tests.made_up import version
from tests.support import (
    assert_same_rows,
    timestamp_at_hour,
    records,
    run_sql,
    settings,
    crash_after_commit,
    crash_before_commit,
    table,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, data_dir, tmp_path):
    """Return a function that streams a shuffled table through a job as three overlapping files.

    The job crashes before committing the second micro-batch and is then restarted.
    """

    def run(table_name, start_query):
        source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        first_indices, second_indices, third_indices = np.array_split(
            np.random.default_rng(2).permutation(len(source_table)), 3
        )
        input_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        input_dir.mkdir(parents=True)

        def process_available_files():
            start_query(
                stream_table(
                    spark, str(input_dir.parent), table_name, files_per_delivery=1
                )
            ).awaitTermination()

        pq.write_table(source_table.take(first_indices), input_dir / "1.parquet")
        pq.write_table(source_table.take(second_indices), input_dir / "2.parquet")
        with crash_before_commit(successful_commits=1):
            process_available_files()
        pq.write_table(
            source_table.take(
                [*third_indices, *first_indices[:30], *second_indices[:30]]
            ),
            input_dir / "3.parquet",
        )
        process_available_files()

    return run


def assert_equals_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(records(df.select(expected.column_names)), expected.to_pylist())


def test_daily_metrics_deduplicate_and_assign_late_rows_to_their_utc_day(
    spark, data_dir, output, deliver
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        deliver(
            "prediction_log",
            lambda stream: track_daily_metrics(
                stream, stream_table(spark, data_dir, "ground_truth"), output
            ),
        )
    assert len(OutputFolder(spark, output).paths("daily_log/changes")) == 3
    assert_equals_sql(
        get_daily_log_table(OutputFolder(spark, output)).read(),
        monitoring.DAILY_METRICS_SQL,
        data_dir,
    )


def test_daily_log_handles_late_labels_corrections_and_very_late_duplicates(
    spark, tmp_path, output
):
    def make_prediction(sample_id, day):
        common_fields = {
            "arm": "champion",
            "model_name": "sorter",
            "model_version": 1,
            "prediction": 1,
        }
        return {
            "sample_id": sample_id,
            "scored_at": timestamp_at_hour(24 * day),
            **common_fields,
        }

    def make_label(sample_id, class_label, hour):
        return {
            "sample_id": sample_id,
            "class_label": class_label,
            "labeled_at": timestamp_at_hour(hour),
        }

    def ingest_and_read_log(**rows_by_table):
        for name, rows in rows_by_table.items():
            table(spark, name, rows).coalesce(1).write.parquet(
                str(tmp_path / name), mode="append"
            )
        streams = [
            stream_files(spark, str(tmp_path / name), name)
            for name in ("prediction_log", "ground_truth")
        ]
        (query := track_daily_metrics(*streams, output)).awaitTermination()
        assert not query.lastProgress["stateOperators"]
        entries = collect_tuples(
            get_daily_log_table(OutputFolder(spark, output)).read(),
            "window_start",
            "batch_size",
            "accuracy",
        )
        return [entry[1:] for entry in entries]

    large_sample_id = 2**22 + 1
    initial_predictions = [make_prediction(1, 0), make_prediction(2, 0)]
    assert ingest_and_read_log(
        prediction_log=initial_predictions,
        ground_truth=[make_label(large_sample_id, 1, 0)],
    ) == [(2, None)]
    late_labels = [make_label(1, 1, 5), make_label(2, 1, 5)]
    assert ingest_and_read_log(
        prediction_log=[make_prediction(large_sample_id, 400)], ground_truth=late_labels
    ) == [(2, 1.0), (1, 1.0)]
    corrected_and_stale_labels = [make_label(1, 0, 6), make_label(2, 0, 4)]
    assert ingest_and_read_log(
        prediction_log=initial_predictions, ground_truth=corrected_and_stale_labels
    ) == [(2, 0.5), (1, 1.0)]


def test_micro_batch_referencing_201_saved_models_is_fully_served(
    spark, tmp_path, output
):
    models_folder = OutputFolder(spark, str(tmp_path / "models"))
    runs = [Run("many", "constant", {}, {}, "LogisticRegression") for _ in range(201)]
    with models_folder.commit() as commit:
        for label, run in enumerate(runs):
            coefficients = [{"class_label": label, "intercept": 0.0, "weights": [0.0]}]
            save_model(
                commit,
                run.run_id,
                SoftmaxClassifier(FEATURES[:1], (label,), coefficients),
                [],
            )
        record_runs(commit, runs)
    versions_df = table(
        spark,
        "model_versions",
        [version("m", i, "None", run.run_id) for i, run in enumerate(runs)],
    )
    base_request = {
        "model_name": "m",
        "endpoint": "line",
        "payload": "1,2,3,4",
        "received_at": timestamp_at_hour(0),
    }
    requests = [
        {"request_id": i, "model_version": i, **base_request} for i in range(202)
    ]
    table(spark, "serving_requests", requests).write.parquet(str(tmp_path / "inbox"))

    request_stream = stream_files(spark, str(tmp_path / "inbox"), "serving_requests")
    serve_lines(
        request_stream, versions_df, read_recorded_runs(models_folder), output
    ).awaitTermination()
    predictions = collect_tuples(
        read_line_predictions(spark, output), "request_id", "prediction"
    )
    assert predictions == [*enumerate(range(201)), (201, None)]


def test_degradation_verdicts_preserve_lookback_windows_across_micro_batches(
    spark, data_dir, output, deliver
):
    deliver("performance_log", lambda stream: watch_degradation(stream, output))
    assert len(OutputFolder(spark, output).paths("verdicts/changes")) == 3
    assert_equals_sql(
        get_verdicts_table(OutputFolder(spark, output)).read(),
        monitoring.LATEST_VERDICTS_SQL,
        data_dir,
    )


def test_requests_are_served_exactly_once(spark, data_dir, output, deliver):
    deliver(
        "serving_requests",
        lambda stream: serve_requests(
            stream, *read_registry_tables(spark, data_dir), output
        ),
    )
    responses_df = read_responses(spark, output).withColumn("body", F.to_json("body"))
    assert collect_tuples(responses_df) == collect_tuples(
        serving.build_responses(spark, data_dir)
    )


def test_replaying_committed_micro_batch_is_idempotent(spark, data_dir, tmp_path):
    def process_available_files():
        serve_requests(
            stream_table(spark, data_dir, "serving_requests"),
            *read_registry_tables(spark, data_dir),
            str(tmp_path),
        ).awaitTermination()

    with crash_after_commit():
        process_available_files()
    process_available_files()
    assert OutputFolder(spark, str(tmp_path)).last_commit() == 1


def test_streamed_responses_flatten_to_lists_of_predictions(spark, data_dir):
    expected = []
    for request_id, status_code, body_json in collect_tuples(
        serving.build_responses(spark, data_dir)
    ):
        body = json.loads(body_json)
        predictions = body.get("predictions", [body.get("prediction")])
        expected.append(
            (
                request_id,
                status_code,
                *(
                    (predictions, len(predictions), *body["model_info"].values())
                    if status_code == 200
                    else [None] * 5
                ),
            )
        )
    assert collect_tuples(serving.stream_serve_requests(spark, data_dir)) == expected
