"""Tests that compare queries with hand-computed results on synthetic tables, or with pandas on the provided dataset."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from modelframes.queries import (
    evaluation,
    monitoring,
    preprocessing,
    profiling,
    runs,
    serving,
    splitting,
)
from modelframes.sources.tables import FEATURES
from tests.made_up import make_log_entries, version
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at_hour,
    table,
    collect_tuples,
)


@pytest.fixture
def on_tables(spark, tmp_path):
    def run(query, **tables):
        for name, rows in tables.items():
            table(spark, name, rows).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return query(spark, str(tmp_path))

    return run


@pytest.fixture(scope="module")
def specimens(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/specimens.parquet")
        .set_index("specimen_id")
        .sort_index()
    )


def rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_logged_runs():
    """Build run and metric rows where the final accuracy is 0.6 for ``a`` and 0.9 for ``b`` and ``c``.

    Run ``d`` failed, so queries should exclude it.
    """
    run_rows = [
        (run_id, "e", "FINISHED" if run_id < "d" else "FAILED", timestamp_at_hour(-i))
        for i, run_id in enumerate("abcd")
    ]
    accuracies = [
        ("a", 1.0, 1),
        ("a", 0.6, 2),
        ("a", NAN, 3),
        ("b", 0.9, 1),
        ("c", 0.9, 1),
        ("c", 0.2, 1),
        ("d", 0.1, 1),
    ]
    metric_rows = [
        (run_id, "accuracy", value, timestamp_at_hour(hour))
        for run_id, value, hour in accuracies
    ]
    return {
        "runs": rows_to_dicts("run_id experiment run_status start_time", *run_rows),
        "run_metrics": rows_to_dicts(
            "run_id metric_name metric_value logged_at", *metric_rows
        ),
    }


def make_logged_predictions():
    """Build prediction and label rows where only sample 1 has predictions from both arms and a label.

    Its label is later corrected and its champion prediction is duplicated.
    """
    predictions = [(1, "champion", 1, 0)] * 2 + [
        (1, "challenger", 2, 1),
        (2, "champion", 1, 0),
        (2, "challenger", 2, None),
    ]
    predictions += [(3, "champion", 1, 0), (3, "challenger", 2, 0)]
    log_rows = [(*row, row[2], "m", timestamp_at_hour(0)) for row in predictions]
    label_rows = (
        (1, 0, timestamp_at_hour(1)),
        (1, 1, timestamp_at_hour(2)),
        (1, None, timestamp_at_hour(3)),
        (2, 0, timestamp_at_hour(1)),
    )
    return {
        "prediction_log": rows_to_dicts(
            "sample_id arm model_version prediction batch_id model_name scored_at",
            *log_rows,
        ),
        "ground_truth": rows_to_dicts("sample_id class_label labeled_at", *label_rows),
    }


def test_request_resolves_by_version_then_stage_then_production_default(on_tables):
    versions = [
        version("m", 1, "Production"),
        version("m", 3, "Production"),
        version("m", 5, "Staging"),
    ]
    request_rows = (
        (1, "m", 1, "Staging"),
        (2, "m", None, "Staging"),
        *[(3, "m", None, None)] * 2,
        (4, "m", 2, "Staging"),
    )
    requests = rows_to_dicts(
        "request_id model_name model_version stage", *request_rows, (5, "M", None, None)
    )
    resolved_df = on_tables(
        serving.resolve_version, model_versions=versions, serving_requests=requests
    )
    assert collect_tuples(
        resolved_df, "request_id", "resolved_by", "resolved_version", "latest_version"
    ) == [
        (1, "version", 1, 5),
        (2, "stage", 5, 5),
        (3, "default", 3, 5),
        (4, "version", None, 5),
        (5, "default", None, None),
    ]


def test_leaderboard_stats_use_latest_metrics_of_finished_runs(on_tables):
    stats_df = on_tables(runs.leaderboard_stats, **make_logged_runs())
    assert_same_rows(
        collect_tuples(stats_df), [("e", 3, 0.9, 0.6, 0.8, math.sqrt(0.03), None)]
    )


def test_best_by_metric_breaks_ties_by_earliest_run(on_tables):
    assert collect_tuples(on_tables(runs.best_by_metric, **make_logged_runs())) == [
        ("e", "accuracy", "c", 0.9, "a", 0.6)
    ]


def test_pair_predictions_requires_both_predictions_and_a_label(on_tables):
    pairs_df = on_tables(evaluation.pair_predictions, **make_logged_predictions())
    assert collect_tuples(
        pairs_df, "sample_id", "challenger_version", "champion", "challenger", "actual"
    ) == [(1, 2, 0, 1, 1)]


def test_append_log_retains_both_provisional_and_final_entries(on_tables):
    provisional_entries = make_log_entries("m", [None], first_id=1) * 2
    appended_df = on_tables(
        monitoring.append_log,
        performance_log=provisional_entries,
        **make_logged_predictions(),
    )
    assert collect_tuples(appended_df, "batch_id", "batch_size", "accuracy") == [
        (1, 3, 0.5),
        (1, 10, None),
        (2, 2, 1.0),
    ]


def test_bind_features_maps_positional_values_to_feature_names(on_tables):
    payloads = '{"features": [1, 2, 3, 4.5]}', '{"features": [1]}', "{}"
    requests = rows_to_dicts(
        "request_id payload endpoint",
        *[(*row, "/predict") for row in enumerate(payloads)],
    )
    assert collect_tuples(
        on_tables(serving.bind_features, serving_requests=requests)
    ) == [
        (0, 1.0, 2.0, 3.0, 4.5, None),
        (1, None, None, None, None, "Expected 4 features, got 1"),
    ]


def test_statistics_by_variety_are_rounded_to_one_decimal(spark, data_dir, specimens):
    expected_means = (
        specimens.groupby("variety")[list(FEATURES)].mean().stack().dropna()
    )
    stats_pdf = (
        profiling.class_feature_stats(spark, data_dir)
        .dropna(subset=["variety", "mean_value"])
        .toPandas()
    )
    assert stats_pdf.set_index(
        ["variety", "feature"]
    ).mean_value.to_dict() == pytest.approx(expected_means.to_dict(), abs=0.0501)
    assert (stats_pdf.mean_value == stats_pdf.mean_value.round(1)).all()


def test_approximate_medians_are_near_50th_percentile(spark, data_dir, specimens):
    vectors = np.stack(pd.read_parquet(f"{data_dir}/embeddings.parquet").embedding)
    summary_pdf = (
        profiling.describe_features_approx(spark, data_dir)
        .toPandas()
        .sort_values("feature_no")
    )
    assert (vectors <= summary_pdf.median_value.to_numpy()).mean(
        axis=0
    ) == pytest.approx(0.5, abs=0.01)

    imputed_pdf = (
        preprocessing.impute_median_approx(spark, data_dir)
        .toPandas()
        .set_index("specimen_id")
        .sort_index()
    )
    features_pdf = specimens[list(FEATURES)]
    assert imputed_pdf[list(FEATURES)].equals(
        features_pdf.fillna(features_pdf.quantile(0.5, interpolation="lower"))
    )


def test_exported_sample_contains_ten_unmodified_specimens(spark, data_dir, specimens):
    sample_pdf = splitting.export_sample_csv(spark, data_dir).toPandas()
    assert len(sample_pdf) == 10 and set(sample_pdf.population) == {len(specimens)}
    assert len(sample_pdf.merge(specimens[list(FEATURES)].drop_duplicates())) == 10
