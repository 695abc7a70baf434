"""Tests for run analytics, fold score summaries and exports, using synthetic runs."""

from __future__ import annotations

from datetime import timedelta

import pytest

from modelframes.operators import runs
from modelframes.plans.exports import export_run_results, export_sample, load_run_facts
from modelframes.sources.files import read_json_document, read_labeled_csv
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS, FEATURES
from modelframes.sources.uploads import Uploads
from tests.support import NAN, timestamp_at_hour, records, table, collect_tuples

SPECIAL_CHARS_TEXT = 'a "quoted", multi\nline \\ text: größer 🌼'
METRIC_RECORDS = [
    ("a", "accuracy", 0.99, 0),
    ("a", "accuracy", 0.90, 1),
    ("a", "accuracy", 0.95, 1),
    ("a", "accuracy", NAN, 2),
    ("a", "Accuracy", 0.1 + 0.2, 3),
    ("b", "accuracy", 0.95, 0),
    ("b", "training_time_seconds", 0.01, 0),
    ("failed", "accuracy", 1.0, 0),
    ("unknown", "accuracy", 1.0, 0),
]


def make_metrics_table(spark, metric_records):
    rows = [
        {
            "run_id": run_id,
            "metric_name": name,
            "metric_value": value,
            "logged_at": timestamp_at_hour(hour),
        }
        for run_id, name, value, hour in metric_records
    ]
    return table(spark, "run_metrics", rows)


@pytest.fixture
def run_table(spark):
    params = [
        {"param_name": "z", "param_value": SPECIAL_CHARS_TEXT},
        {"param_name": "Z", "param_value": ""},
    ]
    rows = [
        {
            "run_id": "a",
            "start_time": timestamp_at_hour(0) + timedelta(microseconds=1),
            "params": params,
        },
        {"run_id": "b", "start_time": timestamp_at_hour(0), "params": []},
        {"run_id": "bare", "start_time": timestamp_at_hour(0)},
        {
            "run_id": "failed",
            "start_time": timestamp_at_hour(5),
            "run_status": "FAILED",
        },
    ]
    return table(
        spark,
        "runs",
        [{"experiment": "e", "run_status": "FINISHED", **row} for row in rows],
    )


def make_scores_table(spark, scores_by_candidate):
    rows = [
        {
            "run_id": run_id,
            "candidate_no": candidate_no,
            "fold": fold,
            "metric_name": "accuracy",
            "train_score": 0.95,
            "test_score": score,
        }
        for (run_id, candidate_no), scores in scores_by_candidate.items()
        for fold, score in enumerate(scores, 1)
    ]
    return table(spark, "fold_scores", rows)


def test_rankings_use_latest_metrics_and_break_ties_by_earliest_run(spark, run_table):
    leaderboard_df = runs.leaderboard(
        run_table, make_metrics_table(spark, METRIC_RECORDS)
    )
    assert collect_tuples(
        runs.top_models(leaderboard_df), "place", "run_id", "accuracy"
    ) == [(1, "b", 0.95), (2, "a", 0.95)]
    assert collect_tuples(
        runs.experiment_winners(leaderboard_df), "award", "run_id", "score"
    ) == [
        ("best_accuracy", "b", 0.95),
        ("fast_and_accurate", "b", 0.95),
        ("fastest", "b", 0.01),
        ("latest", "a", None),
        ("slowest", "b", 0.01),
    ]


def test_json_export_preserves_special_characters_and_precision(
    spark, run_table, output
):
    first_run, *other_runs = records(
        export_run_results(
            run_table, make_metrics_table(spark, METRIC_RECORDS), output, "a test"
        ),
        "run_id",
    )
    assert first_run["start_time"] == timestamp_at_hour(0) + timedelta(microseconds=1)
    assert [
        tuple(entry.values()) for entry in first_run["params"] + first_run["metrics"]
    ] == [
        ("Z", ""),
        ("z", SPECIAL_CHARS_TEXT),
        ("Accuracy", 0.1 + 0.2),
        ("accuracy", 0.95),
    ]
    assert (other_runs[1]["params"], other_runs[1]["metrics"]) == ([], [])
    metadata = read_json_document(
        spark, OutputFolder(spark, output).latest_path("metadata.json")
    )
    assert (metadata["source"], metadata["record_count"]) == ("a test", 4)


def test_incremental_run_facts_load_matches_full_build(spark, run_table, output):
    for batch in (METRIC_RECORDS[2:], METRIC_RECORDS[:2], METRIC_RECORDS[:2]):
        facts_df = load_run_facts(run_table, make_metrics_table(spark, batch), output)
    assert collect_tuples(facts_df) == collect_tuples(
        runs.build_run_facts(run_table, make_metrics_table(spark, METRIC_RECORDS))
    )
    assert facts_df.count() == 7


def test_exported_sample_round_trips_and_is_a_valid_upload(spark, output):
    feature_values = dict(zip(FEATURES, [0.1 + 0.2, 1e-300, NAN, None]))
    specimens_df = table(
        spark,
        "specimens",
        [{"specimen_id": i, "class_label": 1, **feature_values} for i in range(30)],
    )
    sample_df = export_sample(
        specimens_df, "specimen_id", FEATURE_HEADERS, output, n_rows=4, seed=7
    )
    assert collect_tuples(sample_df.drop("specimen_id")) == [
        (sample_no, 0.1 + 0.2, 1e-300, None, None) for sample_no in (1, 2, 3, 4)
    ]
    uploads = Uploads.from_folder(
        spark, OutputFolder(spark, output).latest_path("sample")
    )
    assert collect_tuples(uploads.files, "header", "n_lines") == [
        (["sample_no", "specimen_id", *FEATURE_HEADERS.values()], 4)
    ]


def test_read_labeled_csv_uses_last_column_as_label(spark, tmp_path):
    (tmp_path / "labeled.csv").write_text(
        "a (cm),b.c,species\n1,NaN,rose\n2,0.5,tulip\n"
    )
    labeled_df = read_labeled_csv(spark, str(tmp_path))
    assert labeled_df.dtypes == [
        ("a (cm)", "double"),
        ("b.c", "double"),
        ("class_label", "string"),
    ]
    assert collect_tuples(labeled_df) == [(1.0, None, "rose"), (2.0, 0.5, "tulip")]
