"""Tests for reading and scoring uploaded CSV files, using synthetic files, many of them deliberately malformed."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelframes.operators.csv_lines import infer_column_types
from modelframes.operators.monitoring import LookBack
from modelframes.operators.registry import with_resolved_model
from modelframes.plans.batch_scoring import (
    predict_uploads,
    score_lines,
    evaluate_model_on_uploads,
)
from modelframes.plans.ingestion import ingest_uploads
from modelframes.plans.validation import roll_back_degraded, validate_uploads
from modelframes.sources.output import OutputFolder
from modelframes.sources.run_records import read_recorded_metrics, read_recorded_runs
from modelframes.sources.tables import FEATURE_HEADERS
from modelframes.sources.uploads import Address, Uploads
from tests.made_up import (
    make_labeled_csv,
    make_log_entries,
    make_registry_with_scorers,
    make_uploads,
)
from tests.support import (
    HEADER,
    MARCH_1,
    assert_same_rows,
    get_executed_plan,
    settings,
    crash_before_commit,
    table,
    collect_tuples,
)

MESSY_CSV = (
    "\r\n  \n"
    " tray , petal width (cm),petal length (cm),sepal width (cm), sepal length (cm) ,sepal length (cm),class\r\n"
    "a,4,3,2, 9 ,x,+1\r\n"
    "\n"
    "b,4,3,2,1,x,1.0\n"
    "c,4,3,2,1,x\n"
    "d,4,3,2,1,x,0,\n"
    "e,4,3,NaN,1,x,0\n"
    "f,4,3,2,1e308,x,1234567890123456789"
)


@pytest.fixture
def folder(spark, output):
    return OutputFolder(spark, output)


def test_ingestion_parses_valid_lines_and_quarantines_invalid_lines_once(spark, folder):
    files = [
        {"data_csv": text}
        for text in (
            MESSY_CSV,
            None,
            "",
            f"{HEADER},class\n",
            "Sepal Length (cm),class\n1,0",
        )
    ]
    ingest_uploads(make_uploads(spark, *files[:2]), folder.root)
    ingest_uploads(make_uploads(spark, *files), folder.root)
    lines_df = ingest_uploads(make_uploads(spark, *files), folder.root)

    assert collect_tuples(folder.appended("rows")) == [(1, 1, 9.0, 2.0, 3.0, 4.0, 1)]
    expected_statuses = [
        "ok",
        "bad_label",
        "field_count",
        "field_count",
        "bad_number",
        "bad_label",
        "bad_header",
    ]
    assert [
        status
        for _, _, status in collect_tuples(lines_df, "batch_id", "row_no", "status")
    ] == expected_statuses
    assert collect_tuples(
        folder.latest("rejected_lines"), "file_path", "line", "reason"
    ) == [("in/5.csv", "1,0", "bad_header")]
    assert folder.last_commit() == 2


def test_infers_narrowest_column_types(spark):
    uploads = make_uploads(
        spark,
        {"data_csv": "a, a ,B,c,\n1,1,1,n/a,\n-2,2.5,inf, NaN ,\n,1e3,1,,\nshort"},
        {"data_csv": "x"},
        {},
    )
    assert collect_tuples(infer_column_types(uploads.files, uploads.lines)) == [
        (1, 1, "a", "long", 3, 1),
        (1, 2, "a", "double", 3, 0),
        (1, 3, "B", "string", 3, 0),
        (1, 4, "c", "empty", 3, 3),
        (1, 5, "", "empty", 3, 3),
        (2, 1, "x", "empty", 0, 0),
    ]


def test_files_read_in_multiple_splits_match_table_uploads(spark, tmp_path):
    long_csv = (
        "\n" * 700
        + HEADER
        + "".join(f"\r\n{i},0,0,0" + "\n " * (i % 3) for i in range(400))
    )
    contents_by_name = {
        "long.csv": (long_csv, "label" + "".join(f"\n{i}" for i in range(400))),
        "messy.csv": (MESSY_CSV, "label\n1"),
    }
    for name, contents in contents_by_name.items():
        for subdir, text in zip(("data", "labels"), contents):
            (tmp_path / subdir).mkdir(exist_ok=True)
            (tmp_path / subdir / name).write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        folder_uploads = Uploads.from_folder(
            spark, str(tmp_path / "data"), Address("sorter"), str(tmp_path / "labels")
        )
    table_uploads = make_uploads(
        spark,
        *[
            {"data_csv": data, "label_csv": labels}
            for data, labels in contents_by_name.values()
        ],
    )
    assert collect_tuples(folder_uploads.lines.drop("batch_id")) == collect_tuples(
        table_uploads.lines.drop("batch_id")
    )
    metadata_cols = ("model_name", "header", "n_lines", "n_label_lines")
    assert collect_tuples(folder_uploads.files, *metadata_cols) == collect_tuples(
        table_uploads.files, *metadata_cols
    )


def test_batch_id_changes_with_file_content_or_model_selector(spark, tmp_path):
    def get_batch_id(line, model_name):
        (tmp_path / "daily.csv").write_text(f"{HEADER}\n{line}")
        return (
            Uploads.from_folder(spark, str(tmp_path), Address(model_name))
            .files.first()
            .batch_id
        )

    first_id = get_batch_id("1,1,1,1", "sorter")
    repeat_id = get_batch_id("1,1,1,1", "sorter")
    assert first_id == repeat_id and first_id not in (
        get_batch_id("2,1,1,1", "sorter"),
        get_batch_id("1,1,1,1", "other"),
    )


def test_reordered_lines_are_rescored_with_new_row_numbers(spark, tmp_path, folder):
    for lines, expected in (
        ("1,0,0,0\n9,0,0,0", [(1, 0), (2, 1)]),
        ("9,0,0,0\n1,0,0,0", [(1, 1), (2, 0)]),
    ):
        (tmp_path / "daily.csv").write_text(f"{HEADER}\n{lines}")
        uploads = Uploads.from_folder(
            spark, str(tmp_path / "daily.csv"), Address(run_id="sound")
        )
        scored_df = predict_uploads(
            uploads, *make_registry_with_scorers(spark), folder.root
        )
        assert (
            collect_tuples(
                scored_df.join(uploads.files, "batch_id", "semi"),
                "row_no",
                "prediction",
            )
            == expected
        )


def test_every_input_file_is_processed_or_reported_as_rejected(spark, tmp_path, folder):
    contents_by_name = {
        "good one%.csv": make_labeled_csv(1, 1),
        "empty.csv": "",
        "blank.csv": " \n\r\n",
        "_b.csv": make_labeled_csv(1, 0),
    }
    (input_dir := tmp_path / "in box").mkdir()
    for name, text in {**contents_by_name, "_SUCCESS": ""}.items():
        (input_dir / name).write_text(text)
    uploads = Uploads.from_folder(spark, str(input_dir), Address("sorter"))
    registry_tables = make_registry_with_scorers(spark)

    def get_rejection_reasons():
        return dict(
            collect_tuples(
                folder.latest("rejected_files").select(
                    F.substring_index("file_path", "/", -1), "reason"
                )
            )
        )

    assert predict_uploads(uploads, *registry_tables, folder.root).count() == 2
    assert get_rejection_reasons() == {
        "empty.csv": "no_data",
        "blank.csv": "no_data",
        "_b.csv": "hidden_name",
    }
    assert validate_uploads(uploads, *registry_tables, folder.root).count() == 1
    assert get_rejection_reasons() == {
        "empty.csv": "no_labeled_lines",
        "blank.csv": "no_labeled_lines",
        "_b.csv": "hidden_name",
    }


def test_score_lines_has_no_shuffle_or_join_after_explode(spark, as_on_a_cluster):
    uploads = make_uploads(spark, {"data_csv": MESSY_CSV})
    resolved_files_df = with_resolved_model(
        uploads.files, *make_registry_with_scorers(spark)
    )
    downstream_plan, explode_match, _ = get_executed_plan(
        score_lines(uploads, resolved_files_df, FEATURE_HEADERS)
    ).partition("posexplode")
    assert (
        explode_match
        and "Exchange" not in downstream_plan
        and "Join" not in downstream_plan
    )


def test_predictions_preserve_input_columns_and_are_written_exactly_once(
    spark, folder, capsys
):
    files = [
        {"data_csv": MESSY_CSV, "stage": "Staging"},
        {
            "data_csv": f"{HEADER}\n9,0,0,0\n9,0,0,0",
            "model_version": 9,
            "stage": "Staging",
        },
        {"data_csv": f"{HEADER}\n9,0,0,0", "run_id": "sound", "model_version": 9},
        {"data_csv": f"{HEADER}\n9,0,0,0", "run_id": "unknown"},
        {"data_csv": "sepal length (cm)\n9"},
    ]
    predict_uploads(
        make_uploads(spark, *files[:1]), *make_registry_with_scorers(spark), folder.root
    )
    with crash_before_commit():
        predict_uploads(
            make_uploads(spark, *files), *make_registry_with_scorers(spark), folder.root
        )
    lines_df = predict_uploads(
        make_uploads(spark, *files),
        *make_registry_with_scorers(spark),
        folder.root,
        preview=2,
    )

    expected_predictions = [
        (1, 1, 1),
        (1, 2, 0),
        (1, 6, 1),
        (2, 1, 0),
        (2, 2, 0),
        (3, 1, 1),
    ]
    assert (
        collect_tuples(
            lines_df.where("status = 'ok'"), "batch_id", "row_no", "prediction"
        )
        == expected_predictions
    )
    written_rows = [
        row
        for path in Path(folder.root).glob("commit-*/predictions/*/*/part-*")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert (
        sorted(
            tuple(int(row[name]) for name in ("batch_id", "row_no", "prediction"))
            for row in written_rows
        )
        == expected_predictions
    )
    assert sorted(row["tray"] for row in written_rows if row["batch_id"] == "1") == [
        "a",
        "b",
        "f",
    ]
    assert collect_tuples(folder.appended("rejected_files"), "batch_id", "reason") == [
        (4, "no_model"),
        (5, "bad_header"),
    ]
    assert folder.appended("rejected_lines").count() == 4
    assert "prediction" in capsys.readouterr().out

    first_file_metrics_df = (
        read_recorded_runs(folder)
        .where("run_name = 'in/1.csv'")
        .join(read_recorded_metrics(folder), "run_id")
    )
    assert dict(
        collect_tuples(first_file_metrics_df, "metric_name", "metric_value")
    ) == pytest.approx(
        {
            "n_predictions": 3,
            "class_0_count": 1,
            "class_1_count": 2,
            "class_0_percent": 100 / 3,
            "class_1_percent": 200 / 3,
        }
    )


def test_evaluation_uses_latest_run_with_saved_model(spark, folder):
    csv_text = f"{HEADER}\n6,0,0,0\nbroken\n-1e308,0,0,0"
    uploads = make_uploads(
        spark,
        {"data_csv": csv_text, "experiment": "trials"},
        {"data_csv": csv_text, "experiment": "trials", "run_id": "unsaved"},
    )
    classes_df = table(spark, "species", [{"class_label": 1, "class_name": "large"}])
    predictions_df = evaluate_model_on_uploads(
        uploads, make_registry_with_scorers(spark)[1], classes_df, folder.root
    )

    expected_confidence = 1 / (1 + math.exp(-2))
    assert_same_rows(
        collect_tuples(
            predictions_df,
            "row_no",
            "run_id",
            "predicted_class",
            "prediction_confidence",
        ),
        [(1, "sound", "large", expected_confidence), (3, "sound", None, 1.0)],
    )
    assert_same_rows(
        collect_tuples(
            folder.latest("probabilities"), "row_no", "class_label", "probability"
        ),
        [
            (1, 0, 1 - expected_confidence),
            (1, 1, expected_confidence),
            (3, 0, 1.0),
            (3, 1, 0.0),
        ],
    )
    assert dict(
        collect_tuples(read_recorded_metrics(folder), "metric_name", "metric_value")
    )["average_confidence"] == pytest.approx((expected_confidence + 1) / 2)
    assert collect_tuples(folder.latest("rejected_files"), "batch_id", "reason") == [
        (2, "no_model")
    ]


def test_validation_promotes_when_requested_and_reports_rejection_reasons(
    spark, folder
):
    uploads = make_uploads(
        spark,
        {"data_csv": make_labeled_csv(10, 8)},
        {"data_csv": make_labeled_csv(10, 2)},
        {"data_csv": make_labeled_csv(0, 0)},
        {"data_csv": make_labeled_csv(1, 1), "model_name": "unsaved"},
    )
    validations_df = validate_uploads(
        uploads, *make_registry_with_scorers(spark), folder.root, promote=True
    )
    assert collect_tuples(
        validations_df, "batch_id", "challenger_only", "recommendation"
    ) == [
        (1, 8, "promote"),
        (2, 2, "insufficient_evidence"),
    ]
    assert collect_tuples(folder.latest("rejected_files"), "batch_id", "reason") == [
        (3, "no_labeled_lines"),
        (4, "no_champion"),
    ]
    assert (
        folder.latest("comparisons").count(),
        folder.latest("confusion_matrices").count(),
    ) == (2 * 4, 2 * 2 * 4)
    stages = collect_tuples(
        folder.latest("model_versions").where("model_name = 'sorter'"),
        "model_version",
        "stage",
    )
    assert stages == [
        (1, "Archived"),
        (2, "Archived"),
        (9, "Archived"),
        (10, "Production"),
    ]


def test_validation_accepts_explicit_versions_and_confidence_level(spark, folder):
    uploads = make_uploads(spark, {"data_csv": make_labeled_csv(10, 5)})
    validations_df = validate_uploads(
        uploads,
        *make_registry_with_scorers(spark),
        folder.root,
        champion=2,
        challenger=9,
        confidence=0.9,
    )
    assert collect_tuples(
        validations_df, "champion_version", "champion_only", "recommendation"
    ) == [(2, 5, "keep_champion")]
    assert folder.latest("model_versions") is None


def test_degraded_model_rollback_aggregates_results_across_files(spark, folder):
    degrading_accuracies = [0.9] * 5 + [0.5] * 5
    performance_log_df = table(
        spark,
        "performance_log",
        [
            *make_log_entries("sorter", degrading_accuracies),
            *make_log_entries("unsaved", degrading_accuracies, first_id=2_000),
        ],
    )
    uploads = make_uploads(spark, *[{"data_csv": make_labeled_csv(2, 3)}] * 2)
    decisions_df = roll_back_degraded(
        performance_log_df,
        uploads,
        *make_registry_with_scorers(spark),
        folder.root,
        LookBack(MARCH_1),
    )
    assert collect_tuples(decisions_df) == [
        ("sorter", 0.4, 9, 2, 10, 0, 6, True, 2),
        ("unsaved", 0.4, 1, None, 0, 0, 0, False, 1),
    ]
    production_df = folder.latest("model_versions").where(
        F.col("stage") == "Production"
    )
    assert collect_tuples(production_df, "model_name", "model_version") == [
        ("sorter", 2),
        ("unsaved", 1),
    ]
