"""Tests for evaluation metrics and the champion-challenger test, using hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from modelframes.operators import evaluation
from modelframes.session import create_local_df
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at_hour,
    table,
    collect_tuples,
)


def make_confusion_cells(spark, matrix):
    rows = [
        {"actual": actual, "prediction": predicted, "n": n}
        for actual, counts in enumerate(matrix)
        for predicted, n in enumerate(counts)
        if n
    ]
    return create_local_df(spark, rows, "actual bigint, prediction bigint, n bigint")


def make_paired_cells(spark, *cells):
    rows = [
        dict(zip(("actual", "champion", "challenger", "n"), cell)) for cell in cells
    ]
    return create_local_df(
        spark, rows, "actual bigint, champion bigint, challenger bigint, n bigint"
    )


def test_classification_report_on_balanced_holdout(spark):
    report = evaluation.classification_report(
        make_confusion_cells(spark, [[10, 0, 0], [0, 9, 1], [0, 2, 8]])
    )
    expected = [
        ("0", 1.0, 1.0, 1.0, 10),
        ("1", 0.82, 0.9, 0.86, 10),
        ("2", 0.89, 0.8, 0.84, 10),
        ("accuracy", None, None, 0.9, 30),
        ("macro avg", 0.9, 0.9, 0.9, 30),
        ("weighted avg", 0.9, 0.9, 0.9, 30),
    ]
    assert_same_rows(collect_tuples(report), expected, tolerance=0.005)


def test_class_scores_for_minority_class(spark):
    minority_df = evaluation.class_scores(
        make_confusion_cells(spark, [[83, 7], [2, 8]])
    ).where("class_label = 1")
    assert_same_rows(
        collect_tuples(minority_df, *evaluation.CLASS_SCORES), [(8 / 15, 0.8, 0.64)]
    )


def test_classes_only_in_labels_or_only_in_predictions_score_zero(spark):
    cells = make_confusion_cells(spark, [[3, 0, 0], [0, 0, 1]])
    scores = evaluation.overall_scores(cells).first()
    assert [
        scores.accuracy,
        scores.f1_macro,
        scores.f1_weighted,
        scores.recall_weighted,
    ] == [0.75, 1 / 3, 0.75, 0.75]
    assert [n for *_, n in collect_tuples(evaluation.confusion_matrix(cells))] == [
        3,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]


def test_get_latest_labels_returns_latest_non_null_label(spark):
    label_events = [
        (1, 2, 0),
        (1, 1, 5),
        (1, None, 9),
        (2, 3, 1),
        (2, -4, 1),
        (2, -4, 1),
        (3, None, 0),
    ]
    rows = [
        {
            "sample_id": sample_id,
            "class_label": label,
            "labeled_at": timestamp_at_hour(hour),
        }
        for sample_id, label, hour in label_events
    ]
    assert collect_tuples(
        evaluation.get_latest_labels(table(spark, "ground_truth", rows))
    ) == [(1, 1, timestamp_at_hour(5)), (2, -4, timestamp_at_hour(1))]


def test_confidence_ignores_null_and_nan(spark):
    vectors = [[0.2, NAN, 0.7, None], [NAN], [], None]
    df = create_local_df(
        spark,
        [{"probabilities": vector} for vector in vectors],
        "probabilities array<double>",
    )
    assert collect_tuples(
        evaluation.average_confidence(
            df.withColumn("confidence", evaluation.confidence()), []
        )
    ) == [(4, 1, 0.7)]
    assert collect_tuples(evaluation.explode_probabilities(df, [])) == [
        (0, None),
        (0, 0.2),
        (1, None),
        (2, 0.7),
        (3, None),
    ]
