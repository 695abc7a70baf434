"""Tests for pairwise comparison of linear scorers with bounding-box pruning, checked against scoring every row."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from modelframes.operators import linear_contests
from modelframes.session import create_local_df
from tests.support import collect_tuples
from tests.test_models import ROLES, make_features_df, make_blobs

SCORER_TYPE = (
    "array<struct<class_label bigint, intercept double, weights array<double>>>"
)


def make_scorer(labels, coefficients):
    return [
        {"class_label": int(label), "intercept": coefs[-1], "weights": coefs[:-1]}
        for label, coefs in zip(labels, coefficients)
    ]


def reference_predictions(scorer, vectors):
    entries = sorted(scorer, key=lambda entry: entry["class_label"])
    scores = np.array(
        [vectors @ entry["weights"] + entry["intercept"] for entry in entries]
    )
    return [
        entries[i]["class_label"]
        for i in (scores >= scores.max(axis=0) - 1e-9).argmax(axis=0)
    ]


@pytest.mark.parametrize(
    "most_outcomes", [1_000, 0], ids=["few classes", "many classes"]
)
def test_bounding_box_counts_match_brute_force_scoring(
    spark, monkeypatch, most_outcomes
):
    monkeypatch.setattr(linear_contests, "_MOST_OUTCOMES", most_outcomes)
    monkeypatch.setattr(linear_contests, "_CONTESTS_PER_PIECE", 20)
    rng, (vectors, labels) = np.random.default_rng(1), make_blobs(4_000, seed=2)
    vectors = np.array(vectors).round(1)
    vectors[:300], vectors[300] = [1.0, 1.0, 10.0], [1e200, -3e200, 0.0]
    class_counts = rng.integers(2, 5, 30)
    scorers = [
        make_scorer(
            rng.permutation([-3, 0, 7, 40]), rng.integers(-2, 3, (n, 4)).tolist()
        )
        for n in class_counts
    ]
    scorers += [
        make_scorer([40, 0], [[0, 0, 0, margin], [0, 0, 0, 0]])
        for margin in (0, 5e-10, 2e-9, -5e-10)
    ]
    pairs = {str(i): pair for i, pair in enumerate(zip(scorers, reversed(scorers)))}
    pair_rows = [
        {"name": name, "first": first, "second": second}
        for name, (first, second) in pairs.items()
    ]
    pairs_df = create_local_df(
        spark, pair_rows, f"name string, first {SCORER_TYPE}, second {SCORER_TYPE}"
    )

    cells = linear_contests.count_linear_paired_cells(
        make_features_df(spark, vectors.tolist(), labels), ROLES, pairs_df, 50
    )
    assert {cell[:4]: cell[4] for cell in collect_tuples(cells)} == Counter(
        (name, *outcome)
        for name, pair in pairs.items()
        for outcome in zip(
            labels, *(reference_predictions(scorer, vectors) for scorer in pair)
        )
    )


def test_block_not_crossed_by_decision_boundary_is_counted_without_scoring_rows(
    monkeypatch,
):
    monkeypatch.setattr(
        linear_contests._StackedScorers,
        "near_best",
        lambda *_: pytest.fail("rows were scored"),
    )
    threshold_scorer = linear_contests._StackedScorers(
        np.array([[0], [1]]), np.array([[[0.0, 0.0]], [[1.0, -5.0]]])
    )
    tied_scorer = threshold_scorer._replace(weights=np.zeros((2, 1, 2)))
    block = linear_contests._Block(
        np.array([[6.0, 7.0, 9.0], [1.0, 1.0, 1.0]]), np.array([0, 1, 1])
    )
    cells, counts = linear_contests._count_with_bitsets(
        [block], threshold_scorer, tied_scorer, (2, 2, 2)
    )
    assert (cells.tolist(), counts.tolist()) == ([0b010, 0b110], [1, 2])
