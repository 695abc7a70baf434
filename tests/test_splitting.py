from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelframes.operators import splitting
from modelframes.session import create_local_df
from tests.support import get_executed_plan, records, collect_tuples

CLASS_SIZES = {0: 211, 1: 120, 2: 68, 7: 3, 9: 1}
LABELS = [label for label, size in CLASS_SIZES.items() for _ in range(size)]


@pytest.fixture
def rows(spark):
    """Return a DataFrame with non-contiguous IDs clustered by class, two rare classes and some unlabeled rows."""
    data = [
        {"row.id": 3 * i - 100, "label": label}
        for i, label in enumerate([*LABELS, None, None, None, None])
    ]
    return create_local_df(spark, data, "`row.id` bigint, label bigint")


@given(
    st.lists(st.integers(1, 10**12), min_size=1, max_size=8),
    st.sampled_from([0.1, 0.2, 0.33]),
)
def test_allocations_sum_to_total_and_are_within_one_of_exact_share(sizes, test_size):
    n_test = splitting.holdout_size(sum(sizes), test_size)
    allocations = splitting.allocate_proportionally(dict(enumerate(sizes)), n_test)
    assert sum(allocations.values()) == n_test
    assert all(
        0 <= allocations[label] - n_test * size // sum(sizes) <= 1
        for label, size in enumerate(sizes)
    )


@given(st.integers(0, 60), st.integers(2, 9), st.integers(0, 60))
def test_round_robin_sizes_match_row_by_row_assignment(n_rows, n_folds, offset):
    expected_sizes = Counter(i % n_folds for i in range(offset, offset + n_rows))
    assert splitting.round_robin_sizes(n_rows, n_folds, offset) == [
        expected_sizes[fold] for fold in range(n_folds)
    ]


def test_holdout_size_is_exact():
    assert [splitting.holdout_size(n_rows, 0.2) for n_rows in (0, 1, 15, 16, 150)] == [
        0,
        1,
        3,
        4,
        30,
    ]
    with pytest.raises(ValueError, match="test_size"):
        splitting.holdout_size(10, 1.0)


def test_random_split_has_exact_sizes_and_avoids_shuffle(rows):
    split_df = splitting.random_split(rows, "row.id")
    assert collect_tuples(split_df.groupBy("split", "n_train", "n_test").count()) == [
        ("test", 325, 82, 82),
        ("train", 325, 82, 325),
    ]
    assert "Exchange" not in get_executed_plan(split_df)


def test_stratified_split_uses_largest_remainder_allocation(rows):
    grouped_by_class = splitting.stratified_split(rows, "row.id", "label").groupBy(
        "label", "class_size", "class_test_size"
    )
    test_counts_df = grouped_by_class.agg(F.count_if(F.col("split") == "test"))
    assert collect_tuples(test_counts_df) == [
        (0, 211, 42, 42),
        (1, 120, 24, 24),
        (2, 68, 14, 14),
        (7, 3, 1, 1),
        (9, 1, 0, 0),
    ]


def test_kfold_assigns_remainder_rows_to_first_folds(rows):
    folds_df = splitting.kfold(rows, "row.id")
    assert collect_tuples(folds_df.groupBy("fold").count()) == [
        (1, 82),
        (2, 82),
        (3, 81),
        (4, 81),
        (5, 81),
    ]
    assert folds_df.first().fold_sizes == [82, 82, 81, 81, 81]


def test_stratified_fold_sizes_match_round_robin_assignment(rows, as_on_a_cluster):
    round_robin = [(label, i % 5 + 1) for i, label in enumerate(LABELS)]

    def collect_in_id_order(folds_df):
        return [(row["label"], row["fold"]) for row in records(folds_df, "`row.id`")]

    shuffled = collect_in_id_order(splitting.stratified_kfold(rows, "row.id", "label"))
    assert (
        collect_in_id_order(splitting.round_robin_folds(rows, "row.id", "label"))
        == round_robin
    )
    assert collect_in_id_order(
        splitting.stratified_kfold(rows, "row.id", "label", seed=None)
    ) == sorted(round_robin)
    assert sorted(shuffled) == sorted(round_robin)
    assert shuffled not in (round_robin, sorted(round_robin))


def test_repeated_splits_are_independent(rows):
    test_rows = collect_tuples(
        splitting.shuffle_split(rows, "row.id").where("split = 'test'"),
        "split_no",
        "`row.id`",
    )
    first, second, *_ = test_id_sets = [
        {row_id for split_no, row_id in test_rows if split_no == i} for i in range(1, 6)
    ]
    assert [len(test_ids) for test_ids in test_id_sets] == [82] * 5
    assert 5 <= len(first & second) <= 30


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: splitting.random_split(df, "row.id", seed=seed),
        lambda df, seed: splitting.stratified_split(df, "row.id", "label", seed=seed),
        lambda df, seed: splitting.kfold(df, "row.id", seed=seed),
        lambda df, seed: splitting.sample_rows(df, "row.id", 10, seed=seed),
    ],
    ids=["random_split", "stratified_split", "kfold", "sample_rows"],
)
def test_sampling_depends_on_seed_but_not_row_order(rows, draw):
    baseline = collect_tuples(draw(rows, 42))
    assert collect_tuples(draw(rows.orderBy(F.rand(1)).repartition(5), 42)) == baseline
    assert collect_tuples(draw(rows, 43)) != baseline


def test_stratified_split_supports_string_ids_and_labels(rows):
    string_df = rows.select(
        F.col("`row.id`").cast("string").alias("name"), F.col("label").cast("string")
    )
    assert (
        splitting.stratified_split(string_df, "name", "label")
        .where("split = 'test'")
        .count()
        == 81
    )


def test_splits_handle_tiny_and_empty_tables(rows):
    assert collect_tuples(splitting.kfold(rows.limit(2), "row.id"), "fold") == [
        (1,),
        (2,),
    ]
    assert collect_tuples(splitting.random_split(rows.limit(1), "row.id"), "split") == [
        ("test",)
    ]
    assert collect_tuples(
        splitting.sample_rows(rows.limit(3), "row.id", 10), "sample_no"
    ) == [(1,), (2,), (3,)]
    assert splitting.stratified_split(rows.limit(0), "row.id", "label").count() == 0
    assert splitting.shuffle_split(rows.limit(0), "row.id").count() == 0
