"""Test that gradient boosting fits the same trees regardless of scan strategy, partitioning or cache loss."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from modelframes.models.catalog import GRADIENT_BOOSTING
from modelframes.models.training_set import TrainingSet
from modelframes.models.trees import margins
from tests.test_models import ROLES, make_features_df, make_blobs


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.of(make_features_df(spark, *make_blobs(900, seed=1)), ROLES)


@pytest.fixture
def scans(monkeypatch) -> list[tuple[int, int]]:
    """Record each scan's partition count and the number of completed trees it traverses."""
    calls, original_scan = [], margins._scan

    def scan_spy(blocks, recent_trees, requests):
        calls.append((blocks.getNumPartitions(), sum(map(len, recent_trees.values()))))
        return original_scan(blocks, recent_trees, requests)

    monkeypatch.setattr(margins, "_scan", scan_spy)
    return calls


def assert_same_trees(actual, expected) -> None:
    for name in ("split_features", "cuts", "leaf_values"):
        assert np.array_equal(getattr(actual, name), getattr(expected, name))


@pytest.mark.parametrize("depth, scans_per_tree", [(3, 2), (4, 2)])
def test_joint_histograms_match_per_level_scans(data, scans, depth, scans_per_tree):
    params = {"n_estimators": 7, "max_depth": depth, "min_samples_leaf": 70}
    joint_model = GRADIENT_BOOSTING.fit(data, params)
    assert len(scans) == 7 * scans_per_tree
    assert_same_trees(
        joint_model, replace(GRADIENT_BOOSTING, joint_values=0).fit(data, params)
    )
    assert len(scans) == 7 * (scans_per_tree + depth)


def test_default_fit_takes_200_scans_with_up_to_date_margins(data, scans):
    GRADIENT_BOOSTING.fit(data)
    partition_counts, tree_counts = zip(*scans)
    assert len(scans) == 200 and min(partition_counts) > 1 and max(tree_counts) == 3


def test_single_feature_skips_joint_histograms(spark, scans):
    df = make_features_df(
        spark, [[float(i), 0.0, 0.0] for i in range(40)], [i // 10 for i in range(40)]
    )
    model = GRADIENT_BOOSTING.fit(
        TrainingSet.of(df, replace(ROLES, features=("a",))), {"n_estimators": 2}
    )
    assert (
        len(scans) == 6 and model.transform(df).where("prediction != label").isEmpty()
    )


def test_fit_recovers_from_eviction_of_cached_margins(data, monkeypatch):
    baseline_model = GRADIENT_BOOSTING.fit(data, {"n_estimators": 7})
    original_scan = margins._scan

    def scan_and_unpersist(blocks, *args):
        sums = original_scan(blocks, *args)
        blocks.unpersist(blocking=True)
        return sums

    monkeypatch.setattr(margins, "_scan", scan_and_unpersist)
    monkeypatch.setattr(margins, "_LEVELS_PER_UPDATE", 1)
    monkeypatch.setattr(margins, "_UPDATES_PER_CHECKPOINT", 3)
    assert_same_trees(GRADIENT_BOOSTING.fit(data, {"n_estimators": 7}), baseline_model)


def test_more_partitions_give_same_trees_without_collecting_more_bytes(
    data, monkeypatch, collected_bytes
):
    baseline_model = GRADIENT_BOOSTING.fit(data, {"n_estimators": 6})
    baseline_bytes = sum(collected_bytes)
    collected_bytes.clear()
    monkeypatch.setattr(margins, "_MAX_PARTITION_MARGINS", 300)
    assert_same_trees(GRADIENT_BOOSTING.fit(data, {"n_estimators": 6}), baseline_model)
    assert sum(collected_bytes) < baseline_bytes
