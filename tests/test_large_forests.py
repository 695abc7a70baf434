"""Tests that forests too large for one task produce the same trees and predictions with bounded disk and memory use."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from modelframes.models import forest
from modelframes.models.catalog import DECISION_TREE, RANDOM_FOREST
from modelframes.models.training_set import TrainingSet
from modelframes.models.trees import nodes, shards
from modelframes.models.trees.bins import bin_vectors
from modelframes.models.trees.votes import TreeSelection
from tests.support import NAN, assert_same_rows, files_added, settings, collect_tuples
from tests.test_models import ROLES, make_features_df, make_blobs, collect_predictions

N_ROWS = 3_000


@pytest.fixture(scope="module")
def rows(spark):
    return make_features_df(spark, *make_blobs(N_ROWS, seed=1))


@pytest.fixture(scope="module")
def data(rows):
    return TrainingSet.of(rows, ROLES, n_folds=3)


@pytest.fixture(scope="module")
def model(data):
    return RANDOM_FOREST.fit(data, {"n_estimators": 100})


def test_sharded_scoring_checkpoints_each_row_once(spark, rows, model):
    edge_cases_df = make_features_df(
        spark, [[NAN, 0.0, 0.0], [-0.0, 0.0, 0.0], [1e200, -1e200, 0.0]], [0] * 3
    )
    with files_added(spark.conf.get("spark.checkpoint.dir")) as file_sizes:
        sharded_predictions = collect_predictions(
            replace(model, broadcast_bytes=0), rows.union(edge_cases_df)
        )
    assert sum(file_sizes) < 150 * N_ROWS
    assert_same_rows(
        sharded_predictions, collect_predictions(model, rows.union(edge_cases_df))
    )
    assert replace(model, broadcast_bytes=0).transform(rows.limit(0)).isEmpty()


def test_pruning_keeps_small_fraction_of_forest_per_region(data, model):
    boxes = shards.Regions.of(
        data.rows.select("feature_vector").distinct(), 3, 10_000
    ).boxes
    sharded_forest = shards.ShardedForest(
        model.crown, model.roots, model.bundles, 0, [TreeSelection(range(100))]
    )
    pruned_batches = list(
        sharded_forest.prune(boxes, model.branches.toArrow().to_batches())
    )
    regions = np.concatenate([batch["region"] for batch in pruned_batches])
    sizes = [
        len(node_bytes)
        for batch in pruned_batches
        for node_bytes in batch["nodes"].to_pylist()
    ]
    assert (
        len(boxes.regions) >= 16
        and np.bincount(regions, sizes).mean() < model.branch_bytes / 5
    )


@pytest.mark.parametrize("with_train", [True, False])
def test_sharded_cross_validation_checkpoints_rows_once_for_all_folds(
    spark, rows, monkeypatch, with_train
):
    data = TrainingSet.of(rows.union(rows.where("id < 500")), ROLES, n_folds=3)
    candidates = [
        {"n_estimators": 5},
        {"n_estimators": 3, "max_depth": 4},
        {"n_estimators": 5, "min_samples_split": 9},
    ]
    broadcast_result = RANDOM_FOREST.cross_validate(data, candidates, with_train)
    monkeypatch.setattr(forest.Forest, "is_small", False)
    with files_added(spark.conf.get("spark.checkpoint.dir")) as file_sizes:
        sharded_result = RANDOM_FOREST.cross_validate(data, candidates, with_train)
    assert collect_tuples(sharded_result) == collect_tuples(broadcast_result)
    assert sum(file_sizes) < 650 * N_ROWS


def test_fit_compresses_branches_and_cleans_up_shuffle_files(spark, data):
    local_dir = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()[0]
        .getPath()
    )
    with files_added(local_dir, "shuffle_*.data") as file_sizes:
        fitted_model = replace(RANDOM_FOREST, wave_cells=50 * N_ROWS).fit(data)
    assert sum(file_sizes) < 100 * N_ROWS
    assert (
        fitted_model.branches.selectExpr("sum(length(nodes))").first()[0]
        < fitted_model.branch_bytes / 2
    )


def test_forest_with_uncompressed_branches_gives_same_predictions(spark, rows, model):
    uncompressed_branches = [
        (bundle, nodes.decompress_bytes(node_bytes, model.codec))
        for bundle, node_bytes in model.branches.collect()
    ]
    legacy_model = replace(
        model,
        branches=spark.createDataFrame(uncompressed_branches, model.branches.schema),
        codec=None,
    )
    assert collect_predictions(legacy_model, rows) == collect_predictions(model, rows)


def make_noisy_root_node(n_cells):
    """Return a tree builder with an unsplit root, the root's weighted cells and their raw feature values."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(n_cells, 4))
    edges = np.tile(np.linspace(-2, 2, 15), (4, 1))
    class_indices = np.where(rng.random(n_cells) < 0.03, 2, values[:, 0] > values[:, 1])
    root = nodes.new_leaves(1, 3)
    weights = 1.0 + rng.poisson(1, n_cells)
    root["counts"] = np.bincount(class_indices, weights)
    spec = nodes.EnsembleSpec(True, 2, "gini", 1, 1, 30, 2, 16)
    builder = nodes.TreeBuilder(
        spec, edges, root, np.ones(1, np.uint64), np.zeros(1, int)
    )
    cells = nodes.WeightedCells(
        bin_vectors(values, edges),
        class_indices,
        weights,
        np.zeros(n_cells, int),
        np.arange(n_cells),
    )
    return builder, cells, values


def test_large_node_path_builds_same_tree_with_fewer_cell_copies(monkeypatch):
    def build_tree(large_node_threshold, cells_per_batch):
        monkeypatch.setattr(nodes, "_LARGE_NODE_CELLS", large_node_threshold)
        monkeypatch.setattr(nodes, "_CELLS_PER_LOT", cells_per_batch)
        copy_sizes.clear()
        builder, cells, values = make_noisy_root_node(30_000)
        builder.finish(cells, values)
        leaves = builder.nodes[
            nodes.TreeTraverser(builder.nodes).descend(
                values, cells.cell_nos, cells.reached
            )
        ]
        return sum(copy_sizes), (sorted(builder.nodes["threshold"]), leaves.tobytes())

    copy_sizes = []
    original_take = nodes.WeightedCells.take
    monkeypatch.setattr(
        nodes.WeightedCells,
        "take",
        lambda cells, indices: copy_sizes.append(len(indices))
        or original_take(cells, indices),
    )
    (large_node_copies, large_node_tree), (levelwise_copies, levelwise_tree) = (
        build_tree(nodes._LARGE_NODE_CELLS, 7_000),
        build_tree(10**9, 10**9),
    )
    assert (
        large_node_tree == levelwise_tree and large_node_copies < 0.6 * levelwise_copies
    )


def test_forest_above_broadcast_threshold_is_not_broadcast(rows, model, monkeypatch):
    expected = collect_predictions(model, rows)
    monkeypatch.setattr(
        forest, "Shipped", lambda *_: pytest.fail("the forest was broadcast")
    )
    assert_same_rows(
        collect_predictions(replace(model, branch_bytes=64 << 20), rows), expected
    )


def test_fold_trees_are_not_broadcast_when_combined_size_exceeds_threshold(
    data, monkeypatch
):
    expected = collect_tuples(DECISION_TREE.cross_validate(data, with_train=True))
    monkeypatch.setattr(
        forest, "BROADCAST_BYTES", 2 * DECISION_TREE.fit(data, fold=1).branch_bytes
    )
    monkeypatch.setattr(
        forest, "Shipped", lambda *_: pytest.fail("a tree was broadcast")
    )
    assert (
        collect_tuples(DECISION_TREE.cross_validate(data, with_train=True)) == expected
    )


def test_finishing_branch_has_low_peak_memory_overhead(monkeypatch):
    monkeypatch.setattr(nodes, "_CELLS_PER_LOT", 10_000)
    builder, cells, values = make_noisy_root_node(200_000)
    tracemalloc.start()
    try:
        builder.finish(cells, values)
        assert tracemalloc.get_traced_memory()[1] < 60 * 200_000
    finally:
        tracemalloc.stop()


def test_cross_validation_collects_top_level_splits_instead_of_histograms(
    data, collected_bytes
):
    candidates = [
        {"criterion": criterion, "max_depth": 4} for criterion in ("gini", "entropy")
    ]
    small_branch_result = replace(DECISION_TREE, branch_values=900).cross_validate(
        data, candidates
    )
    assert len(collected_bytes) >= 4 and max(collected_bytes) < 10_000
    assert collect_tuples(small_branch_result) == collect_tuples(
        DECISION_TREE.cross_validate(data, candidates)
    )


def test_bytes_collected_by_single_tree_fit_do_not_depend_on_partition_count(
    data, collected_bytes, monkeypatch
):
    def measure_collected_bytes(n_partitions):
        monkeypatch.setattr(
            "modelframes.models.trees.bins.partitions_for",
            lambda *_, **__: n_partitions,
        )
        collected_bytes.clear()
        replace(DECISION_TREE, branch_values=900).fit(data, {"max_depth": 3})
        return sum(collected_bytes)

    assert 0 < measure_collected_bytes(12) == measure_collected_bytes(2) < 5_000


def test_scoring_task_receives_forest_in_small_batches(spark, rows, model, monkeypatch):
    def enforce_batch_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 128_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    expected = collect_predictions(model, rows)
    original_stretches = shards._stretches
    monkeypatch.setattr(
        shards,
        "_stretches",
        lambda batches: original_stretches(enforce_batch_size_limit(batches)),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert_same_rows(
            collect_predictions(replace(model, broadcast_bytes=0), rows), expected
        )


def test_task_finishes_branch_without_copying_raw_values(rows, data, monkeypatch):
    def finish_with_zero_copy_check(builder, cells, values):
        owner = values
        while isinstance(owner, np.ndarray | memoryview):
            owner = owner.obj if isinstance(owner, memoryview) else owner.base
        if not isinstance(owner, pa.Buffer):
            raise MemoryError("the raw values were copied out of their parcels")
        original_finish(builder, cells, values)

    expected = collect_predictions(RANDOM_FOREST.fit(data, {"n_estimators": 3}), rows)
    original_finish = nodes.TreeBuilder.finish
    monkeypatch.setattr(nodes.TreeBuilder, "finish", finish_with_zero_copy_check)
    assert_same_rows(
        collect_predictions(RANDOM_FOREST.fit(data, {"n_estimators": 3}), rows),
        expected,
    )


def test_cells_without_raw_values_need_no_nan_padding():
    (padded_builder, cells, values), (unpadded_builder, _, _) = make_noisy_root_node(
        2_000
    ), make_noisy_root_node(2_000)
    has_raw_values = cells.bins[:, 0] > 7
    padded_builder.finish(cells, np.where(has_raw_values[:, None], values, NAN))
    unpadded_builder.finish(
        cells._replace(cell_nos=has_raw_values.cumsum() * has_raw_values - 1),
        values[has_raw_values],
    )
    assert unpadded_builder.nodes.tobytes() == padded_builder.nodes.tobytes()
