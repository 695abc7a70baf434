"""Tests for the nearest-neighbor join and the k-NN classifier, checked against brute-force search."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelframes.functions.arrays import to_lists
from modelframes.models.catalog import KNN
from modelframes.models.training_set import TrainingSet
from modelframes.operators import neighbor_search
from modelframes.operators import neighbors as neighbor_join
from modelframes.operators.neighbors import nearest_neighbors
from modelframes.roles import Roles
from modelframes.session import create_local_df
from tests.support import files_added, records, settings, collect_tuples

COLUMN_ROLES = Roles("id", ("a", "b", "c"), "label")
N_ROWS, N_FOLDS = 900, 3


@pytest.fixture(scope="module")
def cloud():
    """Generate points on a coarse grid to force distance ties. A third are duplicates; a few are extreme outliers."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(N_ROWS, 3)).round(1)
    vectors[::3] = [0.3, 0.3, 0.3]
    vectors[[1, 2, 4]] = [[1e4, 0, 0], [-1e9, 1e9, 3], [1e100, 0, 0]]
    return (
        rng.permutation(N_ROWS) * 7,
        vectors,
        rng.integers(0, 3, N_ROWS) * 5,
        rng.integers(1, N_FOLDS + 1, N_ROWS),
    )


@pytest.fixture(scope="module")
def data(spark, cloud):
    rows = [
        {
            "id": row_id,
            **dict(zip(COLUMN_ROLES.features, vector)),
            "label": label,
            "fold": fold,
        }
        for row_id, vector, label, fold in zip(*(values.tolist() for values in cloud))
    ]
    df = create_local_df(
        spark, rows, "id bigint, a double, b double, c double, label bigint, fold int"
    )
    return TrainingSet.of(df, COLUMN_ROLES, n_folds=N_FOLDS)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "partitioned"])
def either_join(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def brute_force_neighbors(cloud, vector, mask, k, power):
    ids, vectors, labels, _ = (values[mask] for values in cloud)
    distances = [
        round(distance, 9)
        for distance in (np.abs(vectors - vector) ** power).sum(axis=1).tolist()
    ]
    return sorted(zip(distances, ids.tolist(), labels.tolist()))[:k]


def predict_by_vote(neighbors, distance_weighted=False, power=2):
    votes = Counter()
    for distance, _, label in neighbors:
        if distance_weighted and neighbors[0][0] > 0:
            votes[label] += distance ** (-1 / power)
        else:
            votes[label] += not distance_weighted or distance == 0
    return min(
        label for label, weight in votes.items() if weight >= max(votes.values()) - 1e-9
    )


@pytest.mark.parametrize(
    "cell_points", [None, 40, 6], ids=["one cell", "many cells", "cells smaller than k"]
)
def test_neighbors_match_brute_force(data, cloud, cell_points):
    queries_df = data.cases().withColumn("power", F.explode(F.lit([1, 2])))
    actual = records(
        nearest_neighbors(queries_df, data.rows, 7, cell_points=cell_points)
    )
    assert (
        len(actual)
        == queries_df.select("fold", "power", "feature_vector").distinct().count()
    )
    for row in actual:
        expected = brute_force_neighbors(
            cloud, row["feature_vector"], cloud[3] != row["fold"], 7, row["power"]
        )
        assert [neighbor["id"] for neighbor in row["neighbors"]] == [
            row_id for _, row_id, _ in expected
        ]


def test_kd_tree_cells_stay_balanced_when_sample_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbor_join, "_SAMPLE_VALUES_PER_TASK", 2 * 64 * 4)
    vectors = np.random.default_rng(6).lognormal(size=(20_000, 2))
    points_df = create_local_df(
        spark,
        [{"feature_vector": vector} for vector in vectors.tolist()],
        "feature_vector array<double>",
    )
    cell_sizes = np.bincount(
        neighbor_join._build_kd_tree(points_df, 5, cell_points=250).locate(vectors)
    )
    assert len(cell_sizes) == 64 and 150 < cell_sizes.min() and cell_sizes.max() < 600


def test_neighbors_match_brute_force_when_cells_are_subdivided(
    data, cloud, monkeypatch
):
    monkeypatch.setattr(neighbor_join, "_SAMPLE_VALUES_PER_TASK", 3 * 3 * 4)
    actual = records(
        nearest_neighbors(
            data.cases().withColumn("power", F.lit(2)), data.rows, 4, cell_points=3
        )
    )
    assert (
        len(actual) == data.cases().select("fold", "feature_vector").distinct().count()
    )
    for row in actual:
        expected = brute_force_neighbors(
            cloud, row["feature_vector"], cloud[3] != row["fold"], 4, 2
        )
        assert [neighbor["id"] for neighbor in row["neighbors"]] == [
            row_id for _, row_id, _ in expected
        ]


def test_reduced_search_radius_keeps_high_recall(data, cloud):
    actual = records(
        nearest_neighbors(
            data.cases().withColumn("power", F.lit(2)),
            data.rows,
            5,
            reach=0.5,
            cell_points=80,
        )
    )
    kth_distances = [
        brute_force_neighbors(
            cloud, row["feature_vector"], cloud[3] != row["fold"], 5, 2
        )[-1][0]
        for row in actual
    ]
    hits = [
        neighbor["distance"] <= kth_distance + 1e-9
        for row, kth_distance in zip(actual, kth_distances)
        for neighbor in row["neighbors"]
    ]
    assert len(hits) == 5 * len(actual)
    assert np.mean(hits) > 0.93


def test_cross_validation_matches_brute_force_for_every_candidate(
    data, cloud, either_join
):
    candidates = [
        {"n_neighbors": k, "weights": weights, "metric": "minkowski", "p": power}
        for k in (1, 4)
        for weights in ("uniform", "distance")
        for power in (1, 2)
    ]
    expected = Counter()
    for _, vector, label, fold in zip(*cloud):
        neighbors_by_power = {
            power: brute_force_neighbors(cloud, vector, cloud[3] != fold, 4, power)
            for power in (1, 2)
        }
        for candidate_no, params in enumerate(candidates, 1):
            top_k = neighbors_by_power[params["p"]][: params["n_neighbors"]]
            expected[
                candidate_no,
                fold,
                label,
                predict_by_vote(top_k, params["weights"] == "distance", params["p"]),
            ] += 1
    cells = collect_tuples(
        KNN.cross_validate(data, candidates),
        "candidate_no",
        "fold",
        "actual",
        "prediction",
        "n",
    )
    assert {cell[:4]: cell[4] for cell in cells} == expected


def test_leave_one_out_excludes_self_but_keeps_duplicates(data, cloud, either_join):
    rows_by_id = {row["id"]: row for row in records(KNN.leave_one_out(data))}
    assert len(rows_by_id) == N_ROWS
    for row_id, vector, *_ in zip(*cloud):
        expected = brute_force_neighbors(cloud, vector, cloud[0] != row_id, 5, 2)
        assert [neighbor["id"] for neighbor in rows_by_id[row_id]["neighbors"]] == [
            neighbor_id for _, neighbor_id, _ in expected
        ]
        assert rows_by_id[row_id]["prediction"] == predict_by_vote(expected)


def test_single_row_has_no_neighbors_and_null_prediction(spark, either_join):
    single_row_df = create_local_df(
        spark,
        [{"id": 1, "a": 0.0, "b": 0.0, "c": 0.0, "label": 2}],
        "id int, a double, b double, c double, label int",
    )
    assert collect_tuples(
        KNN.leave_one_out(TrainingSet.of(single_row_df, COLUMN_ROLES)),
        "neighbors",
        "prediction",
    ) == [([], None)]


def test_batched_fold_search_matches_broadcast_and_checkpoints_only_counts(
    spark, data, monkeypatch
):
    candidates = [{"n_neighbors": 4}, {"metric": "manhattan", "weights": "distance"}]
    broadcast_result = collect_tuples(
        KNN.cross_validate(data, candidates, with_train=True)
    )
    monkeypatch.setattr("modelframes.models.nearest._QUERIES_PER_WAVE", 4 * N_ROWS)
    monkeypatch.setattr(neighbor_join, "_MIN_CELL_POINTS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with files_added(spark.conf.get("spark.checkpoint.dir")) as file_sizes:
            assert (
                collect_tuples(KNN.cross_validate(data, candidates, with_train=True))
                == broadcast_result
            )
    assert sum(file_sizes) < 300 * N_ROWS


def test_neighbors_match_brute_force_when_cell_is_searched_in_chunks(data, cloud):
    partitioned = neighbor_join.PartitionedPoints.of(data.rows, 5, cell_points=100)
    queries_df = (
        data.cases()
        .select("fold", F.lit(1).alias("power"), "feature_vector")
        .distinct()
    )
    actual = records(
        replace(partitioned, piece_rows=partitioned.fullest_cell // 3).nearest(
            queries_df
        )
    )
    assert len(actual) == queries_df.count()
    for row in actual:
        expected = brute_force_neighbors(
            cloud, row["feature_vector"], cloud[3] != row["fold"], 5, 1
        )
        assert [neighbor["id"] for neighbor in row["neighbors"]] == [
            row_id for _, row_id, _ in expected
        ]


def test_cell_size_is_capped_at_low_parallelism(spark, monkeypatch):
    points_df = spark.range(400_000).select(
        F.array(F.sin("id"), F.sqrt("id") / 600).alias("feature_vector")
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert 400_000 / len(neighbor_join._build_kd_tree(points_df, 5, None)) <= 64_000


def test_fitted_model_scores_new_rows_with_either_join_strategy(
    spark, data, cloud, either_join
):
    query_df = create_local_df(
        spark, [{"a": 0.1, "b": -0.4, "c": 1.0}], "a double, b double, c double"
    )
    (row,) = records(KNN.fit(data).transform(query_df))
    expected = brute_force_neighbors(cloud, [0.1, -0.4, 1.0], cloud[3] > 0, 5, 2)
    assert [neighbor["id"] for neighbor in row["neighbors"]] == [
        row_id for _, row_id, _ in expected
    ]


def find_neighbor_indices(points, queries, k, power):
    """Run the per-task search locally and return the indices of each query's k nearest points."""
    ids = np.arange(len(points))
    ones = np.ones(len(queries), int)
    columns = {
        "id": ids,
        "label": ids,
        "feature_vector": to_lists(points),
        "held_out": [[2]] * len(points),
    }
    query_args = (
        pa.array(ones),
        pa.array(power * ones),
        to_lists(queries),
        np.inf * ones,
    )
    neighbors = neighbor_search.PointSearch(pa.table(columns), k, 1.0).nearest(
        *query_args
    )
    return neighbors.values.field("id").to_numpy().reshape(-1, k)


def test_candidates_are_pruned_before_sorting(monkeypatch):
    points, queries = np.split(
        np.random.default_rng(7).normal(size=(5_500, 4)), [5_000]
    )
    n_sorted, lexsort = Counter(), np.lexsort
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: n_sorted.update({len(keys): len(keys[0])}) or lexsort(keys),
    )
    expected = (
        np.square(queries[:, None] - points)
        .sum(axis=2)
        .round(9)
        .argsort(kind="stable")[:, :5]
    )
    assert np.array_equal(find_neighbor_indices(points, queries, 5, 2), expected)
    # Candidates are sorted twice: once after the nearest blocks and once after the remaining blocks.
    assert 0 < n_sorted[3] <= 2 * expected.size


def test_search_prunes_most_blocks_within_initial_bound(monkeypatch):
    points, queries = np.split(
        np.random.default_rng(8).normal(size=(20_300, 4)), [20_000]
    )
    n_compared = []
    original_distances = neighbor_search._PointBlocks._distances
    monkeypatch.setattr(
        neighbor_search._PointBlocks,
        "_distances",
        lambda *args: n_compared.append(len(args[1])) or original_distances(*args),
    )
    expected = [
        np.abs(points - query).sum(axis=1).round(9).argsort(kind="stable")[:15]
        for query in queries
    ]
    assert np.array_equal(find_neighbor_indices(points, queries, 15, 1), expected)
    assert sum(n_compared) < 22 * len(queries)


def test_nearly_equal_distances_are_ordered_correctly():
    points = 1e4 + 1e-8 * np.arange(40.0)[::-1, None]
    assert find_neighbor_indices(points, np.zeros((1, 1)), 3, 1).tolist() == [
        [39, 38, 37]
    ]


def test_cell_search_processes_one_arrow_batch_of_queries_at_a_time(
    spark, data, cloud, monkeypatch
):
    def with_batch_limit(search):
        def wrapper(*args):
            (queries,) = (
                arg for arg in args if "power" in getattr(arg, "column_names", ())
            )
            if len(queries) > 25:
                raise MemoryError(f"{len(queries)} queries at once")
            return search(*args)

        return wrapper

    for name in ("_search_own_cell", "_search_cell"):
        monkeypatch.setattr(
            neighbor_join, name, with_batch_limit(getattr(neighbor_join, name))
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = records(
            nearest_neighbors(
                data.cases().withColumn("power", F.lit(1)),
                data.rows,
                15,
                cell_points=100,
            )
        )
    assert (
        len(actual) == data.cases().select("fold", "feature_vector").distinct().count()
    )
    for row in actual:
        expected = brute_force_neighbors(
            cloud, row["feature_vector"], cloud[3] != row["fold"], 15, 1
        )
        assert [neighbor["id"] for neighbor in row["neighbors"]] == [
            row_id for _, row_id, _ in expected
        ]


def test_peak_memory_is_bounded_when_outlier_queries_overlap_every_block():
    rng = np.random.default_rng(9)
    points = rng.normal(size=(64_000, 4))
    queries = 50 + rng.normal(size=(1_000, 4))
    tracemalloc.start()
    try:
        actual = find_neighbor_indices(points, queries, 15, 1)
        assert tracemalloc.get_traced_memory()[1] < 45_000_000
    finally:
        tracemalloc.stop()
    for query, indices in zip(queries[::20], actual[::20]):
        assert np.array_equal(
            indices,
            np.abs(points - query).sum(axis=1).round(9).argsort(kind="stable")[:15],
        )
