"""Tests for the inverted file (IVF) index on high-dimensional vectors, checked against brute-force search."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL
from modelframes.models.catalog import KNN
from modelframes.models.training_set import TrainingSet
from modelframes.operators.inverted_file import IndexConfig, InvertedFileIndex
from modelframes.queries.classifiers import classify_wide_vectors
from modelframes.roles import Roles
from modelframes.session import create_local_df
from tests.support import NAN, records, table, collect_tuples


def make_points_df(spark, vectors):
    rows = [
        {"id": i, "label": i % 3, VECTOR_COL: vector}
        for i, vector in enumerate(vectors.tolist())
    ]
    return create_local_df(
        spark, rows, f"id bigint, label bigint, {VECTOR_COL} array<double>"
    ).checkpoint()


def make_clustered_vectors(n_rows: int, n_clusters: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return 3 * rng.normal(size=(n_clusters, n_dims))[
        np.arange(n_rows) % n_clusters
    ] + rng.normal(size=(n_rows, n_dims))


def measure_recall_and_scan_fraction(
    spark, vectors: np.ndarray, index_config: IndexConfig
) -> tuple[float, float]:
    """Return recall@5 and the mean fraction of vectors scanned, using every twentieth vector as a query."""
    points_df = make_points_df(spark, vectors)
    index = InvertedFileIndex.of(points_df, 6, index_config)
    queries_df = points_df.where("id % 20 = 0")
    hits = []
    for row in records(index.with_neighbors(queries_df)):
        exact_distances = np.square(vectors - vectors[row["id"]]).sum(axis=1)
        returned_distances = [neighbor["distance"] for neighbor in row["neighbors"]]
        assert returned_distances == pytest.approx(
            sorted(exact_distances[[neighbor["id"] for neighbor in row["neighbors"]]]),
            rel=1e-12,
        )
        hits += [
            distance <= np.sort(exact_distances)[5] * (1 + 1e-12)
            for distance in returned_distances[1:]
        ]
    assert len(hits) == 5 * queries_df.count()
    probed_lists = collect_tuples(
        index.visits(queries_df.select(VECTOR_COL)).select(F.explode("list_nos"))
    )
    return np.mean(hits), index.lists[vectors.shape[1]].sizes[probed_lists].sum() / (
        queries_df.count() * len(vectors)
    )


def test_unclustered_embeddings_reach_target_recall_without_full_scan(spark, data_dir):
    vectors = pq.read_table(
        f"{data_dir.replace('sf0.001', 'sf0.1')}/embeddings.parquet"
    ).sort_by("vec_id")["embedding"]
    recall, scan_fraction = measure_recall_and_scan_fraction(
        spark, np.array(vectors.to_pylist()), IndexConfig()
    )
    assert recall >= 0.9 and scan_fraction < 0.75


def test_clustered_vectors_far_from_origin_probe_few_lists_even_with_small_shards(
    spark, as_on_a_cluster
):
    recall, scan_fraction = measure_recall_and_scan_fraction(
        spark,
        1e9 + make_clustered_vectors(4_000, 101, 100),
        IndexConfig(shard_values=10_000),
    )
    assert recall >= 0.9 and scan_fraction < 0.1


def test_valid_rows_get_five_neighbors_with_exact_distances_and_majority_vote(
    spark, output
):
    rng = np.random.default_rng(6)
    valid_samples = [
        (vector, int(rng.integers(4)))
        for vector in rng.normal(size=(400, 30)).astype(np.float32).tolist()
    ]
    valid_samples += [([0.5] * 30, i % 2) for i in range(200)] + [
        ([0.25] * 30, None),
        ([2.0**100] * 30, 1),
    ]
    valid_samples += [
        ([1.0, 2.0], 7),
        ([1.0, 4.0], 5),
        ([1.0, 0.0], None),
        ([3.0], 1),
        ([1.0, 1.0, 1.0], None),
    ]
    invalid_samples = [
        (None, 1),
        ([], 1),
        ([1.0, None], 1),
        ([1.0, NAN], 1),
        ([1.0, float("-inf")], 1),
    ]
    rows = [
        {"vec_id": i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(valid_samples + invalid_samples)
    ]
    table(spark, "embeddings", rows).write.parquet(f"{output}/embeddings.parquet")

    hits = []
    for row, (vector, label) in zip(
        records(classify_wide_vectors(spark, output), "vec_id"),
        valid_samples,
        strict=True,
    ):
        candidate_ids = [
            i
            for i, sample in enumerate(valid_samples)
            if sample[1] is not None and len(sample[0]) == len(vector)
        ]
        exact_distances = {
            i: np.linalg.norm(np.subtract(valid_samples[i][0], vector))
            for i in candidate_ids
            if i != row["vec_id"]
        }
        assert (
            len(set(row["neighbor_ids"])) == min(5, len(exact_distances))
            and row["label"] == label
        )
        assert (
            row["distances"]
            == sorted(row["distances"])
            == pytest.approx([exact_distances[i] for i in row["neighbor_ids"]])
        )
        votes = Counter(valid_samples[i][1] for i in row["neighbor_ids"])
        assert row["prediction"] == max(sorted(votes), key=votes.get, default=None)
        hits += [
            distance <= sorted(exact_distances.values())[:5][-1] + 1e-6
            for distance in row["distances"]
        ]
    assert np.mean(hits[: 5 * 400]) >= 0.9 and np.mean(hits) >= 0.9

    table(spark, "embeddings", []).write.parquet(f"{output}/none/embeddings.parquet")
    assert classify_wide_vectors(spark, f"{output}/none").isEmpty()


def test_knn_supports_approximate_search_via_search_recall_param(spark):
    roles = Roles("id", tuple(f"x{i}" for i in range(24)), "label")
    feature_cols = {name: F.col(VECTOR_COL)[i] for i, name in enumerate(roles.features)}
    df = (
        make_points_df(spark, make_clustered_vectors(900, 9, 24))
        .withColumns({**feature_cols, "fold": F.col("id") % 2 + 1})
        .drop(VECTOR_COL)
    )
    training_set = TrainingSet.of(df, roles, n_folds=2)
    approx_params = {"search_recall": 0.9}
    assert (
        KNN.fit(training_set, approx_params, fold=1)
        .transform(df)
        .where("prediction = label")
        .count()
        == 900
    )
    correct_cells = KNN.cross_validate(training_set, [{}, approx_params]).where(
        "actual = prediction"
    )
    assert collect_tuples(correct_cells.groupBy("candidate_no").sum("n")) == [
        (1, 900),
        (2, 900),
    ]
    with pytest.raises(ValueError, match="Euclidean"):
        KNN.fit(training_set, {**approx_params, "metric": "manhattan"})
