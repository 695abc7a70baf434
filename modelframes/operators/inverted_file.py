"""Approximate nearest neighbour search with an inverted file (IVF) index, for dozens to hundreds of dimensions.

At this dimensionality, the spatial cells of an exact search prune almost nothing. Instead, each point is assigned to
the inverted list of its nearest centroid, and a query probes only the lists closest to it. Nearby lists are grouped
into shards; Spark routes each query once to every shard that holds one of its probed lists, and merges the results.

The number of lists to probe depends on the data: a few for clustered data, and a third or more for noise. It is
therefore calibrated by running an exact search for a sample of queries and ranking the lists that hold their true
neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, group_into_lists, to_matrix
from modelframes.functions.columns import nested_literal, in_hash_sample
from modelframes.operators.neighbors import MATCHES_SCHEMA, NEIGHBORS_TYPE
from modelframes.operators.relational import (
    cogroup_in_chunks,
    lookup_join,
    top_k_per_group,
)
from modelframes.operators.vector_lists import (
    InvertedLists,
    TopKNeighbors,
    fit_kmeans,
    iter_chunks,
    nearest_centroids,
)
from modelframes.session import materialize

T = TypeVar("T")

_SAMPLE_POINTS_PER_LIST = 64
# If the trial queries yield fewer true neighbours than this, the recall estimate is unreliable and all lists are probed.
_MIN_TRIAL_NEIGHBORS = 200


@dataclass(frozen=True)
class IndexConfig:
    """IVF index settings. ``recall`` is the target fraction of true neighbours, measured on ``n_trials`` queries.

    The number of lists is the square root of the point count, capped at ``max_lists``. Centroids are fitted on a hash
    sample of at most roughly ``sample_values`` vector components, but every point is indexed. Each shard holds about
    ``shard_values`` components; this affects how the search is executed, not its results.
    """

    recall: float = 0.95
    n_trials: int = 512
    max_lists: int = 4096
    sample_values: int = 2**24
    shard_values: int = 2**22

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or min(self.n_trials, self.max_lists, self.sample_values, self.shard_values)
            < 1
        ):
            raise ValueError(
                f"recall must be above 0 and at most 1, and the sizes positive: {self}"
            )


@dataclass(frozen=True)
class InvertedFileIndex:
    """Materialized ``points`` with their ``list_no`` and ``shard``, and the inverted ``lists`` keyed by dimension."""

    points: DataFrame
    lists: Mapping[int, InvertedLists]
    k: int
    indexing: IndexConfig

    @classmethod
    def of(
        cls, points: DataFrame, k: int, config: IndexConfig = IndexConfig()
    ) -> InvertedFileIndex:
        """Build a ``k``-neighbour index from a table of ``id``, ``label`` and a finite, non-empty ``feature_vector``.

        Among duplicate vectors only the k lowest ids are kept, since the rest can never be returned as neighbours.
        """
        points = materialize(
            top_k_per_group(
                points.select("id", "label", VECTOR_COL), [VECTOR_COL], ["id"], k
            ).drop("place")
        )
        lists = _fit_inverted_lists(points, config)

        @F.arrow_udf("struct<list_no bigint, shard bigint>")
        def assign_lists(vectors: pa.Array) -> pa.Array:
            list_nos, shards = np.empty((2, len(vectors)), np.int64)
            for ivf, rows, matrix in _group_by_length(vectors, lists):
                list_nos[rows] = nearest_centroids(matrix, ivf.centroids)
                shards[rows] = ivf.shards[list_nos[rows]]
            return pa.StructArray.from_arrays([list_nos, shards], ["list_no", "shard"])

        assigned = materialize(
            points.withColumn("place", assign_lists(VECTOR_COL)).select(
                *points.columns, "place.*"
            )
        )
        for dim, list_no, size in (
            assigned.groupBy(F.size(VECTOR_COL), "list_no").count().collect()
        ):
            lists[dim].sizes[list_no] = size
        return cls(assigned, lists, k, config)

    def with_neighbors(self, df: DataFrame) -> DataFrame:
        """Add the ``neighbors`` of each row's ``feature_vector``, nearest first, as ``(distance, id, label)``.

        Distances are exact squared Euclidean distances. Only vectors of the same dimension are compared. Every row
        gets k neighbours if that many exist, and query vectors are deduplicated before the search.
        """
        queries = materialize(
            df.select(VECTOR_COL)
            .distinct()
            .withColumn("query_no", F.monotonically_increasing_id())
        )
        shard_matches = cogroup_in_chunks(
            materialize(self.visits(queries)),
            self.points,
            "shard",
            partial(_search_shard, self.k),
            MATCHES_SCHEMA,
            n_keys=1
            + max((int(ivf.shards.max()) for ivf in self.lists.values()), default=0),
            piece_rows=max(
                2 * self.indexing.shard_values // max(self.lists, default=1), 1
            ),
        )
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, self.k
        ).alias("neighbors")
        matches = queries.join(
            shard_matches.groupBy("query_no").agg(top_k), "query_no"
        ).drop("query_no")
        return lookup_join(df, matches, VECTOR_COL).withColumn(
            "neighbors", F.coalesce("neighbors", F.array().cast(NEIGHBORS_TYPE))
        )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Route queries to shards, returning one row per query and ``shard`` with the ``list_nos`` to probe there."""
        lists = self.lists
        k = self.k
        n_probes = self.measure_probes(queries)

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ivf, rows, matrix in _group_by_length(batch[VECTOR_COL], lists):
                    for chunk in iter_chunks(
                        np.arange(len(rows)),
                        len(ivf.sizes) * max(matrix.shape[1] // 8, 1),
                    ):
                        query_idx, list_nos = ivf.probes(
                            matrix[chunk], n_probes[matrix.shape[1]], k
                        )
                        routes, route_idx = np.unique(
                            ivf.shards[list_nos] * len(chunk) + query_idx,
                            return_inverse=True,
                        )
                        order, (shards, routed_idx) = route_idx.argsort(), np.divmod(
                            routes, len(chunk)
                        )
                        probes = group_into_lists(
                            route_idx[order],
                            len(routes),
                            pa.array(list_nos[order], pa.int32()),
                        )
                        replicated = batch.take(rows[chunk][routed_idx])
                        yield replicated.append_column(
                            "shard", pa.array(shards)
                        ).append_column("list_nos", probes)

        return queries.mapInArrow(
            route_to_shards,
            f"{queries.schema.toDDL()}, shard bigint, list_nos array<int>",
        )

    def measure_probes(self, queries: DataFrame) -> dict[int, int]:
        """Estimate, per vector dimension, how many lists to probe for the target recall. Scans the points once."""
        lists, k = self.lists, self.k
        trials = (
            queries.select(VECTOR_COL)
            .orderBy(F.xxhash64(VECTOR_COL))
            .limit(self.indexing.n_trials)
            .toArrow()[VECTOR_COL]
        )
        trials_by_dim = {
            matrix.shape[1]: matrix for _, _, matrix in _group_by_length(trials, lists)
        }

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k_by_dim = {
                dim: TopKNeighbors(matrix, k) for dim, matrix in trials_by_dim.items()
            }
            for batch in batches:
                for top_k, rows, matrix in _group_by_length(
                    batch[VECTOR_COL], top_k_by_dim
                ):
                    top_k.offer(
                        np.arange(len(top_k.queries)),
                        matrix,
                        batch["list_no"].to_numpy()[rows],
                    )
            for dim, top_k in top_k_by_dim.items():
                hit_idx = np.nonzero(top_k.hits >= 0)
                columns = (
                    np.full(len(hit_idx[0]), dim),
                    hit_idx[0],
                    top_k.hits[hit_idx],
                    top_k.distances[hit_idx],
                )
                yield pa.record_batch(
                    list(columns), ["length", "trial", "list_no", "distance"]
                )

        schema = "length bigint, trial bigint, list_no bigint, distance double"
        candidates = self.points.select(VECTOR_COL, "list_no").mapInArrow(
            search_brute_force, schema
        )
        ground_truth = top_k_per_group(
            candidates, ["length", "trial"], ["distance", "list_no"], k
        ).toArrow()

        n_probes = {dim: len(ivf.sizes) for dim, ivf in lists.items()}
        for dim, matrix in trials_by_dim.items():
            neighbors = ground_truth.filter(pc.field("length") == dim)
            ranks = np.zeros((len(matrix), n_probes[dim]), int)
            ranked_lists = lists[dim].ranked(matrix)
            np.put_along_axis(
                ranks, ranked_lists, np.arange(1, ranked_lists.shape[1] + 1), axis=1
            )
            if len(neighbors) >= _MIN_TRIAL_NEIGHBORS:
                required_probes = ranks[
                    neighbors["trial"].to_numpy(), neighbors["list_no"].to_numpy()
                ]
                n_probes[dim] = int(
                    np.quantile(required_probes, self.indexing.recall, method="higher")
                )
        return n_probes


def with_approximate_neighbors(
    df: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Add ``k`` approximate nearest ``neighbors`` to each ``(id, label, feature_vector)``, from other labeled rows."""
    # A labeled row always matches itself, so raise the target to keep self-matches from counting towards recall.
    adjusted_config = replace(config, recall=(k * config.recall + 1) / (k + 1))
    matches = InvertedFileIndex.of(
        df.where(F.col("label").isNotNull()), k + 1, adjusted_config
    ).with_neighbors(df)
    return matches.withColumn(
        "neighbors",
        F.slice(F.filter("neighbors", lambda x: x["id"] != F.col("id")), 1, k),
    )


def _fit_inverted_lists(
    points: DataFrame, config: IndexConfig
) -> dict[int, InvertedLists]:
    """Fit centroids and assign them to shards for each vector dimension. List sizes are initialized to zero."""
    sizes = dict(sorted(points.groupBy(F.size(VECTOR_COL)).count().collect()))
    n_lists = {
        dim: min(math.isqrt(size), config.max_lists) for dim, size in sizes.items()
    }
    target_sizes = {
        dim: min(_SAMPLE_POINTS_PER_LIST * n_lists[dim], size)
        for dim, size in sizes.items()
    }
    scale_factor = min(
        config.sample_values / max(sum(dim * n for dim, n in target_sizes.items()), 1),
        1,
    )
    fractions = {dim: scale_factor * n / sizes[dim] for dim, n in target_sizes.items()}
    fraction_col = nested_literal(fractions, "map<string, double>")[
        F.size(VECTOR_COL).cast("string")
    ]
    sampled_df = points.where(in_hash_sample(F.xxhash64("id"), fraction_col))
    sample = sampled_df.select("id", VECTOR_COL).toArrow().sort_by("id")[VECTOR_COL]
    samples_by_dim = {
        matrix.shape[1]: matrix for _, _, matrix in _group_by_length(sample, sizes)
    }

    lists = {}
    shard_offset = 0
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    for dim, size in sizes.items():
        centroids = fit_kmeans(
            samples_by_dim.get(dim, np.zeros((1, dim))), n_lists[dim]
        )
        shard_centroids = fit_kmeans(
            centroids, max(math.ceil(size * dim / config.shard_values), parallelism)
        )
        shards = shard_offset + nearest_centroids(centroids, shard_centroids)
        lists[dim] = InvertedLists(centroids, shards, np.zeros_like(shards))
        shard_offset += len(shard_centroids)
    return lists


def _group_by_length(
    vectors: pa.Array | pa.ChunkedArray, values_by_length: Mapping[int, T]
) -> Iterator[tuple[T, np.ndarray, np.ndarray]]:
    """Group vectors by length, yielding ``(mapped value, row indices, matrix)`` for lengths present in the mapping."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.intersect1d(lengths, list(values_by_length)).tolist():
        rows = np.flatnonzero(lengths == length)
        yield values_by_length[length], rows, to_matrix(vectors.take(rows))


def _search_shard(k: int, visits: pa.Table, points: pa.Table) -> pa.Table:
    """Find each routed query's nearest points within its probed lists, then recompute their exact distances."""
    points, queries = points.sort_by(
        [("list_no", "ascending"), ("id", "ascending")]
    ), to_matrix(visits[VECTOR_COL])
    vectors = to_matrix(points[VECTOR_COL]) if len(points) else queries[:0]
    point_lists = points["list_no"].to_numpy()
    probes = pc.list_flatten(visits["list_nos"]).to_numpy()
    order = probes.argsort(kind="stable")
    probes, query_idx = (
        probes[order],
        pc.list_parent_indices(visits["list_nos"].combine_chunks()).to_numpy()[order],
    )

    top_k = TopKNeighbors(queries, k)
    for list_no in np.intersect1d(point_lists, probes):
        point_idx, probe_idx = (
            np.arange(*np.searchsorted(keys, [list_no, list_no + 1]))
            for keys in (point_lists, probes)
        )
        top_k.offer(query_idx[probe_idx], vectors[point_idx], point_idx)

    rows = np.nonzero(top_k.hits >= 0)[0]
    hits = top_k.hits[top_k.hits >= 0]
    distances = np.empty(len(rows))
    for chunk in iter_chunks(np.arange(len(rows)), queries.shape[1]):
        distances[chunk] = np.square(queries[rows[chunk]] - vectors[hits[chunk]]).sum(
            axis=1
        )
    fields = [distances, *(points[name].to_numpy()[hits] for name in ("id", "label"))]
    neighbors = group_into_lists(
        rows,
        len(visits),
        pa.StructArray.from_arrays(fields, ["distance", "id", "label"]),
    )
    return pa.table({"query_no": visits["query_no"], "neighbors": neighbors})
