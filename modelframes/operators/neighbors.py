"""Exact k-nearest-neighbor join between two large tables, without a cross join.

The feature space is partitioned into balanced cells. Each query first searches its own cell, which gives an upper bound
on the distance to its k-th neighbor. It then searches only the other cells within that bound, and the matches are merged.
For an exact search, points that fit under the broadcast threshold are broadcast instead, which avoids all shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelframes.functions.arrays import VECTOR_COL, group_into_lists, to_matrix
from modelframes.functions.columns import in_hash_sample
from modelframes.operators.neighbor_search import (
    CHUNK_QUERIES,
    PointSearch,
    compute_search_radii,
)
from modelframes.operators.relational import (
    lookup_join,
    probe_in_chunks,
    top_k_per_group,
)
from modelframes.operators.space_cells import KdTree
from modelframes.session import (
    get_broadcast_threshold,
    materialize,
    materialize_and_release,
)
from modelframes.shipping import Shipped

QUERY_KEY = ("fold", "power", VECTOR_COL)

NEIGHBORS_TYPE = "array<struct<distance double, id bigint, label bigint>>"
MATCHES_SCHEMA = f"query_no bigint, neighbors {NEIGHBORS_TYPE}"
# A task indexes its cell once per fold, so cell size is capped regardless of table size.
_MIN_CELL_POINTS, _MAX_CELL_POINTS = 2_000, 32_000
# Points sampled per cell to build the k-d tree, and the approximate number of values per task that splits a cell.
_SAMPLE_POINTS_PER_CELL = 64
_SAMPLE_VALUES_PER_TASK = 1_000_000
# Arrow batches packed at a time, and the minimum number of serialized batches in a full chunk of ``piece_rows`` points.
_BATCHES_PER_PACKING, _PARCELS_PER_PIECE = 8, 32
_POINT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "label": pa.int64(),
        VECTOR_COL: pa.list_(pa.float64()),
        "held_out": pa.list_(pa.int32()),
    }
)


def with_neighbors(
    rows: DataFrame,
    fold: Column,
    power: Column,
    points: DataFrame,
    k: int,
    reach: float = 1.0,
) -> DataFrame:
    """Add the ``k`` nearest ``neighbors`` of each row's ``feature_vector``, as a list of ``(distance, id, label)``.

    ``points`` has ``id``, ``label``, ``feature_vector`` and ``held_out``; points whose ``held_out`` contains a row's
    ``fold`` are excluded for that row. Distance is the sum of absolute differences raised to ``power``, rounded to nine
    decimals, with ties broken by lowest id. A ``reach`` below 1 shrinks the search radius to that fraction of the
    bound, which trades some recall for speed.
    """
    return make_neighbor_join(points, k, reach)(rows, fold, power)


def make_neighbor_join(
    points: DataFrame, k: int, reach: float = 1.0
) -> Callable[[DataFrame, Column, Column], DataFrame]:
    """Return a reusable ``with_neighbors`` function that sizes and broadcasts the points once for all calls.

    Approximate results (``reach`` below 1) depend on the cell boundaries, so they always use the partitioned join,
    regardless of table size.
    """
    get_partitioned_points = cache(partial(PartitionedPoints.of, points, k, reach))

    def partitioned_join(rows: DataFrame, fold: Column, power: Column) -> DataFrame:
        keyed_df = rows.withColumn(
            "_query", F.struct(fold.alias("fold"), power.alias("power"), VECTOR_COL)
        )
        matches = get_partitioned_points().nearest(
            keyed_df.select("_query.*").distinct()
        )
        return lookup_join(
            keyed_df,
            matches.select(F.struct(*QUERY_KEY).alias("_query"), "neighbors"),
            "_query",
        ).drop("_query")

    if reach < 1 or (n_bytes := broadcast_size(points)) is None:
        return partitioned_join
    build_index = partial(PointSearch, k=k, reach=reach)
    broadcast_index = Shipped(
        points.sparkSession,
        _limit_duplicate_points(points, k).toArrow(),
        build_index,
        8 * n_bytes,
    )

    @F.arrow_udf(NEIGHBORS_TYPE)
    def nearest(folds: pa.Array, powers: pa.Array, vectors: pa.Array) -> pa.Array:
        return broadcast_index.get().nearest(
            folds, powers, vectors, bounds=np.full(len(folds), np.inf)
        )

    return lambda rows, fold, power: rows.withColumn(
        "neighbors", nearest.asNondeterministic()(fold, power, VECTOR_COL)
    )


def broadcast_size(points: DataFrame) -> int | None:
    """Return the estimated size of ``points`` in bytes, or None if it is empty or exceeds the broadcast threshold."""
    n_bytes = points.agg(
        F.sum(8 * F.size(VECTOR_COL) + 4 * F.size("held_out") + 24)
    ).first()[0]
    return (
        n_bytes
        if n_bytes and n_bytes <= get_broadcast_threshold(points.sparkSession)
        else None
    )


def nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    reach: float = 1.0,
    cell_points: int | None = None,
) -> DataFrame:
    """Find the ``neighbors`` of each distinct ``(fold, power, feature_vector)`` query with the partitioned join."""
    return PartitionedPoints.of(points, k, reach, cell_points).nearest(
        queries.select(*QUERY_KEY).distinct()
    )


@dataclass(frozen=True)
class PartitionedPoints:
    """Materialized points, partitioned by cell. A task loads up to about ``piece_rows`` and streams queries in batches.

    Every search shuffles all points, so each row packs ``n_points`` points from one ``cell`` into a serialized Arrow
    batch, stored in the ``parcel`` column.
    """

    points: DataFrame
    cells: KdTree
    k: int
    reach: float
    piece_rows: int
    fullest_cell: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        k: int,
        reach: float = 1.0,
        cell_points: int | None = None,
    ) -> PartitionedPoints:
        cells = _build_kd_tree(points, k, cell_points)
        chunk_rows = 4 * (cell_points or _MAX_CELL_POINTS)
        pack = partial(_pack_points, cells, max(chunk_rows // _PARCELS_PER_PIECE, 1))
        packed = _limit_duplicate_points(points, k).mapInArrow(
            pack, "cell bigint, n_points bigint, parcel binary"
        )
        materialized = materialize_and_release(packed)
        max_cell_size = (
            materialized.groupBy("cell")
            .agg(F.sum("n_points").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return cls(materialized, cells, k, reach, chunk_rows, max_cell_size or 0)

    def nearest(
        self,
        queries: DataFrame,
        store: Callable[[DataFrame], DataFrame] = materialize_and_release,
    ) -> DataFrame:
        """Add ``neighbors`` to distinct query rows. ``store`` materializes intermediate results that are reused."""
        query_cols = queries.columns
        matches_schema = f"{queries.schema.toDDL()}, neighbors {NEIGHBORS_TYPE}"
        merged_neighbors = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, self.k
        ).alias("neighbors")

        def search_cells(
            probes: DataFrame, search_fn: Callable, schema: str
        ) -> DataFrame:
            k = self.k
            reach = self.reach
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

            def probe_cell(
                query_batches: Iterator[pa.RecordBatch], packed: pa.Table
            ) -> Iterator[pa.RecordBatch]:
                points = [
                    pa.ipc.read_record_batch(payload.as_py(), _POINT_SCHEMA)
                    for payload in packed["parcel"]
                ]
                index = PointSearch(
                    pa.Table.from_batches(points, _POINT_SCHEMA), k, reach
                )
                # Cast because vectors with non-nullable elements arrive with a different Arrow type than declared.
                return (
                    search_fn(query_cols, index, batch).cast(arrow_schema)
                    for batch in query_batches
                )

            size_args = len(self.cells), self.piece_rows, F.col("n_points")
            return probe_in_chunks(
                probes, self.points, "cell", probe_cell, schema, *size_args
            )

        assigned = store(queries.withColumn("cell", _assign_cell(self.cells)))
        local_matches = search_cells(
            assigned,
            partial(_search_own_cell, self.cells),
            f"{matches_schema}, bound double, others array<bigint>",
        )
        if self.fullest_cell > self.piece_rows:
            min_bound_aggs = F.min("bound").alias("bound"), F.min_by(
                "others", "bound"
            ).alias("others")
            local_matches = local_matches.groupBy(*query_cols).agg(
                merged_neighbors, *min_bound_aggs
            )
        if len(self.cells) == 1:
            return local_matches.select(*query_cols, "neighbors")

        local_matches, is_resolved = store(local_matches), F.size("others") == 0
        resolved, unresolved = (
            local_matches.where(cond).select(*query_cols, "neighbors")
            for cond in (is_resolved, ~is_resolved)
        )
        other_matches = search_cells(
            local_matches.select(
                *query_cols, "bound", F.explode("others").alias("cell")
            ),
            _search_cell,
            matches_schema,
        )
        return resolved.union(
            unresolved.union(other_matches).groupBy(*query_cols).agg(merged_neighbors)
        )


def build_balanced_cells(points: DataFrame, cell_points: int) -> tuple[int, Column]:
    """Partition the feature space into cells of one to two times ``cell_points`` distinct points.

    Returns the number of cells and a column expression for each row's cell.
    """
    cells = _build_kd_tree(points, 1, cell_points)
    return len(cells), _assign_cell(cells)


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest ids among duplicate points, since the rest can never be selected as neighbors."""
    return top_k_per_group(
        points.select("id", "label", VECTOR_COL, "held_out"),
        [VECTOR_COL, "held_out"],
        ["id"],
        k,
    ).drop("place")


def _build_kd_tree(points: DataFrame, k: int, cell_points: int | None) -> KdTree:
    """Build a k-d tree from a sample of the distinct points. Sampling affects only cell balance, not the result.

    Tasks split all cells in parallel, several levels at a time, until there are enough cells. Only the splits are
    collected to the driver: three numbers per cell.
    """
    n_points, n_dims = points.agg(
        F.count("*"), F.coalesce(F.max(F.size(VECTOR_COL)), F.lit(1))
    ).first()
    if cell_points is None:
        points_per_task = n_points // (
            2 * points.sparkSession.sparkContext.defaultParallelism
        )
        cell_points = max(
            min(points_per_task, _MAX_CELL_POINTS), _MIN_CELL_POINTS, 4 * k
        )
    samples_per_cell = min(_SAMPLE_POINTS_PER_CELL, cell_points)
    in_sample = in_hash_sample(F.xxhash64(VECTOR_COL), samples_per_cell / cell_points)
    sample = materialize(points.where(in_sample).select(VECTOR_COL).distinct())
    target_cells = sample.count() // samples_per_cell
    max_fanout = max(_SAMPLE_VALUES_PER_TASK // (n_dims * samples_per_cell), 2)

    cells = KdTree.uncut()
    while (fanout := min(target_cells // len(cells), max_fanout)) > 1:
        n_levels = fanout.bit_length() - 1
        in_subsample = in_hash_sample(
            F.xxhash64(VECTOR_COL, F.lit(len(cells))),
            len(cells) * 2**n_levels / target_cells,
        )
        cells = _subdivide_cells(cells, sample.where(in_subsample), n_levels)
    return cells


def _subdivide_cells(cells: KdTree, sample: DataFrame, n_levels: int) -> KdTree:
    """Bisect every cell ``n_levels`` times at the medians of its sampled points."""

    def compute_splits(cell_sample: pa.Table) -> pa.Table:
        subtree, _ = KdTree.around(
            to_matrix(cell_sample[VECTOR_COL]), max(len(cell_sample) >> n_levels, 1)
        )
        nodes = cells.nodes_below(cell_sample["cell"][0].as_py(), len(subtree.cuts))
        return pa.table(
            {
                "node": nodes,
                "axis": subtree.axes,
                "cut": subtree.cuts,
                "tie_cut": subtree.tie_cuts,
            }
        )

    by_cell = sample.withColumn("cell", _assign_cell(cells)).groupBy("cell")
    splits = by_cell.applyInArrow(
        compute_splits, "node bigint, axis bigint, cut double, tie_cut double"
    ).toArrow()
    return cells.deepened(n_levels, *(values.to_numpy() for values in splits.columns))


def _assign_cell(cells: KdTree) -> Column:
    @F.arrow_udf("bigint")
    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.locate(to_matrix(vectors)))

    return locate(VECTOR_COL)


def _pack_points(
    cells: KdTree, most_points: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(filter(len, batches), _BATCHES_PER_PACKING):
        (points,) = (
            pa.Table.from_batches(batch_group)
            .cast(_POINT_SCHEMA)
            .combine_chunks()
            .to_batches()
        )
        cell_ids = cells.locate(to_matrix(points[VECTOR_COL]))
        order = cell_ids.argsort(kind="stable")
        starts = np.union1d(
            np.flatnonzero(np.diff(cell_ids[order])) + 1,
            np.arange(0, len(order), most_points),
        )
        payloads = [
            points.take(point_idx).serialize().to_pybytes()
            for point_idx in np.split(order, starts[1:])
        ]
        sizes = np.diff(starts, append=len(order))
        yield pa.record_batch(
            {"cell": cell_ids[order[starts]], "n_points": sizes, "parcel": payloads}
        )


def _search_own_cell(
    cells: KdTree, asked: Sequence[str], search: PointSearch, queries: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each query's neighbors in its own cell, the resulting distance ``bound``, and the other cells within it."""
    bounds = np.full(len(queries), np.inf)
    neighbors = search.nearest(*queries.select(QUERY_KEY).columns, bounds)
    has_k_matches = neighbors.value_lengths().to_numpy() == search.k
    bounds[has_k_matches] = neighbors.values.field("distance").to_numpy()[
        neighbors.offsets.to_numpy()[1:][has_k_matches] - 1
    ]
    chunks = (
        slice(start, start + CHUNK_QUERIES)
        for start in range(0, len(queries), CHUNK_QUERIES)
    )
    other_cells = pa.concat_arrays(
        [
            _find_candidate_cells(cells, search.reach, queries[chunk], bounds[chunk])
            for chunk in chunks
        ]
    )
    result_cols = {"neighbors": neighbors, "bound": bounds, "others": other_cells}
    return pa.record_batch(
        [*queries.select(asked).columns, *result_cols.values()], [*asked, *result_cols]
    )


def _find_candidate_cells(
    cells: KdTree, reach: float, queries: pa.RecordBatch, bounds: np.ndarray
) -> pa.ListArray:
    """For each query, list the cells other than its own that may contain a point within its bound."""
    powers = queries["power"].to_numpy()
    vectors = to_matrix(queries[VECTOR_COL])
    candidates = []
    for power in np.unique(powers):
        group_idx = np.flatnonzero(powers == power)
        for query_idx, cell_ids in cells.within(
            vectors[group_idx],
            compute_search_radii(bounds[group_idx], reach, power),
            power,
        ):
            is_other_cell = cell_ids != queries["cell"].to_numpy()[group_idx[query_idx]]
            candidates.append(
                (group_idx[query_idx[is_other_cell]], cell_ids[is_other_cell])
            )
    query_idx, cell_ids = map(np.concatenate, zip(*candidates))
    order = query_idx.argsort(kind="stable")
    return group_into_lists(query_idx[order], len(queries), pa.array(cell_ids[order]))


def _search_cell(
    asked: Sequence[str], search: PointSearch, queries: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each query's neighbors in one cell, dropping queries with no match within their bound."""
    neighbors = search.nearest(
        *queries.select(QUERY_KEY).columns, queries["bound"].to_numpy()
    )
    matches = pa.record_batch(
        [*queries.select(asked).columns, neighbors], [*asked, "neighbors"]
    )
    return matches.filter(neighbors.value_lengths().to_numpy() > 0)
