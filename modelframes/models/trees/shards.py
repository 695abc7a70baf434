"""Scoring with a forest that is too large to broadcast.

Rows are partitioned into balanced regions of feature space, and each subtree is pruned to the nodes a region can reach.
Each row is therefore shuffled once and scored by all its trees in one task, which streams them in size-bounded shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import (
    VECTOR_COL,
    concat_binary,
    to_lists,
    to_matrix,
    to_binary_chunks,
)
from modelframes.models.trees.nodes import (
    CODEC,
    TreeTraverser,
    compress_nodes,
    decompress_bytes,
    attach_subtrees,
    get_tree_indices,
)
from modelframes.models.trees.votes import VoteAggregator, TreeSelection, mean_votes
from modelframes.operators.neighbors import build_balanced_cells
from modelframes.session import materialize_and_release, union_all

# Rows scored per batch, and target number of feature and vote values per region (a region may hold about twice that).
_ROWS_PER_VOTE_BATCH = 10_000
_VALUES_PER_REGION = 1_000_000
# Spark passes a task thousands of rows per batch, so pruned bundles are split into rows of this many bytes.
_CHUNK_BYTES = 1024
_CHUNK_SCHEMA = "region bigint, bundle bigint, scrap bigint, nodes binary"


class BoundingBoxes(NamedTuple):
    """Region IDs with the ``lowest`` and ``highest`` value of each feature over the region's rows."""

    regions: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class Regions(NamedTuple):
    """Rows with a ``region`` column, and the bounding box of each region."""

    rows: DataFrame
    boxes: BoundingBoxes

    @classmethod
    def of(
        cls, distinct_df: DataFrame, n_features: int, votes_per_row: float
    ) -> Regions:
        """Partition the rows into regions, at least one per core if there are enough rows."""
        df = materialize_and_release(distinct_df)
        target_rows = df.count() // (
            2 * df.sparkSession.sparkContext.defaultParallelism
        )
        _, region_col = build_balanced_cells(
            df,
            max(
                min(
                    target_rows, int(_VALUES_PER_REGION / (n_features + votes_per_row))
                ),
                1,
            ),
        )
        region_df = df.withColumn("region", region_col)
        feature_cols = [F.col(VECTOR_COL)[i] for i in range(n_features)]
        bounds = (
            region_df.groupBy("region")
            .agg(F.array(*map(F.min, feature_cols)), F.array(*map(F.max, feature_cols)))
            .collect()
        )
        lowest, highest = (
            np.array([row[i] for row in bounds]).reshape(-1, n_features) for i in (1, 2)
        )
        return cls(
            region_df,
            BoundingBoxes(
                np.array([row.region for row in bounds], np.int64), lowest, highest
            ),
        )


@dataclass(frozen=True)
class ShardedForest:
    """A forest scored one shard at a time. A shard is a run of pruned bundles totaling up to ``shard_bytes``."""

    crown: np.ndarray
    roots: np.ndarray
    bundles: np.ndarray
    shard_bytes: int
    selections: Sequence[TreeSelection]
    codec: str | None = CODEC

    def prune(
        self, boxes: BoundingBoxes, branches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each bundle for every region that reaches it, keeping only the nodes that region needs."""
        internal = np.flatnonzero(self.crown["jump"])
        parents = np.arange(len(self.crown))
        parents[internal + self.crown["jump"][internal]] = parents[
            internal + self.crown["jump"][internal] + 1
        ] = internal
        for batch in branches:
            for bundle_id, payload in zip(batch["bundle"].to_pylist(), batch["nodes"]):
                reachable = self._reaches(
                    boxes, np.flatnonzero(self.bundles == bundle_id), parents
                )
                if len(box_ids := np.flatnonzero(reachable.any(axis=1))):
                    nodes = np.frombuffer(
                        decompress_bytes(payload.as_py(), self.codec), self.crown.dtype
                    )
                    matched_boxes = BoundingBoxes(*(array[box_ids] for array in boxes))
                    payloads = [
                        pruned.tobytes()
                        for pruned in prune_to_boxes(
                            nodes, matched_boxes, reachable[box_ids], self.selections
                        )
                    ]
                    yield pa.record_batch(
                        {
                            "region": matched_boxes.regions,
                            "bundle": [bundle_id] * len(box_ids),
                            "nodes": payloads,
                        }
                    )

    def vote(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the mean ``votes``. Each region's rows must come first, then its bundle chunks in ascending order."""
        for _, segments in groupby(
            _stretches(batches), lambda segment: segment["region"][0].as_py()
        ):
            row_batches, branches = [], ()
            for segment in segments:
                if not segment["bundle"].null_count:
                    branches = chain([segment], segments)
                    break
                row_batches.append(
                    segment.drop_columns(["region", "bundle", "scrap", "nodes"])
                )
            if row_batches:
                table = pa.Table.from_batches(row_batches)
                votes = to_lists(
                    self._mean_votes(to_matrix(table[VECTOR_COL]), branches)
                )
                yield from table.append_column("votes", votes).to_batches(
                    _ROWS_PER_VOTE_BATCH
                )

    def _reaches(
        self, boxes: BoundingBoxes, leaves: np.ndarray, parents: np.ndarray
    ) -> np.ndarray:
        """Return, per box and leaf of ``crown``, whether every ancestor split routes part of the box toward the leaf."""
        reachable = np.ones((len(boxes.regions), len(leaves)), bool)
        node_ids = leaves
        while ((parent_ids := parents[node_ids]) != node_ids).any():
            features, thresholds, jumps = (
                self.crown[name][parent_ids]
                for name in ("feature", "threshold", "jump")
            )
            side_masks = (
                boxes.lowest[:, features] <= thresholds,
                boxes.highest[:, features] > thresholds,
            )
            reachable &= (parent_ids == node_ids) | np.where(
                node_ids == parent_ids + jumps, *side_masks
            )
            node_ids = parent_ids
        return reachable

    @cached_property
    def _trees_and_owners(self) -> tuple[np.ndarray, np.ndarray]:
        """The tree of each ``crown`` node, and the bundle it is scored with: its own, or else its tree's last."""
        tree_ids = get_tree_indices(self.crown)
        last_bundles = np.zeros(len(self.roots), self.bundles.dtype)
        np.maximum.at(last_bundles, tree_ids, self.bundles)
        return tree_ids, np.where(
            self.bundles < 0, last_bundles[tree_ids], self.bundles
        )

    def _mean_votes(
        self, vectors: np.ndarray, branches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        tree_ids, owner_bundles = self._trees_and_owners
        sums = np.zeros(
            (len(vectors), len(self.selections), self.crown["counts"].shape[1])
        )
        start_bundle = 0
        for shard, end_bundle in self._shards(branches):
            in_shard = (owner_bundles >= start_bundle) & (owner_bundles < end_bundle)
            start_bundle = end_bundle
            nodes = attach_subtrees(self.crown, self.bundles, shard)
            shard_trees = np.unique(tree_ids[in_shard])
            aggregator = VoteAggregator(
                nodes, self.roots, self.selections, silent=np.flatnonzero(~in_shard)
            )
            for start in range(0, len(vectors), _ROWS_PER_VOTE_BATCH):
                sums[start : start + _ROWS_PER_VOTE_BATCH] += aggregator.tally(
                    vectors[start : start + _ROWS_PER_VOTE_BATCH], shard_trees
                )
        return mean_votes(sums, self.selections)

    def _shards(
        self, branches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[list[tuple[int, bytes]], float]]:
        """Yield each shard with the ID of the next shard's first bundle, or infinity for the last shard."""
        shard, remaining_bytes = [], self.shard_bytes
        for bundle_id, segments in groupby(
            branches, lambda segment: segment["bundle"][0].as_py()
        ):
            payload = decompress_bytes(
                b"".join(concat_binary(segment["nodes"]) for segment in segments), CODEC
            )
            if shard and len(payload) > remaining_bytes:
                yield shard, bundle_id
                shard, remaining_bytes = [], self.shard_bytes
            shard.append((bundle_id, payload))
            remaining_bytes -= len(payload)
        yield shard, np.inf


def compute_sharded_votes(
    forest: ShardedForest, regions: Regions, branches: DataFrame
) -> DataFrame:
    """Return the rows of all regions with their mean ``votes`` per selection and class."""
    chunks_df = branches.mapInArrow(
        partial(_serialize_pruned_bundles, forest, regions.boxes), _CHUNK_SCHEMA
    )
    return (
        union_all([regions.rows, chunks_df])
        .repartitionById(
            int(regions.boxes.regions.max(initial=0)) + 1, F.col("region").cast("int")
        )
        .sortWithinPartitions("region", F.col("bundle").asc_nulls_first(), "scrap")
        .mapInArrow(
            forest.vote,
            f"{regions.rows.drop('region').schema.toDDL()}, votes array<array<double>>",
        )
    )


def prune_to_boxes(
    nodes: np.ndarray,
    boxes: BoundingBoxes,
    reachable: np.ndarray,
    selections: Sequence[TreeSelection],
) -> list[np.ndarray]:
    """Return a pruned bundle per box in which its rows stop at the same nodes. ``reachable`` marks each box's roots.

    A split that sends the whole box to one side is removed, unless a selection may stop at it. In that case its other
    child is kept as an unreachable leaf.
    """
    traverser, (n_boxes, n_roots) = TreeTraverser(nodes), reachable.shape
    sizes = nodes["counts"] @ np.ones(nodes["counts"].shape[1])
    may_stop = np.isin(
        nodes["depth"], [selection.max_depth for selection in selections]
    )
    may_stop |= sizes < max(selection.min_samples_split for selection in selections)

    node_ids, box_ids, is_reached = (
        np.tile(np.arange(n_roots), n_boxes),
        np.arange(n_boxes).repeat(n_roots),
        reachable.ravel(),
    )
    out_ids, n_out, output_parts = np.arange(len(node_ids)), len(node_ids), []
    while len(node_ids):
        jumps = traverser.jumps.take(node_ids) * is_reached
        thresholds = traverser.thresholds.take(node_ids)
        bound_indices = box_ids * boxes.lowest.shape[1] + traverser.features.take(
            node_ids
        )
        goes_left = boxes.lowest.take(bound_indices) <= thresholds
        goes_right = boxes.highest.take(bound_indices) > thresholds
        is_skipped = (jumps > 0) & (goes_left != goes_right) & ~may_stop.take(node_ids)
        skipped, retained = np.flatnonzero(is_skipped), np.flatnonzero(~is_skipped)
        internal, child_out_ids, children = (
            retained[jumps[retained] > 0],
            out_ids.copy(),
            node_ids + jumps,
        )
        child_out_ids[internal] = n_out + 2 * np.arange(len(internal))
        n_out += 2 * len(internal)
        output_parts.append(
            [array[retained] for array in (out_ids, child_out_ids, node_ids, box_ids)]
        )
        node_ids = np.concatenate(
            [
                children[skipped] + goes_right[skipped],
                children[internal],
                children[internal] + 1,
            ]
        )
        box_ids = np.concatenate(
            [box_ids[skipped], box_ids[internal], box_ids[internal]]
        )
        out_ids = np.concatenate(
            [out_ids[skipped], child_out_ids[internal], child_out_ids[internal] + 1]
        )
        is_reached = np.concatenate(
            [is_reached[skipped], goes_left[internal], goes_right[internal]]
        )

    out_ids, child_out_ids, node_ids, box_ids = map(np.concatenate, zip(*output_parts))
    order = (box_ids * n_out + out_ids).argsort()
    positions = np.empty(n_out, np.intp)
    positions[out_ids[order]] = np.arange(n_out)
    pruned = nodes.take(node_ids[order])
    pruned["jump"] = positions[child_out_ids[order]] - np.arange(n_out)
    return np.split(pruned, np.bincount(box_ids).cumsum()[:-1])


def _serialize_pruned_bundles(
    forest: ShardedForest, boxes: BoundingBoxes, branches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune and compress the bundles, then split them into small chunks with ``scrap`` as the sequence number."""
    for batch in forest.prune(boxes, branches):
        compressed = (
            compress_nodes(np.frombuffer(bundle.as_buffer(), np.uint8))
            for bundle in batch["nodes"]
        )
        chunks = [to_binary_chunks(payload, _CHUNK_BYTES) for payload in compressed]
        source_rows = np.arange(len(batch)).repeat(list(map(len, chunks)))
        key_columns = {
            name: batch[name].take(source_rows) for name in ("region", "bundle")
        }
        yield pa.record_batch(
            {
                **key_columns,
                "scrap": np.arange(len(source_rows)),
                "nodes": pa.concat_arrays(chunks),
            }
        )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice the batches wherever the region or bundle changes."""
    for batch in filter(len, batches):
        keys = np.stack([batch["region"], batch["bundle"].fill_null(-1)])
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)
