"""Distributed training of deep trees on a partitioned table of cells, based on PLANET (Panda et al., 2009).

The top of each tree grows one level per scan from class histograms aggregated by Spark. Once a node is small enough,
its cells are shuffled to a single task that builds the remaining subtree; small subtrees are bundled to share a task.
Subtrees stay in a DataFrame because a tree without a depth limit grows with its data. By contrast, MLlib runs a
distributed pass for every level down to the last leaf, keeps the whole forest in one process and has no minimum split
size.

All randomness comes from hashing the seed with a cell or a node's path, so trees are deterministic regardless of
partitioning or task retries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from modelframes.functions.arrays import concat_binary, splitmix64
from modelframes.models.training_set import cached_batches, merged, sum_over_batches
from modelframes.models.trees.bins import CellCounts, CellBatch
from modelframes.models.trees.nodes import (
    EnsembleSpec,
    TreeBuilder,
    WeightedCells,
    TreeTraverser,
    LocalBins,
    compress_nodes,
    new_leaves,
)
from modelframes.models.trees.splits import Histogram, Splits
from modelframes.session import materialize_and_release, union_all

# Bundle ID for top-tree nodes that are not the root of a subtree.
NO_BUNDLE = -1

# Maximum number of histogram values computed in one scan.
_MAX_HISTOGRAM_VALUES = 4_000_000
# Approximate number of cells per bundle of subtrees, and per task across all of its bundles.
_CELLS_PER_BUNDLE = 50_000
_CELLS_PER_TASK = 10_000_000
# Random draws use tables of 2**_QUANTILE_BITS quantiles. Poisson means at or above the threshold use a normal
# approximation.
_QUANTILE_BITS = 10
_NORMAL_APPROX_THRESHOLD = 32


class TopTrees(NamedTuple):
    """The top levels of one fold's trees: the nodes, each tree's root index and each node's bundle ID."""

    nodes: np.ndarray
    roots: np.ndarray
    bundles: np.ndarray


@dataclass
class _TopTreesBuilder:
    """Builds the top levels of some of an ensemble's trees for one fold. ``pending`` holds the nodes left to split."""

    fold: int
    trees: TreeBuilder
    max_branch_cells: int
    pending: np.ndarray
    n_cells: np.ndarray

    def histogram_shape(self, n_nodes: int) -> tuple[int, ...]:
        """Return the histogram shape. The first axis holds each class's weight, the total weight and the cell count."""
        return (
            self.trees.n_classes + 2,
            n_nodes,
            self.trees.grove.features_per_split,
            self.trees.grove.n_bins,
        )

    def zoom(self, node_ids: np.ndarray, cells: CellBatch) -> LocalBins:
        """Return the minimum and maximum feature values of the cells in each of the given nodes."""
        node_samples = (
            self.trees.cells_in(node_ids, sample) for sample in self.samples(cells)
        )
        return reduce(
            LocalBins.widened,
            (
                LocalBins.around(
                    cells.values[sample.cell_nos], positions, len(node_ids)
                )
                for sample, positions in node_samples
            ),
        )

    def histogram(
        self, node_ids: np.ndarray, local_bins: LocalBins | None, cells: CellBatch
    ) -> np.ndarray:
        n_slots = math.prod(self.histogram_shape(len(node_ids))[1:])
        sums = np.zeros((self.trees.n_classes + 2, n_slots))
        for sample in self.samples(cells):
            node_sample, positions = self.trees.cells_in(node_ids, sample)
            slots = self.trees.slots(
                node_ids, node_sample, positions, cells.values, local_bins
            )
            occupied_slots, weights = self.trees.histogram(node_sample, slots)
            sums[:-1, occupied_slots] += weights
            sums[-1] += np.bincount(slots, minlength=n_slots)
        return sums.reshape(self.histogram_shape(len(node_ids)))

    def choose(self, node_ids: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Reduce a histogram to the inputs of ``split``: node class counts, child cell counts and the best splits."""
        counts = self.trees.nodes["counts"][node_ids] = sums[:-2, :, 0].sum(axis=-1).T
        sums = sums * self.trees.may_split(node_ids)[:, None, None]
        splits = self.trees.choose_splits(Histogram.from_dense(sums[:-1]))
        cells_per_bin = sums[-1, splits.nodes, splits.candidates]
        goes_left = np.arange(self.trees.grove.n_bins) <= splits.cuts[:, None]
        n_cells = np.column_stack(
            [(cells_per_bin * side).sum(axis=1) for side in (goes_left, ~goes_left)]
        ).ravel()
        return counts, n_cells, *splits

    def split(
        self,
        node_ids: np.ndarray,
        local_bins: LocalBins | None,
        split_result: tuple[np.ndarray, ...],
    ) -> None:
        self.trees.nodes["counts"][node_ids], n_cells, *splits = split_result
        children = self.trees.split(node_ids, Splits(*splits), local_bins)
        self.n_cells = np.concatenate([self.n_cells, n_cells])
        too_large = self.trees.may_split(children) & (n_cells > self.max_branch_cells)
        retry_nodes = self.trees.to_try_again(node_ids[self.trees.may_split(node_ids)])
        self.pending = np.concatenate([self.pending, retry_nodes, children[too_large]])

    def branch_roots(self) -> np.ndarray:
        small_nodes = np.flatnonzero(self.n_cells <= self.max_branch_cells)
        return small_nodes[self.trees.may_split(small_nodes)]

    def samples(self, cells: CellBatch) -> Iterator[WeightedCells]:
        """Yield the sampled cells for a few trees at a time, with each cell routed to a leaf of its top tree."""
        spec = self.trees.grove
        traverser = TreeTraverser(self.trees.nodes)
        positions = self.trees.positions(cells.bins, cells.values)
        n_chunks = min(
            math.ceil(spec.n_trees * len(cells.keys) / _CELLS_PER_BUNDLE), spec.n_trees
        )
        for roots in np.array_split(np.arange(spec.n_trees), n_chunks):
            weights = (
                _bootstrap_weights(cells, self.trees.keys[roots])
                if spec.bootstrap
                else cells.n_train[None]
            )
            tree_nos, cell_nos = weights.nonzero()
            leaf_ids = traverser.descend(positions, cell_nos, roots.take(tree_nos))
            class_nos = cells.class_nos.take(cell_nos).astype(np.intp)
            yield WeightedCells(
                cells.bins.take(cell_nos, axis=0),
                class_nos,
                weights[tree_nos, cell_nos],
                leaf_ids,
                cell_nos,
            )


def grow_ensembles(
    counts: CellCounts,
    specs: Sequence[EnsembleSpec],
    seed: int,
    max_subtree_values: int,
    max_batch_cells: int,
) -> tuple[dict[int, TopTrees], DataFrame]:
    """Train every ensemble for every fold, in batches of trees that share scans and total up to ``max_batch_cells``.

    A subtree is never a whole tree, and its histograms have at most ``max_subtree_values`` values. Returns each fold's
    top trees, concatenated in ensemble order, and a DataFrame of subtrees with columns ``(fold, bundle, size, nodes)``.
    ``nodes`` is compressed and ``size`` is its uncompressed size in bytes. A batch leaves only these subtrees on disk.
    """
    builders, bundles, subtree_dfs, n_bundles = [], [], [], 0
    cells = counts.training_cells()
    with cached_batches(cells) as batches:
        for tree_batch in _plan_tree_batches(counts, specs, max_batch_cells):
            batch_builders = [
                _init_top_trees(counts, *chunk, seed, max_subtree_values)
                for chunk in tree_batch
            ]
            while any(len(builder.pending) for builder in batch_builders):
                _split_pending_nodes(batches, batch_builders)
            batch_bundles, n_bundles = _assign_bundles(batch_builders, n_bundles)
            subtree_dfs.append(
                materialize_and_release(
                    _grow_subtrees(cells, batch_builders, batch_bundles)
                )
            )
            builders += batch_builders
            bundles += batch_bundles

    def concat_top_trees(fold: int) -> TopTrees:
        indices = [
            index for index, builder in enumerate(builders) if builder.fold == fold
        ]
        nodes = np.concatenate([builders[index].trees.nodes for index in indices])
        fold_bundles = np.concatenate([bundles[index] for index in indices])
        return TopTrees(nodes, np.flatnonzero(nodes["depth"] == 0), fold_bundles)

    return {fold: concat_top_trees(fold) for fold in counts.edges}, union_all(
        subtree_dfs
    )


def _plan_tree_batches(
    counts: CellCounts, specs: Sequence[EnsembleSpec], max_batch_cells: int
) -> Iterator[list[tuple[int, EnsembleSpec, int]]]:
    """Yield batches of ``(fold, partial ensemble spec, first tree index)``. Each batch has at least one tree."""
    tree_batch, capacity = [], max_batch_cells
    for fold, spec in itertools.product(counts.edges, specs):
        first_tree = 0
        cells_per_tree = counts.cells_per_fold[fold]
        while first_tree < spec.n_trees:
            if tree_batch and capacity < cells_per_tree:
                yield tree_batch
                tree_batch, capacity = [], max_batch_cells
            n_trees = min(max(capacity // cells_per_tree, 1), spec.n_trees - first_tree)
            tree_batch.append((fold, spec._replace(n_trees=n_trees), first_tree))
            first_tree = first_tree + n_trees
            capacity = capacity - n_trees * cells_per_tree
    yield tree_batch


def _init_top_trees(
    counts: CellCounts,
    fold: int,
    spec: EnsembleSpec,
    first_tree: int,
    seed: int,
    max_subtree_values: int,
) -> _TopTreesBuilder:
    roots = np.arange(spec.n_trees)
    keys = splitmix64(
        splitmix64(np.array([seed]).astype(np.uint64))
        + (first_tree + roots).astype(np.uint64)
    )
    nodes = new_leaves(spec.n_trees, len(counts.classes))
    trees = TreeBuilder(
        spec, counts.edges[fold], nodes, keys, n_tried=np.zeros_like(roots)
    )
    max_subtree_cells = max_subtree_values // (
        spec.features_per_split * len(counts.classes)
    )
    return _TopTreesBuilder(
        fold,
        trees,
        max_subtree_cells,
        pending=roots,
        n_cells=np.full(spec.n_trees, np.inf),
    )


def _split_pending_nodes(
    batches: RDD[pa.RecordBatch], builders: Sequence[_TopTreesBuilder]
) -> None:
    """Split as many pending nodes as fit in one scan's histograms. Nodes that need local bins are processed last.

    A node's histogram is about 100 times the size of its split, so the task that merges the histograms also chooses
    the splits.
    """
    node_groups, capacity = [], _MAX_HISTOGRAM_VALUES
    use_local_bins = all(
        builder.trees.is_zoomed(builder.pending).all() for builder in builders
    )
    for builder in builders:
        values_per_node = math.prod(builder.histogram_shape(1))
        selected = np.flatnonzero(
            builder.trees.is_zoomed(builder.pending) == use_local_bins
        )[: max(math.ceil(capacity / values_per_node), 0)]
        if len(selected):
            node_groups.append((builder, builder.pending[selected]))
            builder.pending, capacity = np.delete(
                builder.pending, selected
            ), capacity - values_per_node * len(selected)
    bins_per_group = (
        _compute_local_bins(batches, node_groups)
        if use_local_bins
        else [None] * len(node_groups)
    )

    def compute_histograms(batch: pa.RecordBatch) -> Iterator[np.ndarray | float]:
        by_fold = CellBatch.by_fold(batch)
        for (builder, node_ids), local_bins in zip(node_groups, bins_per_group):
            yield (
                builder.histogram(node_ids, local_bins, by_fold[builder.fold])
                if builder.fold in by_fold
                else 0.0
            )

    def choose_splits(histograms: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
        return [
            builder.choose(node_ids, histogram)
            for (builder, node_ids), histogram in zip(node_groups, histograms)
        ]

    shapes = [
        builder.histogram_shape(len(node_ids)) for builder, node_ids in node_groups
    ]
    for (builder, node_ids), local_bins, split_result in zip(
        node_groups,
        bins_per_group,
        sum_over_batches(batches, shapes, compute_histograms, choose_splits),
    ):
        builder.split(node_ids, local_bins, split_result)


def _compute_local_bins(
    batches: RDD[pa.RecordBatch],
    node_groups: Sequence[tuple[_TopTreesBuilder, np.ndarray]],
) -> list[LocalBins]:
    """Scan the cells once to compute local bins for nodes that are too large for a single task."""

    def compute_ranges(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, ...]]:
        by_fold = CellBatch.by_fold(batch)
        batch_groups = (
            (index, builder, node_ids)
            for index, (builder, node_ids) in enumerate(node_groups)
            if builder.fold in by_fold
        )
        return {
            index: tuple(builder.zoom(node_ids, by_fold[builder.fold]))
            for index, builder, node_ids in batch_groups
        }

    def merge_ranges(left: dict, right: dict) -> dict:
        common_keys = left.keys() & right.keys()
        return (
            left
            | right
            | {
                index: tuple(LocalBins(*left[index]).widened(LocalBins(*right[index])))
                for index in common_keys
            }
        )

    n_values = sum(
        2 * len(node_ids) * builder.trees.n_features
        for builder, node_ids in node_groups
    )
    ranges = merged(
        batches.mapPartitions(
            lambda partition: [reduce(merge_ranges, map(compute_ranges, partition), {})]
        ),
        merge_ranges,
        n_values,
    )
    return [LocalBins(*ranges[index]) for index in range(len(node_groups))]


def _assign_bundles(
    builders: Sequence[_TopTreesBuilder], n_bundles: int
) -> tuple[list[np.ndarray], int]:
    """Return each builder's per-node bundle IDs, numbered consecutively from ``n_bundles``, and the updated count."""
    assignments = []
    for builder in builders:
        roots = builder.branch_roots()
        cell_offsets = builder.n_cells[roots].cumsum() - builder.n_cells[roots]
        bundle_size = max(min(_CELLS_PER_BUNDLE, builder.max_branch_cells), 1)
        buckets, bucket_indices = np.unique(
            cell_offsets // bundle_size, return_inverse=True
        )
        assignments.append(np.full(len(builder.n_cells), NO_BUNDLE, np.int32))
        assignments[-1][roots] = n_bundles + bucket_indices
        n_bundles += len(buckets)
    return assignments, n_bundles


def _grow_subtrees(
    cells: DataFrame,
    builders: Sequence[_TopTreesBuilder],
    bundles: Sequence[np.ndarray],
) -> DataFrame:
    """Pack each bundle's cells into compact binary records, shuffle them to one task and build its subtrees there."""
    n_features = builders[0].trees.n_features
    scalar_fields = [
        ("class_no", "<u2"),
        ("weight", "<f4"),
        ("node", "<i4"),
        ("has_values", "?"),
    ]
    cell_dtype = np.dtype([("bins", "u1", (n_features,)), *scalar_fields])

    def route_to_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for by_fold in map(CellBatch.by_fold, filter(len, batches)):
            for builder_no, builder in enumerate(builders):
                for sample in (
                    builder.samples(by_fold[builder.fold])
                    if builder.fold in by_fold
                    else ()
                ):
                    yield pack_cells(sample, by_fold[builder.fold].values, builder_no)

    def pack_cells(
        sample: WeightedCells, values: np.ndarray, builder_no: int
    ) -> pa.RecordBatch:
        bundle_ids = bundles[builder_no].take(sample.reached)
        order = bundle_ids.argsort(kind="stable")[
            np.count_nonzero(bundle_ids == NO_BUNDLE) :
        ]
        packed = np.empty(len(order), cell_dtype)
        (
            packed["bins"],
            packed["class_no"],
            packed["weight"],
            packed["node"],
            cell_nos,
        ) = sample.take(order)
        packed["has_values"] = ~np.isnan(values[cell_nos, 0])
        starts = np.flatnonzero(np.diff(bundle_ids.take(order), prepend=NO_BUNDLE))
        has_values = packed["has_values"]
        raw_parts = np.split(
            values[cell_nos[has_values]],
            np.searchsorted(np.flatnonzero(has_values), starts),
        )
        return pa.record_batch(
            {
                "crown_no": np.full(len(starts), builder_no, np.int32),
                "bundle": bundle_ids[order[starts]],
                "cells": pa.array(
                    [part.tobytes() for part in np.split(packed, starts)[1:]],
                    pa.binary(),
                ),
                "raw": pa.array(
                    [part.tobytes() for part in raw_parts[1:]], pa.binary()
                ),
            }
        )

    def unpack_cells(
        table: pa.Table, roots: np.ndarray
    ) -> tuple[WeightedCells, np.ndarray]:
        """Return the cells and a view of their raw values, indexed by cell number (-1 for cells without any)."""
        packed = np.frombuffer(concat_binary(table["cells"]), cell_dtype)
        raw = concat_binary(table["raw"])
        root_indices = np.searchsorted(roots, packed["node"]).astype(
            np.min_scalar_type(len(roots))
        )
        cell_nos = (
            packed["has_values"].cumsum(dtype=np.int32) * packed["has_values"] - 1
        )
        fields = (packed[name].copy() for name in ("bins", "class_no", "weight"))
        return WeightedCells(*fields, root_indices, cell_nos), np.frombuffer(
            raw
        ).reshape(-1, n_features)

    def build_subtrees(table: pa.Table) -> pa.Table:
        builder_no = table["crown_no"][0].as_py()
        bundle = table["bundle"][0].as_py()
        builder = builders[builder_no]
        roots = np.flatnonzero(bundles[builder_no] == bundle)
        subtrees = builder.trees.continued_from(roots)
        subtrees.finish(*unpack_cells(table, roots))
        size = subtrees.nodes.nbytes
        nodes = compress_nodes(subtrees.nodes)
        return pa.table(
            {
                "fold": [builder.fold],
                "bundle": [bundle],
                "size": [size],
                "nodes": [nodes],
            }
        )

    # Packed cells are small relative to their compute cost, so set the task count explicitly, not by shuffle size.
    n_cells = sum(builder.n_cells[builder.branch_roots()].sum() for builder in builders)
    n_tasks = max(
        cells.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_cells / _CELLS_PER_TASK),
    )
    return (
        cells.where(cells.fold.isin(sorted({builder.fold for builder in builders})))
        .mapInArrow(
            route_to_bundles, "crown_no int, bundle int, cells binary, raw binary"
        )
        .repartitionById(n_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            build_subtrees, "fold bigint, bundle bigint, size bigint, nodes binary"
        )
    )


def _quantile_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build quantile lookup tables for Poisson distributions with small integer means and for the standard normal."""
    levels = (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
    ratios = np.arange(_NORMAL_APPROX_THRESHOLD)[:, None] / np.arange(
        1, 3 * _NORMAL_APPROX_THRESHOLD
    )
    pmf = np.column_stack(
        [np.exp(-np.arange(_NORMAL_APPROX_THRESHOLD)), ratios]
    ).cumprod(axis=1)
    poisson = np.array(
        [np.searchsorted(cdf, levels) for cdf in pmf.cumsum(axis=1)], np.uint8
    )
    return poisson, np.array([NormalDist().inv_cdf(level) for level in levels])


_POISSON_QUANTILES, _NORMAL_QUANTILES = _quantile_tables()


def _bootstrap_weights(cells: CellBatch, tree_keys: np.ndarray) -> np.ndarray:
    """Return Poisson bootstrap weights by tree and cell, using each cell's training row count as the mean."""
    hashes = cells.keys.view(np.uint64) * (tree_keys[:, None] | np.uint64(1))
    quantile_indices = (hashes >> np.uint64(64 - _QUANTILE_BITS)).view(np.int64)
    means = np.minimum(cells.n_train, _NORMAL_APPROX_THRESHOLD - 1)
    weights = _POISSON_QUANTILES.take(
        (means << _QUANTILE_BITS) + quantile_indices
    ).astype(float)
    large_cells = np.flatnonzero(cells.n_train >= _NORMAL_APPROX_THRESHOLD)
    means = cells.n_train[large_cells]
    weights[:, large_cells] = np.rint(
        means + np.sqrt(means) * _NORMAL_QUANTILES[quantile_indices[:, large_cells]]
    )
    return weights
