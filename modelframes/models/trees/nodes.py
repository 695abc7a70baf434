"""Array-based classification trees: node layout, construction and traversal.

Nodes are split on the global bins shared by all rows whenever possible. An impure node that cannot be split on those
switches to local bins: equal-width bins between the min and max raw values of its cells. Its descendants do the same.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelframes.functions.arrays import splitmix64
from modelframes.models.trees.splits import (
    Histogram,
    SplitRules,
    Splits,
    find_best_splits,
    compute_slot_indices,
)

# Compression codec for the subtree bundles stored in the branches table.
CODEC = "zstd"

# Traversal steps between checks for finished rows, since filtering them out costs as much as a step.
_STEPS_PER_CHECK = 3
# Minimum cell count for a node to get its own histogram pass, and cells per batch when growing smaller nodes together.
_LARGE_NODE_CELLS, _CELLS_PER_LOT = 600, 80_000


class EnsembleSpec(NamedTuple):
    """Hyperparameters shared by a group of trees."""

    bootstrap: bool
    features_per_split: int
    criterion: str
    min_samples_leaf: int
    n_trees: int
    max_depth: int
    min_samples_split: int
    n_bins: int


class WeightedCells(NamedTuple):
    """Training cells, each with its weight in one tree, its current node in that tree, and its cell index."""

    bins: np.ndarray
    class_nos: np.ndarray
    weights: np.ndarray
    reached: np.ndarray
    cell_nos: np.ndarray

    def take(self, indices: np.ndarray) -> WeightedCells:
        return WeightedCells(*(array.take(indices, axis=0) for array in self))


def new_leaves(
    n_leaves: int, n_classes: int, depth: int | np.ndarray = 0
) -> np.ndarray:
    """Allocate leaf nodes. ``jump`` is the offset from a node to its two adjacent children, or 0 for a leaf.

    Rows whose ``feature`` is at most ``threshold`` go to the left child. ``counts`` are the training rows per class.
    """
    fields = [
        ("threshold", "<f8"),
        ("jump", "<i4"),
        ("feature", "<u2"),
        ("depth", "<u2"),
    ]
    nodes = np.zeros(n_leaves, np.dtype([*fields, ("counts", "<f4", (n_classes,))]))
    nodes["threshold"], nodes["depth"] = np.inf, depth
    return nodes


def compress_nodes(nodes: np.ndarray) -> bytes:
    return pa.compress(nodes.view(np.uint8), CODEC, asbytes=True)


def decompress_bytes(payload: bytes, codec: str | None) -> bytes:
    return pa.input_stream(pa.py_buffer(payload), codec).read()


def attach_subtrees(
    top_nodes: np.ndarray, bundle_ids: np.ndarray, branches: Iterable[tuple[int, bytes]]
) -> np.ndarray:
    """Return ``top_nodes`` with serialized subtree bundles replacing the leaves that ``bundle_ids`` maps to them."""
    branches = list(branches)
    nodes = np.frombuffer(
        bytearray().join([top_nodes.tobytes(), *(payload for _, payload in branches)]),
        top_nodes.dtype,
    )
    offset = len(top_nodes)
    for bundle_id, payload in branches:
        leaves = np.flatnonzero(bundle_ids == bundle_id)
        roots = offset + np.arange(len(leaves))
        nodes[leaves] = nodes[roots]
        nodes["jump"][leaves] = np.where(
            nodes["jump"][roots] > 0, nodes["jump"][roots] + roots - leaves, 0
        )
        offset += len(payload) // top_nodes.itemsize
    return nodes


def get_tree_indices(top_nodes: np.ndarray) -> np.ndarray:
    """Return the tree index of each node. Trees are numbered in the order of their roots."""
    tree_ids = np.cumsum(top_nodes["depth"] == 0) - 1
    for depth in range(top_nodes["depth"].max()):
        parents = np.flatnonzero(
            (top_nodes["depth"] == depth) & (top_nodes["jump"] > 0)
        )
        left_children = parents + top_nodes["jump"][parents]
        tree_ids[left_children] = tree_ids[left_children + 1] = tree_ids[parents]
    return tree_ids


class TreeTraverser:
    """Vectorized traversal of many trees by many rows."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.jumps = nodes["jump"].astype(np.intp)
        self.features = nodes["feature"].astype(np.intp)
        self.thresholds, self.is_inner = nodes["threshold"].copy(), self.jumps > 0

    def descend(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        start_nodes: np.ndarray,
        descend_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Route the ``rows`` of ``vectors`` from their start nodes to a leaf or the first node outside the mask."""
        can_descend = self.is_inner if descend_mask is None else descend_mask
        flat_values = vectors.ravel()
        end_nodes = start_nodes.astype(np.intp)
        active = can_descend.take(end_nodes).nonzero()[0]
        node_ids = end_nodes.take(active)
        row_offsets = rows.take(active) * vectors.shape[1]
        while len(active):
            for _ in range(_STEPS_PER_CHECK):
                steps = self.jumps.take(node_ids)
                steps += flat_values.take(
                    row_offsets + self.features.take(node_ids)
                ) > self.thresholds.take(node_ids)
                node_ids += (
                    steps
                    if descend_mask is None
                    else steps * descend_mask.take(node_ids)
                )
            end_nodes[active] = node_ids
            remaining = can_descend.take(node_ids).nonzero()[0]
            active = active.take(remaining)
            node_ids = node_ids.take(remaining)
            row_offsets = row_offsets.take(remaining)
        return end_nodes


class LocalBins(NamedTuple):
    """Per-node equal-width bins, defined by the ``lowest`` and ``highest`` raw value per node and feature.

    Both are NaN for a node that holds a cell without raw values. All its cells then share a bin, and it stays a leaf.
    """

    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def around(cls, values: np.ndarray, places: np.ndarray, n_nodes: int) -> LocalBins:
        local_bins = cls(
            *(
                np.full((n_nodes, values.shape[1]), initial)
                for initial in (np.inf, -np.inf)
            )
        )
        with np.errstate(invalid="ignore"):
            np.minimum.at(local_bins.lowest, places, values)
            np.maximum.at(local_bins.highest, places, values)
        return local_bins

    def widened(self, other: LocalBins) -> LocalBins:
        return LocalBins(
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    def thresholds(
        self, places: np.ndarray, features: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return the upper bin edges. All stay below the maximum, so any two distinct values can be separated."""
        lowest = self.lowest[places, features]
        highest = self.highest[places, features]
        return np.minimum(
            lowest + (highest / n_bins - lowest / n_bins) * (bin_ids + 1),
            np.nextafter(highest, lowest),
        )

    def bins(
        self, places: np.ndarray, features: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Bin values by binary search over the thresholds, so rounding cannot make bins and thresholds disagree."""
        bins = np.zeros(values.shape, np.intp)
        for step in 2 ** np.arange((n_bins - 1).bit_length())[::-1]:
            is_above = values > self.thresholds(
                places, features, bins + step - 1, n_bins
            )
            bins += step * (is_above & (bins + step < n_bins))
        return bins


@dataclass
class TreeBuilder:
    """Grows a set of trees. ``keys`` holds each node's random state, which depends only on its path from the root.

    Each node evaluates the features in random order, a few at a time, until it finds a valid split.
    If no feature can split it on the global bin ``edges``, it makes a second pass using local bins.
    """

    grove: EnsembleSpec
    edges: np.ndarray
    nodes: np.ndarray
    keys: np.ndarray
    n_tried: np.ndarray

    @property
    def n_features(self) -> int:
        return len(self.edges)

    @property
    def tries_per_pass(self) -> int:
        return self.n_features + -self.n_features % self.grove.features_per_split

    @property
    def n_classes(self) -> int:
        return self.nodes["counts"].shape[1]

    def may_split(self, node_ids: np.ndarray) -> np.ndarray:
        counts = self.nodes["counts"][node_ids]
        below_max_depth = self.nodes["depth"][node_ids] < self.grove.max_depth
        is_impure = np.count_nonzero(counts, axis=1) > 1
        return (
            below_max_depth
            & is_impure
            & (counts.sum(axis=1) >= self.grove.min_samples_split)
        )

    def is_zoomed(self, node_ids: np.ndarray) -> np.ndarray:
        return self.n_tried[node_ids] >= self.tries_per_pass

    def cells_in(
        self, node_ids: np.ndarray, sample: WeightedCells
    ) -> tuple[WeightedCells, np.ndarray]:
        """Return the cells located in the given nodes, and the position of each cell's node in ``node_ids``."""
        node_positions = np.full(len(self.nodes), -1)
        node_positions[node_ids] = np.arange(len(node_ids))
        sample = sample.take((node_positions.take(sample.reached) >= 0).nonzero()[0])
        return sample, node_positions.take(sample.reached)

    def slots(
        self,
        node_ids: np.ndarray,
        sample: WeightedCells,
        places: np.ndarray,
        values: np.ndarray,
        local_bins: LocalBins | None,
    ) -> np.ndarray:
        """Return histogram slots for the output of ``cells_in``. Local bins need the raw ``values`` by cell index."""
        candidates = self._candidate_features(node_ids).T.take(places, axis=1)
        if local_bins:
            bins = local_bins.bins(
                places,
                candidates,
                values[sample.cell_nos, candidates],
                self.grove.n_bins,
            )
        else:
            bins = sample.bins.ravel().take(
                np.arange(0, sample.bins.size, self.n_features) + candidates
            )
        return compute_slot_indices(places, bins, self.grove.n_bins)

    def histogram(self, sample: WeightedCells, slots: np.ndarray) -> Histogram:
        tiled = (
            np.tile(array, self.grove.features_per_split)
            for array in (sample.class_nos, sample.weights)
        )
        return Histogram.of_classes(slots, *tiled, self.n_classes)

    def choose_splits(self, histogram: Histogram) -> Splits:
        spec = self.grove
        min_samples = spec.min_samples_leaf, spec.min_samples_split
        return find_best_splits(
            histogram,
            SplitRules(
                spec.features_per_split, spec.n_bins, *min_samples, spec.criterion
            ),
        )

    def split(
        self, node_ids: np.ndarray, splits: Splits, local_bins: LocalBins | None
    ) -> np.ndarray:
        """Apply the splits chosen for the given nodes and return the child indices in left/right pairs."""
        spec = self.grove
        parents = node_ids[splits.nodes]
        child_ids = len(self.nodes) + np.arange(2 * len(splits.nodes))
        features = self._candidate_features(node_ids)[splits.nodes, splits.candidates]
        self.nodes["jump"][parents], self.nodes["feature"][parents] = (
            child_ids[::2] - parents,
            features,
        )
        if local_bins:
            self.nodes["threshold"][parents] = local_bins.thresholds(
                splits.nodes, features, splits.cuts, spec.n_bins
            )
        else:
            self.nodes["threshold"][parents] = self.edges[features, splits.cuts]

        children = new_leaves(
            len(child_ids),
            self.n_classes,
            np.repeat(self.nodes["depth"][parents] + 1, 2),
        )
        children["counts"][0::2], children["counts"][1::2] = (
            splits.left_sums.T,
            splits.right_sums.T,
        )
        child_keys = splitmix64(
            self.keys[parents, None] + np.array([1, 2], np.uint64)
        ).ravel()
        self.nodes, self.keys = np.concatenate([self.nodes, children]), np.concatenate(
            [self.keys, child_keys]
        )
        self.n_tried = np.append(
            self.n_tried,
            np.full(len(child_ids), self.tries_per_pass if local_bins else 0),
        )
        self.n_tried[node_ids] += spec.features_per_split
        return child_ids

    def to_try_again(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the given nodes that were not split and still have features to try, on global or local bins."""
        return node_ids[
            (self.nodes["jump"][node_ids] == 0)
            & (self.n_tried[node_ids] < 2 * self.tries_per_pass)
        ]

    def positions(self, bins: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the feature vectors used to route cells: raw values, falling back to upper bin edges."""
        upper_edges = np.pad(self.edges, ((0, 0), (0, 1)), constant_values=np.inf)
        return np.where(
            np.isnan(values), upper_edges[np.arange(self.n_features), bins], values
        )

    def continued_from(self, leaves: np.ndarray) -> TreeBuilder:
        """Return a new builder for the subtrees rooted at the given leaves."""
        return TreeBuilder(
            self.grove,
            self.edges,
            self.nodes[leaves],
            self.keys[leaves],
            self.n_tried[leaves],
        )

    def finish(self, sample: WeightedCells, values: np.ndarray) -> None:
        """Grow the trees to completion from their current leaves, given all the cells that reach those leaves.

        The sample may use narrow dtypes, which are upcast one batch at a time. Cells without raw values may have index -1.
        """
        cells_by_node = self._split_large_nodes(sample)
        leaves = np.fromiter(cells_by_node, np.intp)
        sizes = np.fromiter(map(len, cells_by_node.values()), np.intp)
        batch_ids = (sizes.cumsum() - sizes) // _CELLS_PER_LOT
        node_arrays = [self.nodes]
        for batch_id in np.unique(batch_ids):
            roots, local_ids = leaves[batch_ids == batch_id], np.arange(
                np.count_nonzero(batch_ids == batch_id)
            )
            batch = sample.take(np.concatenate([cells_by_node[root] for root in roots]))
            builder = self.continued_from(roots)
            upcast = (
                batch.class_nos.astype(np.intp),
                batch.weights.astype(float),
                local_ids.repeat(sizes[batch_ids == batch_id]),
            )
            batch_values = np.full(batch.bins.shape, np.nan)
            has_raw_values = batch.cell_nos >= 0
            batch_values[has_raw_values] = values[batch.cell_nos[has_raw_values]]
            builder._finish_together(
                WeightedCells(batch.bins, *upcast, np.arange(len(batch.bins))),
                batch_values,
            )
            root_nodes, descendants = np.split(builder.nodes, [len(roots)])
            root_nodes["jump"] += np.where(
                root_nodes["jump"] > 0,
                sum(map(len, node_arrays)) - len(roots) + local_ids - roots,
                0,
            )
            self.nodes[roots] = root_nodes
            node_arrays.append(descendants)
        self.nodes = np.concatenate(node_arrays)

    def _split_large_nodes(self, sample: WeightedCells) -> dict[int, np.ndarray]:
        """Split large nodes on the global bins. Return the sample indices of each leaf that can still grow.

        Each node keeps an index array of its cells, so a level reads only a few bytes per cell and moves no cell data.
        """
        offsets = np.bincount(sample.reached, minlength=len(self.nodes)).cumsum()
        cells_by_node = dict(
            enumerate(np.split(sample.reached.argsort(kind="stable"), offsets[:-1]))
        )
        bins_by_feature, pending = np.ascontiguousarray(sample.bins.T), np.arange(
            len(self.nodes)
        )
        while True:
            is_large = np.array(
                [
                    len(cells_by_node[node]) >= _LARGE_NODE_CELLS
                    for node in pending.tolist()
                ],
                bool,
            )
            if not len(node_ids := pending[is_large & ~self.is_zoomed(pending)]):
                return cells_by_node
            candidates = self._candidate_features(node_ids)
            histogram = self._histogram_of_lists(
                [cells_by_node[node] for node in node_ids],
                candidates,
                sample,
                bins_by_feature,
            )
            splits = self.choose_splits(histogram)
            children = self.split(node_ids, splits, None)
            split_arrays = (
                node_ids[splits.nodes],
                candidates[splits.nodes, splits.candidates],
                splits.cuts,
                children[::2],
            )
            for parent, feature, split_bin, left in zip(
                *(array.tolist() for array in split_arrays)
            ):
                indices = cells_by_node.pop(parent)
                goes_right = bins_by_feature[feature].take(indices) > split_bin
                cells_by_node[left], cells_by_node[left + 1] = indices.compress(
                    ~goes_right
                ), indices.compress(goes_right)
            is_splittable = self.may_split(children)
            for leaf in children[~is_splittable]:
                del cells_by_node[leaf]
            pending = np.append(self.to_try_again(node_ids), children[is_splittable])

    def _histogram_of_lists(
        self,
        cells_by_node: list[np.ndarray],
        candidates: np.ndarray,
        sample: WeightedCells,
        bins_by_feature: np.ndarray,
    ) -> Histogram:
        n_classes = self.n_classes
        n_bins = self.grove.n_bins
        sums = np.zeros((*candidates.shape, n_classes * n_bins))
        for node_sums, features, indices in zip(
            sums, candidates.tolist(), cells_by_node
        ):
            for batch in (
                indices[start : start + _CELLS_PER_LOT]
                for start in range(0, len(indices), _CELLS_PER_LOT)
            ):
                class_offsets = np.multiply(
                    sample.class_nos.take(batch), n_bins, dtype=np.intp
                )
                weights = sample.weights.take(batch).astype(float)
                for feature_sums, feature in zip(node_sums, features):
                    feature_sums += np.bincount(
                        class_offsets + bins_by_feature[feature].take(batch),
                        weights,
                        len(feature_sums),
                    )
        sums_by_class = sums.reshape(*candidates.shape, n_classes, n_bins).transpose(
            2, 0, 1, 3
        )
        return Histogram.from_dense(
            np.concatenate([sums_by_class, sums_by_class.sum(axis=0, keepdims=True)])
        )

    def _finish_together(self, sample: WeightedCells, values: np.ndarray) -> None:
        vectors = self.positions(sample.bins, values)
        deferred = self._grow(
            np.arange(len(self.nodes)), sample, vectors, values, zoomed=False
        )
        unsplittable_nodes = deferred.reached[np.isnan(values[deferred.cell_nos, 0])]
        self._grow(
            np.setdiff1d(deferred.reached, unsplittable_nodes),
            deferred,
            vectors,
            values,
            zoomed=True,
        )

    def _grow(
        self,
        pending: np.ndarray,
        sample: WeightedCells,
        vectors: np.ndarray,
        values: np.ndarray,
        zoomed: bool,
    ) -> WeightedCells:
        """Split the nodes that use local bins if ``zoomed``, else global bins. Return the cells of deferred nodes."""
        deferred = [sample.take(pending[:0])]
        while True:
            if (is_deferred := self.is_zoomed(pending) != zoomed).any():
                deferred.append(self.cells_in(pending[is_deferred], sample)[0])
            if not len(pending := pending[~is_deferred]):
                return WeightedCells(*map(np.concatenate, zip(*deferred)))
            sample, node_positions = self.cells_in(pending, sample)
            local_bins = (
                LocalBins.around(values[sample.cell_nos], node_positions, len(pending))
                if zoomed
                else None
            )
            slots = self.slots(pending, sample, node_positions, values, local_bins)
            children = self.split(
                pending, self.choose_splits(self.histogram(sample, slots)), local_bins
            )
            jumps, features, thresholds = (
                self.nodes[name].take(sample.reached)
                for name in ("jump", "feature", "threshold")
            )
            goes_right = (
                vectors.ravel().take(sample.cell_nos * self.n_features + features)
                > thresholds
            )
            sample = sample._replace(reached=sample.reached + jumps + goes_right)
            pending = np.append(
                self.to_try_again(pending), children[self.may_split(children)]
            )

    def _candidate_features(self, node_ids: np.ndarray) -> np.ndarray:
        sort_keys = splitmix64(
            self.keys[node_ids, None]
            - np.arange(1, self.n_features + 1, dtype=np.uint64)
        )
        ranks = (
            self.n_tried[node_ids, None] + np.arange(self.grove.features_per_split)
        ) % self.n_features
        return np.take_along_axis(sort_keys.argsort(axis=1), ranks, axis=1)
