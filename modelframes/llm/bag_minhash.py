"""Word-shingle multisets, BagMinHash signatures (Ertl, 2018), and clustering by exact weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from modelframes.llm.texts import Words
from modelframes.llm.vectors import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    segment_ids,
    pair_hashes,
    concat_ranges,
    run_bounds,
    sums,
    window_hashes,
)

# Absorbs floating-point error when a similarity is exactly at the threshold.
TOLERANCE = 1e-9
_POINTS_PER_BATCH = 2**14


class ShingleBags(NamedTuple):
    """Text ``i`` has the distinct shingles ``elements[bounds[i]:bounds[i + 1]]``, with their counts in ``weights``."""

    bounds: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], width: int) -> ShingleBags:
        """Build bags of ``width``-word lowercase shingles. A non-empty text with fewer words yields one shingle."""
        words = Words.of([text.lower() for text in texts])
        n_words = np.diff(words.bounds)
        starts = lengths_to_bounds(np.maximum(n_words, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], n_shingles)]
        bounds = lengths_to_bounds(n_shingles)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        runs = run_bounds(segment_ids(bounds), shingles)
        return cls(np.searchsorted(runs, bounds), shingles[runs[:-1]], np.diff(runs))

    def totals(self) -> np.ndarray:
        return sums(self.weights, self.bounds)


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute ``size`` hashes per bag. Each matches between two bags with probability equal to their weighted Jaccard.

    Each element has one Poisson process per unit of weight, whose points are assigned to random signature components.
    A component keeps the earliest point across the bag's units. Points are only sampled up to a time horizon by which
    most bags have filled all components. It is doubled for the remaining bags, so it never affects the signature.
    """
    totals = bags.totals()
    bag_ids = segment_ids(bags.bounds)
    min_times = np.full((len(totals), size), np.inf)
    horizons = size * (np.log(size) + 2) / np.maximum(totals, 1)
    incomplete = totals > 0
    while incomplete.any():
        active = incomplete[bag_ids]
        processes = _unit_processes(
            bag_ids[active], bags.elements[active], bags.weights[active], horizons
        )
        _record_points(min_times, *map(np.concatenate, zip(*processes)), horizons)
        incomplete &= np.isinf(min_times).any(axis=1)
        horizons *= 2
    # Drop the low bits, since logarithms may round differently across machines.
    return min_times.view(np.uint64) >> 16


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a key."""
    position_hashes = pair_hashes(
        signatures, np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        position_hashes.reshape(len(position_hashes), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    return -np.log(((hashes >> 20).view(np.int64) + 0.5) * 2.0**-44)


def _unit_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bag ids, seeds and first arrival times of the unit-weight processes with a point before the horizon.

    Units are grouped into the ranges (0, 1], (1, 2], (2, 4] and so on, each bisected recursively. A range is a single
    process with the combined rate of its units. Its first point goes to a random half, and the other half draws a later
    one. Ranges that start after the horizon or lie above the weight are pruned, so large weights are cheap.
    """
    n_ranges = 1 + np.frexp(weights - 1)[1]
    element_idx = segment_ids(lengths_to_bounds(n_ranges))
    range_idx = concat_ranges(np.zeros_like(n_ranges), n_ranges)
    bag_ids = bag_ids[element_idx]
    seeds = pair_hashes(elements[element_idx], range_idx.view(np.uint64))
    range_starts = 1 << range_idx >> 1
    widths = np.maximum(range_starts, 1)
    remaining = weights[element_idx] - range_starts
    times = _hash_to_exponential(seeds) / widths
    while len(bag_ids):
        active = (remaining > 0) & (times < horizons[bag_ids])
        leaves = np.flatnonzero(active & (widths == 1))
        to_split = np.flatnonzero(active & (widths > 1))
        yield bag_ids[leaves], seeds[leaves], times[leaves]
        bag_ids = bag_ids[to_split]
        seeds = seeds[to_split]
        half_widths = widths[to_split] // 2
        remaining = remaining[to_split]
        times = times[to_split]
        next_times = times + _hash_to_exponential(mix64(seeds, 1)) / half_widths
        lower_first = (seeds & 1) == 0
        times = np.concatenate(
            [
                np.where(lower_first, times, next_times),
                np.where(lower_first, next_times, times),
            ]
        )
        seeds = np.concatenate([mix64(seeds, 2), mix64(seeds, 3)])
        remaining = np.concatenate([remaining, remaining - half_widths])
        bag_ids = np.tile(bag_ids, 2)
        widths = np.tile(half_widths, 2)


def _record_points(
    min_times: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Sample each process up to its horizon, updating ``min_times`` in place. Points per batch grow as others finish."""
    size = min_times.shape[1]
    while len(bag_ids):
        n_points = max(1, min(_POINTS_PER_BATCH // len(bag_ids), size))
        seed_offsets = np.arange(n_points + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        draws = mix64(seeds + seed_offsets[:-1])
        gaps = _hash_to_exponential(draws)
        gaps[0] += times
        next_times = gaps.cumsum(axis=0) if n_points > 1 else gaps
        points = np.vstack([times, next_times[:-1]])
        horizon = horizons[bag_ids]
        flat_idx = bag_ids * size + ((draws & 2**20 - 1).view(np.int64) * size >> 20)
        np.minimum.at(
            min_times.ravel(),
            flat_idx.ravel(),
            np.where(points < horizon, points, np.inf).ravel(),
        )
        active = np.flatnonzero(next_times[-1] < horizon)
        bag_ids = bag_ids[active]
        seeds = seeds[active] + seed_offsets[-1]
        times = next_times[-1][active]


def merge_similar(
    cluster_ids: np.ndarray, bags: ShingleBags, threshold: float
) -> np.ndarray:
    """Merge the clusters of bags whose exact similarity is at least ``threshold``, keeping the lowest cluster id.

    A bag is only compared with bags in other clusters that have a similar size and share one of its rarest shingles.
    Bags already in the main cluster are skipped, since their matches are found from the other side of each pair.
    """
    cluster_ids = cluster_ids.copy()
    totals = bags.totals()
    lengths = np.diff(bags.bounds)
    order = np.argsort(bags.elements)
    postings = segment_ids(bags.bounds)[order]
    posting_bounds = run_bounds(bags.elements[order])
    is_cross_cluster = np.minimum.reduceat(
        cluster_ids[postings], posting_bounds[:-1]
    ) < np.maximum.reduceat(cluster_ids[postings], posting_bounds[:-1])
    shingle_ids = np.empty(len(order), np.int64)
    shingle_ids[order] = segment_ids(posting_bounds)
    doc_freqs = (np.diff(posting_bounds) * is_cross_cluster)[shingle_ids]
    in_prefix = _prefix_filter_mask(
        bags, doc_freqs * len(posting_bounds) + shingle_ids, threshold
    ) & (doc_freqs > 0)
    prefix_postings = postings[in_prefix[order]]
    prefix_bounds = lengths_to_bounds(in_prefix[order])[posting_bounds]
    n_prefix_postings = np.diff(prefix_bounds)

    _, cluster_idx, cluster_sizes = np.unique(
        cluster_ids, return_inverse=True, return_counts=True
    )
    centrality = sums(bags.weights * doc_freqs, bags.bounds) / np.maximum(totals, 1)
    probe_order = np.lexsort([-centrality, -cluster_sizes[cluster_idx]])
    probe_order = probe_order[sums(in_prefix, bags.bounds, np.int64)[probe_order] > 0]
    probe_weights = np.zeros(len(posting_bounds), np.int64)
    for bag in probe_order:
        if bag != probe_order[0] and cluster_ids[bag] == cluster_ids[probe_order[0]]:
            continue
        bag_slice = slice(bags.bounds[bag], bags.bounds[bag + 1])
        prefix = shingle_ids[bag_slice][in_prefix[bag_slice]]
        candidates = np.flatnonzero(
            np.bincount(
                prefix_postings[
                    concat_ranges(prefix_bounds[prefix], n_prefix_postings[prefix])
                ]
            )
        )
        size_mask = (
            np.minimum(totals[candidates], totals[bag])
            >= threshold * np.maximum(totals[candidates], totals[bag]) - TOLERANCE
        )
        if not len(
            candidates := candidates[
                size_mask & (cluster_ids[candidates] != cluster_ids[bag])
            ]
        ):
            continue
        probe_weights[shingle_ids[bag_slice]] = bags.weights[bag_slice]
        entries = concat_ranges(bags.bounds[candidates], lengths[candidates])
        overlaps = sums(
            np.minimum(probe_weights[shingle_ids[entries]], bags.weights[entries]),
            lengths_to_bounds(lengths[candidates]),
        )
        probe_weights[shingle_ids[bag_slice]] = 0
        if len(
            matches := candidates[
                overlaps
                >= threshold * (totals[candidates] + totals[bag] - overlaps) - TOLERANCE
            ]
        ):
            ids_to_merge = np.append(cluster_ids[matches], cluster_ids[bag])
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return cluster_ids


def _prefix_filter_mask(
    bags: ShingleBags, ranks: np.ndarray, threshold: float
) -> np.ndarray:
    """Mark each bag's prefix: in rank order, the shingles with at least ``threshold`` of its weight at or after them.

    The lowest-ranked shingle shared by two similar bags is in both prefixes (Chaudhuri et al., 2006).
    """
    bag_ids = segment_ids(bags.bounds)
    totals = bags.totals()
    order = np.argsort(bag_ids * (ranks.max(initial=0) + 1) + ranks)
    suffix_weights = (
        np.cumsum(totals)[bag_ids] - lengths_to_bounds(bags.weights[order])[:-1]
    )
    in_prefix = np.empty(len(order), bool)
    in_prefix[order] = suffix_weights >= threshold * totals[bag_ids] - TOLERANCE
    return in_prefix
