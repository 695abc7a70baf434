"""Recompression (Jeż, 2015): repeated rounds that replace runs and pairs of symbols with new symbols.

Each new symbol is identified by a hash of the symbols it replaces. Hashing that value with the round number determines
whether the symbol can be the left or the right half of a pair. All tasks therefore compute the same hashes and merges
without a shared dictionary, and identical passages parse to identical symbols except near their boundaries.

A symbol is interior to a window if it is determined entirely by the words in that window. The widest interior symbol
is the window's anchor, used to find candidate duplicates. The top-level interior symbols tile the window and form its
cover, used to verify those candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from modelframes.llm.vectors import lengths_to_bounds, mix64, pair_hashes, run_bounds

# Long sequences are parsed in overlapping chunks of this many windows. Chunking does not affect interior symbols.
_STRETCH = 2**16
# Odd polynomial hash bases whose powers encode a symbol's position in a cover, one per 64-bit half of the cover hash.
_POSITION_HASH_BASES = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


class SymbolSequence(NamedTuple):
    """A sequence of symbols with hashes ``names``, each spanning ``widths`` words.

    ``fresh`` flags the symbols created by the latest step. The word range ``[needs_from, needs_to)`` is a symbol's
    context: the symbol is produced wherever those words occur. Symbol ``i`` replaces symbols
    ``parts[i]:parts[i + 1]`` of the previous step.
    """

    names: np.ndarray
    widths: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray
    fresh: np.ndarray
    parts: np.ndarray

    def merged(
        self,
        bounds: np.ndarray,
        depends_left: np.ndarray,
        depends_right: np.ndarray,
        salt: int,
    ) -> SymbolSequence:
        """Merge each segment into one symbol, whose context includes any neighbour it could have merged with."""
        first, last = bounds[:-1], bounds[1:] - 1
        hashes = self.names[first]
        widths = self.widths[first]
        is_new = last > first
        new_indices = np.flatnonzero(is_new)
        tail = last[new_indices]
        n_extra = last[new_indices] - first[new_indices]
        hashes[new_indices] = pair_hashes(
            hashes[new_indices], self.names[tail] + n_extra.view(np.uint64), salt
        )
        widths[new_indices] += n_extra * self.widths[tail]
        sentinel = np.array([2**29], np.int32)
        context_starts = np.concatenate([-sentinel, self.needs_from])[
            first + ~depends_left[first]
        ]
        context_ends = np.concatenate([self.needs_to, sentinel])[
            last + depends_right[last]
        ]
        return SymbolSequence(
            hashes, widths, context_starts, context_ends, is_new, bounds
        )

    def with_runs_named(self, salt: int) -> SymbolSequence:
        """Merge runs of equal symbols. Only new symbols can form runs, as older runs have already been merged."""
        return self.merged(run_bounds(self.names), self.fresh, self.fresh, salt)

    def with_pairs_named(self, salt: int) -> SymbolSequence:
        is_left = mix64(self.names, salt).view(np.int64) < 0
        is_boundary = np.ones(len(is_left) + 1, bool)
        is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
        return self.merged(np.flatnonzero(is_boundary), ~is_left, is_left, salt)

    def decided_within(self, width: int) -> np.ndarray:
        """Return the indices of the new symbols that are interior to some window of ``width`` words."""
        return np.flatnonzero(self.fresh & (self.needs_to - self.needs_from <= width))


def recompression_levels(words: np.ndarray, n_rounds: int) -> Iterator[SymbolSequence]:
    """Yield the word hashes as the initial symbols, then the sequence after each step of each round."""
    positions = np.arange(len(words) + 1, dtype=np.int32)
    ones = np.ones(len(words), np.int32)
    yield (
        symbols := SymbolSequence(
            words, ones, positions[:-1], positions[1:], ones.astype(bool), positions
        )
    )
    for round_index in range(n_rounds):
        yield (symbols := symbols.with_runs_named(2 * round_index))
        yield (symbols := symbols.with_pairs_named(2 * round_index + 1))


class WindowSignatures(NamedTuple):
    """Recompression signatures for every window of a sequence, independent of the surrounding words.

    Identical windows have the same value in ``anchors`` and different values in ``occurrences``, which identifies the
    anchor instance. Single words are symbols too, so every window has an anchor. The anchor hash includes a checksum
    of its context words, so that a common phrase does not cause false matches between unrelated passages.

    ``covers`` has two rows of 64-bit values, which together hash each window's top-level interior symbols and their
    positions. Two windows have the same cover if and only if they are identical.
    """

    anchors: np.ndarray
    occurrences: np.ndarray
    covers: np.ndarray | None

    @classmethod
    def of(
        cls, words: np.ndarray, width: int, with_covers: bool = True
    ) -> WindowSignatures:
        # Each round widens symbols by a third. Symbols wider than a third of the window are rarely interior to it.
        n_rounds = max(1, round(np.log(width / 3) / np.log(4 / 3)))
        n_windows = max(len(words) - width + 1, 0)
        anchors = np.empty(n_windows, np.uint64)
        occurrences = np.empty(n_windows, np.int64)
        covers = (
            np.empty((len(_POSITION_HASH_BASES), n_windows), np.uint64)
            if with_covers
            else None
        )
        for chunk_index, first in enumerate(range(0, n_windows, _STRETCH)):
            chunk = slice(first, first + _STRETCH)
            levels = list(
                recompression_levels(words[first : chunk.stop + width - 1], n_rounds)
            )
            anchors[chunk], anchor_indices = _widest_interior_symbols(levels, width)
            occurrences[chunk] = anchor_indices + (chunk_index << 32)
            if with_covers:
                covers[:, chunk] = list(_compute_cover_hashes(levels, width))
        return cls(anchors, occurrences, covers)


def _compute_cover_hashes(
    levels: list[SymbolSequence], width: int
) -> Iterator[np.ndarray]:
    """Yield, for each base, the polynomial hash of every window's cover: the sum of ``hash * base**position``.

    In each window it is interior to, a symbol adds its own term and subtracts those of its children. These windows are
    consecutive, so one prefix sum over a difference array hashes all covers at a cost independent of the window width.
    """
    n_words = len(levels[0].names)
    n_windows = n_words - width + 1
    steps = [
        (symbols, symbols.decided_within(width))
        for symbols in levels
        if symbols.fresh.any()
    ]
    positions = [
        lengths_to_bounds(symbols.widths)[interior] for symbols, interior in steps
    ]
    range_starts = np.concatenate(
        [
            np.maximum(symbols.needs_to[interior] - width, 0)
            for symbols, interior in steps
        ]
    )
    range_ends = np.concatenate(
        [symbols.needs_from[interior] + 1 for symbols, interior in steps]
    )

    for salt, base in enumerate(_POSITION_HASH_BASES):
        powers = _powers(base, n_words)
        terms = np.zeros(n_words, np.uint64)
        step_deltas = []
        for (symbols, interior), step_positions in zip(steps, positions):
            terms = np.diff(
                np.cumulative_sum(terms, include_initial=True)[symbols.parts]
            )
            symbol_terms = mix64(symbols.names[interior], salt) * powers[step_positions]
            step_deltas.append(symbol_terms - terms[interior])
            terms[interior] = symbol_terms
        deltas = np.concatenate(step_deltas)
        diff_array = np.zeros(n_words + 1, np.uint64)
        np.add.at(diff_array, range_starts, deltas)
        np.subtract.at(diff_array, range_ends, deltas)
        yield mix64(
            np.cumsum(diff_array[:n_windows]) * _powers(pow(base, -1, 2**64), n_windows)
        )


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumulative_prod(np.full(size - 1, base, np.uint64), include_initial=True)


def _widest_interior_symbols(
    levels: list[SymbolSequence], width: int
) -> tuple[np.ndarray, np.ndarray]:
    words, candidates = levels[0].names, []
    for symbols in levels:
        interior = symbols.decided_within(width)
        candidates.append([values[interior] for values in symbols[:4]])
    hashes, widths, context_starts, context_ends = map(np.concatenate, zip(*candidates))

    # Rank symbols by width, then by the high bits of their hash, then by step and position.
    ranks = (
        widths.astype(np.int64) << 44
        | (hashes >> 44 << 24).view(np.int64)
        | np.arange(len(hashes))
    )
    n_windows = len(words) - width + 1
    first = np.maximum(context_ends - width, 0)
    last = np.minimum(context_starts, n_windows - 1)
    anchor_indices = _max_over_covering_ranges(ranks, first, last, n_windows) & (
        2**24 - 1
    )
    prefix_sums = np.cumulative_sum(words, include_initial=True)
    return (hashes + prefix_sums[context_ends] - prefix_sums[context_starts])[
        anchor_indices
    ], anchor_indices


def _max_over_covering_ranges(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum of the values whose range ``[first, last]`` contains it.

    Uses a reverse sparse table, in which each range is covered by two spans of power-of-two length.
    """
    exponents = np.frexp(last - first + 1)[1] - 1
    sparse_table = np.zeros((exponents.max() + 1, size), np.int64)
    for start in (first, last + 1 - (1 << exponents)):
        np.maximum.at(sparse_table.ravel(), exponents * size + start, values)
    for exponent in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (exponent - 1)
        longer = sparse_table[exponent]
        shorter = sparse_table[exponent - 1]
        np.maximum(shorter, longer, out=shorter)
        np.maximum(shorter[half:], longer[:-half], out=shorter[half:])
    return sparse_table[0]
