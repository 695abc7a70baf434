"""Compare many champion/challenger pairs of linear scorers on one labeled table, using blocks of nearby rows.

In most blocks, the bounding box is enough to prove that a linear scorer predicts the same class for every row. Only
blocks that a decision boundary may cross are scored row by row, and a single boundary needs just one score difference.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, to_matrix
from modelframes.functions.columns import column, measured
from modelframes.operators.challenge import ARMS
from modelframes.operators.neighbors import build_balanced_cells
from modelframes.operators.relational import cogroup_in_chunks
from modelframes.roles import Roles
from modelframes.session import materialize_and_release

# Scores within this tolerance of the maximum count as ties, so that summation order cannot change a prediction.
_TIE_TOLERANCE = 1e-9
# A bounding box margin must exceed this fraction of the score terms' magnitude, which is well above rounding error.
_ROUNDING_TOLERANCE = 1e-13
# Approximate number of feature values and of comparisons that a task processes at a time.
_VALUES_PER_PIECE = 1_000_000
_CONTESTS_PER_PIECE = 16_384
# Array size for one batch of comparisons, and number of scores per matrix product (sized to fit the CPU cache).
_VALUES_PER_HEAT = 1_000_000
_SCORES_PER_PRODUCT = 65_536
# Above this many combinations of a true class and two predictions, switch from dense to sparse counting.
_MOST_OUTCOMES = 1_000
_PAIRED_CELLS_SCHEMA = (
    "model_name string, actual bigint, champion bigint, challenger bigint, n bigint"
)


class _Block(NamedTuple):
    """A block's transposed feature matrix with a trailing bias term of 1, and the index of each row's true class."""

    vectors: np.ndarray
    truth: np.ndarray


class _BoxCandidates(NamedTuple):
    """The classes that each scorer can predict within a bounding box.

    ``best`` is the top class at the box center. ``is_certain`` means no other class can win anywhere in the box, and
    ``is_duel`` means only ``rival`` can.
    """

    best: np.ndarray
    rival: np.ndarray
    is_certain: np.ndarray
    is_duel: np.ndarray


class _StackedScorers(NamedTuple):
    """Arrays indexed by class and scorer: the labels in ascending order, and the weights followed by the intercept."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, scorers: pa.ChunkedArray) -> _StackedScorers:
        """Stack scorers that all have the same number of classes."""
        labels, intercepts, weights = scorers.combine_chunks().flatten().flatten()
        classes = labels.to_numpy().astype(np.int64).reshape(len(scorers), -1)
        order = classes.argsort(axis=1, kind="stable").T + np.arange(
            0, classes.size, classes.shape[1]
        )
        coefficients = np.column_stack([to_matrix(weights), intercepts.to_numpy()])
        return cls(classes.take(order), coefficients.take(order, axis=0))

    def throughout(self, vectors: np.ndarray) -> _BoxCandidates:
        """Determine which classes each scorer can predict within the bounding box of ``vectors``."""
        (n_classes, n_scorers, dim), box_min, box_max = (
            self.weights.shape,
            vectors.min(axis=1),
            vectors.max(axis=1),
        )

        def dot(weights: np.ndarray, vector: np.ndarray) -> np.ndarray:
            return (weights.reshape(-1, dim) @ vector).reshape(n_classes, n_scorers)

        scores = dot(self.weights, box_min / 2 + box_max / 2)
        class_idx = np.arange(n_classes)[:, None]
        best = scores.argmax(axis=0)
        diffs = self.weights - self.weights.reshape(-1, dim).take(
            best * n_scorers + np.arange(n_scorers), axis=0
        )
        max_deviation = dot(np.abs(diffs, out=diffs), box_max / 2 - box_min / 2)
        error_bound = _ROUNDING_TOLERANCE * dot(
            np.abs(self.weights, out=diffs), np.maximum(-box_min, box_max)
        ).max(axis=0)
        min_margins = scores.max(axis=0) - scores - max_deviation - error_bound
        is_other = class_idx != best
        may_win = is_other & ~(min_margins > np.sign(best - class_idx) * _TIE_TOLERANCE)
        may_tie = is_other & ~(min_margins > _TIE_TOLERANCE)
        is_certain = ~may_win.any(axis=0)
        is_binary = (
            ~is_certain & (may_tie.sum(axis=0) == 1) & (error_bound < _TIE_TOLERANCE)
        )
        return _BoxCandidates(best, may_tie.argmax(axis=0), is_certain, is_binary)

    def near_best(self, scorer_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return a mask, indexed by class, selected scorer and row, of the classes tied for the highest score."""
        weights = self.weights.take(scorer_idx, axis=1)
        scores = (weights.reshape(-1, len(vectors)) @ vectors).reshape(
            len(weights), len(scorer_idx), -1
        )
        return scores >= scores.max(axis=0) - _TIE_TOLERANCE

    def predicted_rows(
        self, scorer_idx: np.ndarray, candidates: _BoxCandidates, vectors: np.ndarray
    ) -> np.ndarray:
        """Return a bitset per class and selected scorer that marks the rows predicted as that class.

        The number of rows must be a multiple of the 64-bit word size.
        """
        best, rival, is_certain, is_binary = (
            values[scorer_idx] for values in candidates
        )
        bits = np.zeros(
            (len(self.weights), len(scorer_idx), vectors.shape[1] // 64), np.uint64
        )
        lower = np.minimum(best, rival)
        upper = np.maximum(best, rival)
        bits[np.where(is_binary, upper, best), np.arange(len(scorer_idx))] = ~np.uint64(
            0
        )

        def chunk_indices(mask: np.ndarray, n_scores: int) -> Iterator[np.ndarray]:
            indices = np.flatnonzero(mask)
            step = math.ceil(_SCORES_PER_PRODUCT / vectors.shape[1] / n_scores)
            return (
                indices[start : start + step] for start in range(0, len(indices), step)
            )

        diffs = self.weights[lower, scorer_idx] - self.weights[upper, scorer_idx]
        for chunk in chunk_indices(is_binary, 1):
            bits[lower[chunk], chunk] = np.packbits(
                diffs[chunk] @ vectors >= -_TIE_TOLERANCE, axis=-1
            ).view(np.uint64)
        for chunk in chunk_indices(~is_certain & ~is_binary, len(bits)):
            bits[:, chunk] = np.packbits(
                self.near_best(scorer_idx[chunk], vectors), axis=-1
            ).view(np.uint64)
        # If a row's bit is set for several classes, keep only the lowest class.
        assigned = bits[0].copy()
        for class_bits in bits[1:]:
            class_bits &= ~assigned
            assigned |= class_bits
        # If the scores overflowed, no class ties with the maximum, so fall back to the lowest class.
        bits[0] |= ~assigned
        return bits


def count_linear_paired_cells(
    rows: DataFrame, roles: Roles, contests: DataFrame, block_rows: int = 512
) -> DataFrame:
    """Count the valid ``rows`` by true class and both predictions for each champion/challenger comparison.

    ``contests`` holds the model name, champion scorer and challenger scorer. Every comparison is evaluated on every
    block, each holding one to two times ``block_rows`` rows. Both tables are split into chunks and each pair of chunks
    emits only counts, so the cross join is never materialized and neither table has to be small.
    """
    vector = F.array(*map(measured, roles.features))
    actual = column(roles.label).cast("bigint")
    labeled = rows.select(vector.alias(VECTOR_COL), actual.alias("actual"))
    _, cell = build_balanced_cells(labeled, block_rows)
    partitioned = (
        labeled.withColumn("cell", cell)
        .hint("rebalance", "cell")
        .sortWithinPartitions("cell")
    )
    packed = partitioned.mapInArrow(
        partial(_pack_blocks, 2 * block_rows), "vectors binary, actual binary"
    )
    # Unique block ids prevent skew: without them, identical blocks would all land in the same chunk.
    blocks = materialize_and_release(
        packed.withColumn("block_no", F.monotonically_increasing_id())
    )

    blocks_per_core = blocks.count() / rows.sparkSession.sparkContext.defaultParallelism
    chunk_size = max(
        math.ceil(
            min(blocks_per_core, _VALUES_PER_PIECE / (block_rows * len(roles.features)))
        ),
        1,
    )
    keyed_dfs = (
        df.withColumn("all", F.lit(0))
        for df in (blocks, contests.toDF("model_name", *ARMS))
    )
    counts = cogroup_in_chunks(
        *keyed_dfs,
        "all",
        _count_chunk,
        _PAIRED_CELLS_SCHEMA,
        1,
        chunk_size,
        _CONTESTS_PER_PIECE,
    )
    return counts.groupBy("model_name", "actual", *ARMS).agg(F.sum("n").alias("n"))


def _pack_blocks(
    most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into one output row per block. The input must be sorted by cell."""
    for batch in filter(len, batches):
        bounds = [
            *np.flatnonzero(np.diff(batch["cell"].to_numpy(), prepend=-1)),
            len(batch),
        ]
        splits = [
            offset
            for start, stop in pairwise(bounds)
            for offset in range(start, stop, most_rows)
        ][1:]
        columns = {
            "vectors": to_matrix(batch[VECTOR_COL]),
            "actual": batch["actual"].to_numpy(),
        }
        yield pa.record_batch(
            {
                name: [part.tobytes() for part in np.split(arr, splits)]
                for name, arr in columns.items()
            }
        )


def _count_chunk(packed: pa.Table, contests: pa.Table) -> pa.Table:
    labels_by_block = [
        np.frombuffer(buffer, np.int64) for buffer in packed["actual"].to_pylist()
    ]
    classes = np.unique(np.concatenate(labels_by_block))
    blocks = []
    for buffer, labels in zip(packed["vectors"], labels_by_block):
        vectors = np.frombuffer(buffer.as_py()).reshape(len(labels), -1)
        blocks.append(
            _Block(
                np.column_stack([vectors, np.ones(len(labels))]).T.copy(),
                np.searchsorted(classes, labels),
            )
        )

    schema = pa.schema(
        {"model_name": pa.string(), **dict.fromkeys(("actual", *ARMS, "n"), pa.int64())}
    )
    results = []
    for batch in (
        _batch_comparisons(contests, max(len(classes), len(blocks[0].vectors)))
        if len(contests)
        else ()
    ):
        first, second = (_StackedScorers.of(batch[arm]) for arm in ARMS)
        shape = len(classes), len(first.classes), len(second.classes)
        count_fn = (
            _count_with_bitsets
            if math.prod(shape) <= _MOST_OUTCOMES
            else _count_by_sorting
        )
        with np.errstate(over="ignore", invalid="ignore"):
            cells, counts = count_fn(blocks, first, second, shape)
        pair_idx, actual_idx, first_idx, second_idx = np.unravel_index(
            cells, (len(batch), *shape)
        )
        outcomes = (
            classes[actual_idx],
            first.classes[first_idx, pair_idx],
            second.classes[second_idx, pair_idx],
        )
        results.append(
            pa.table(
                [batch["model_name"].take(pair_idx), *outcomes, counts], schema=schema
            )
        )
    return pa.concat_tables([*results, schema.empty_table()])


def _batch_comparisons(contests: pa.Table, depth: int) -> Iterator[pa.Table]:
    """Yield batches of comparisons with equal class counts, sized for ``depth`` values per pair of predictions."""
    class_counts = np.column_stack(
        [contests[arm].combine_chunks().value_lengths().to_numpy() for arm in ARMS]
    )
    for key in np.unique(class_counts, axis=0):
        group, step = contests.filter((class_counts == key).all(axis=1)), math.ceil(
            _VALUES_PER_HEAT / depth / key.prod()
        )
        yield from (group.slice(start, step) for start in range(0, len(group), step))


def _count_with_bitsets(
    blocks: Sequence[_Block],
    first: _StackedScorers,
    second: _StackedScorers,
    shape: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Count rows by comparison, true class and both predictions; return the non-zero cells' flat indices and counts."""
    counts = np.zeros((first.classes.shape[1], *shape), np.int64)
    for vectors, labels in blocks:
        first_box = first.throughout(vectors)
        second_box = second.throughout(vectors)
        is_certain = first_box.is_certain & second_box.is_certain
        class_sizes = np.bincount(labels, minlength=shape[0])
        certain_idx = np.flatnonzero(is_certain)
        cells = np.ravel_multi_index(
            (certain_idx, 0, first_box.best[certain_idx], second_box.best[certain_idx]),
            counts.shape,
        )
        for actual in np.flatnonzero(class_sizes):
            counts.ravel()[cells + actual * shape[1] * shape[2]] += class_sizes[actual]
        if not len(uncertain_idx := np.flatnonzero(~is_certain)):
            continue

        # Sort by true class so that most 64-bit words hold a single class. Pad the last word with masked-out rows.
        order = labels.argsort()
        n_padding = -len(labels) % 64
        padded = vectors.take(np.pad(order, (0, n_padding)), axis=1)
        is_actual = np.pad(
            labels[order] == np.arange(shape[0])[:, None], ((0, 0), (0, n_padding))
        )
        masks = np.packbits(is_actual, axis=1).view(np.uint64)
        block_counts = np.zeros((*shape, len(uncertain_idx)), np.int32)
        first_bits = (
            first.predicted_rows(uncertain_idx, first_box, padded)
            .transpose(2, 0, 1)
            .copy()
        )
        second_bits = (
            second.predicted_rows(uncertain_idx, second_box, padded)
            .transpose(2, 0, 1)
            .copy()
        )
        for actual, word in zip(*masks.nonzero()):
            block_counts[actual] += np.bitwise_count(
                (first_bits[word] & masks[actual, word])[:, None] & second_bits[word]
            )
        counts[uncertain_idx] += block_counts.transpose(3, 0, 1, 2)
    cells = np.flatnonzero(counts)
    return cells, counts.take(cells)


def _count_by_sorting(
    blocks: Sequence[_Block],
    first: _StackedScorers,
    second: _StackedScorers,
    shape: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Sparse alternative to ``_count_with_bitsets``, for when there are so many classes that most cells are empty."""
    labels = np.concatenate([block.truth for block in blocks])
    n_pairs = first.classes.shape[1]
    results = []
    for pair_idx in np.arange(n_pairs)[:, None]:
        predictions = (
            np.concatenate(
                [
                    scorers.near_best(pair_idx, block.vectors)[:, 0].argmax(axis=0)
                    for block in blocks
                ]
            )
            for scorers in (first, second)
        )
        cells = np.ravel_multi_index(
            (pair_idx, labels, *predictions), (n_pairs, *shape)
        )
        results.append(np.unique(cells, return_counts=True))
    return tuple(map(np.concatenate, zip(*results)))
