"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scored pairs become byte keys that sort by anchor, descending score and id, and a secondary-sort shuffle lines them up.
One pass then reads them: a positive opens a window of scores, and the negatives that follow fill it. That pass holds
the open windows of one anchor and none of its pairs.

Every anchor is scored against every row, block by block, but few pairs are shuffled. A first round finds the positives,
and so the windows. In the second, a block sends only its own first negatives of each window, as no others can be among
the first of all blocks.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelframes.functions.arrays import to_binary
from modelframes.functions.columns import column
from modelframes.operators.relational import top_k_per_group

TRIPLET_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint"""

_PAIR_SCHEMA = pa.schema(
    {"anchor_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)
_KEY_SCHEMA = pa.schema({"key": pa.binary()})
# Anchor, inverted score, whether the row is a negative, and its id; numbers are shifted to be unsigned.
_KEY = ">QQ?Q"
_KEY_FIELDS = np.dtype(">u8, >u8, ?, >u8")
_SHIFT = 2**63
# No inner product of two vectors below this squared length overflows, and below the second one doubles are exact.
_MAX_SQUARED_LENGTH = 2.0**62
_EXACT_IN_DOUBLES = 2.0**52
_SCORES_AT_ONCE = 500_000
_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MiningConfig:
    """A negative scores from ``min_percent`` to ``max_percent`` of its positive, both included.

    The upper limit keeps out rows so close that their label is likely wrong. A component x counts as the integer
    floor(``scale`` * x), so that scores and ties are exact. A block has about ``block_values`` components, which
    changes the memory that a task needs but not the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256.0
    block_values: int = 2**22

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError(
                f"The window must be a range within 0 to 100 percent: {self}"
            )
        if min(self.n_positives, self.n_negatives, self.scale, self.block_values) <= 0:
            raise ValueError(f"The counts and the scale must be positive: {self}")

    def window(
        self, positive_score: int | np.ndarray
    ) -> tuple[int | np.ndarray, int | np.ndarray]:
        """The lowest and the highest whole score of a negative, without a product that could overflow."""
        hundreds, rest = divmod(positive_score, 100)
        lowest = hundreds * self.min_percent - (-rest * self.min_percent) // 100
        return lowest, hundreds * self.max_percent + rest * self.max_percent // 100


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The ``TRIPLETS`` of every anchor, each of its positives, and each of that positive's negatives by ``rank``.

    Rows are ordered by their inner product with the anchor, the highest first and the smaller id on ties. Positives are
    the first other rows with the anchor's label, and a positive's negatives the first rows of other labels within its
    window. A positive below 0 has an empty window. Anchors and positives without negatives give no rows.

    Rows take no part if their id, label or vector is null, a component is null or not finite, or the vector is so long
    (2**31 after scaling) that a score might not fit a bigint. Of rows that share an id, the one with the least label
    and vector stands for all. A shorter vector, also an empty one, ends in zeros. An empty table gives no rows, and
    other columns are ignored.
    """
    rows = _select_eligible_vectors(
        vectors, is_anchor, mining.scale, id_col, vector_col, label_col
    )
    grid = _BlockGrid.around(rows, mining.block_values)
    least = F.min(F.struct("label", "vector")).alias("least")
    rows = (
        rows.groupBy("id")
        .agg(least, F.bool_or("is_anchor").alias("is_anchor"))
        .select("*", "least.*")
        .drop("least")
    )
    anchors = rows.where("is_anchor")

    found = grid.meet(anchors, rows, partial(_top_positives, mining), _PAIR_SCHEMA)
    best = top_k_per_group(
        found, ["anchor_id"], [F.desc("score"), "id"], mining.n_positives
    )
    positives = best.groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("own")
    )
    windows = positives.selectExpr(
        "anchor_id AS id", "own.id AS positive_ids", "own.score AS positive_scores"
    )
    packed = grid.meet(
        anchors.join(windows, "id"),
        rows,
        partial(_candidate_sort_keys, mining),
        _KEY_SCHEMA,
    )

    keys = packed.rdd.map(lambda row: (bytes(row[0]), None))
    most_keys = (
        grid.n_anchors * mining.n_positives * (1 + grid.row_blocks * mining.n_negatives)
    )
    n_tasks = max(
        keys.context.defaultParallelism, math.ceil(most_keys / _KEYS_PER_TASK)
    )
    in_order = keys.repartitionAndSortWithinPartitions(
        n_tasks, lambda key: zlib.crc32(key[:8])
    ).keys()
    return vectors.sparkSession.createDataFrame(
        in_order.mapPartitions(partial(fill_windows, mining)), TRIPLET_SCHEMA
    )


@dataclass
class _ScoreWindow:
    positive_id: int
    positive_score: int
    lowest: int
    highest: int
    n_filled: int = 0


def fill_windows(
    mining: MiningConfig, keys: Iterable[bytes]
) -> Iterator[tuple[int, ...]]:
    """Triplets from sorted keys. Of equal scores the positives come first, so every window opens in time."""
    current, windows = None, []
    for key in keys:
        anchor, inverted, is_negative, row = struct.unpack(_KEY, key)
        anchor_id = anchor - _SHIFT
        score = ~(inverted - _SHIFT)
        row_id = row - _SHIFT
        if anchor_id != current:
            current, windows = anchor_id, []
        if not is_negative:
            windows.append(_ScoreWindow(row_id, score, *mining.window(score)))
            continue
        for window in windows:
            if (
                window.n_filled < mining.n_negatives
                and window.lowest <= score <= window.highest
            ):
                window.n_filled += 1
                yield anchor_id, window.positive_id, window.n_filled, row_id, window.positive_score, score


def _pack_sort_keys(pairs: pa.RecordBatch, is_negative: np.ndarray) -> pa.RecordBatch:
    anchors, ids, scores = (
        values.to_numpy().view(np.uint64) ^ _SHIFT for values in pairs.columns
    )
    keys = np.rec.fromarrays([anchors, ~scores, is_negative, ids], dtype=_KEY_FIELDS)
    return pa.record_batch(
        [to_binary(np.frombuffer(keys.tobytes(), np.uint8).reshape(-1, keys.itemsize))],
        _KEY_SCHEMA,
    )


def _select_eligible_vectors(
    vectors: DataFrame,
    is_anchor: Column,
    scale: float,
    id_col: str,
    vector_col: str,
    label_col: str,
) -> DataFrame:
    rows = vectors.select(
        column(id_col).cast("bigint").alias("id"),
        column(label_col).alias("label"),
        column(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    # A null component makes this null, and NaN counts as larger than any number.
    squared_length = F.aggregate(
        "vector",
        F.lit(0.0),
        lambda so_far, x: so_far + x.cast("double") * x.cast("double"),
    )
    return rows.dropna(subset=["id", "label"]).where(
        squared_length * scale**2 < _MAX_SQUARED_LENGTH
    )


class _BlockGrid(NamedTuple):
    """Anchors and rows are cut into blocks by a hash of their ids, and each two blocks meet in a task of their own."""

    n_anchors: int
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def around(cls, rows: DataFrame, block_values: int) -> _BlockGrid:
        """As few blocks as fit in a task and keep all cores busy, since every block of rows sends keys of its own."""
        n_rows, n_anchors, width = rows.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        ).first()
        block_rows = max(block_values // max(width or 0, 16), 1)
        anchor_blocks = max(math.ceil(n_anchors / block_rows), 1)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            n_anchors,
            anchor_blocks,
            max(math.ceil(n_rows / block_rows), math.ceil(cores / anchor_blocks)),
        )

    def meet(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        pairs_of: Callable[..., Iterator[pa.RecordBatch]],
        schema: pa.Schema,
    ) -> DataFrame:
        n_cells = self.anchor_blocks * self.row_blocks

        def dealt(side: DataFrame, cells: Column) -> GroupedData:
            repeated = side.withColumn("cell", F.explode(cells.cast("array<int>")))
            # Naming the columns anew keeps the two sides apart, which stem from one table.
            return (
                repeated.toDF(*repeated.columns)
                .repartitionById(n_cells, "cell")
                .groupBy("cell")
            )

        def in_cell(own_anchors: pa.Table, own_rows: pa.Table) -> pa.Table:
            found = (
                pairs_of(own_anchors, own_rows.sort_by("id"))
                if len(own_anchors) and len(own_rows)
                else ()
            )
            return pa.Table.from_batches(found, schema)

        anchor_block, row_block = (
            F.pmod(F.xxhash64("id"), F.lit(n))
            for n in (self.anchor_blocks, self.row_blocks)
        )
        of_anchor = F.sequence(
            anchor_block * self.row_blocks, (anchor_block + 1) * self.row_blocks - 1
        )
        of_row = F.sequence(row_block, F.lit(n_cells - 1), F.lit(self.row_blocks))
        return (
            dealt(anchors, of_anchor)
            .cogroup(dealt(rows, of_row))
            .applyInArrow(in_cell, from_arrow_schema(schema))
        )


class _ScoreMatrix(NamedTuple):
    """Some ``anchors`` of a cell against all its rows, which are in the order of their ``ids``."""

    anchors: pa.Table
    ids: np.ndarray
    values: np.ndarray
    same_label: np.ndarray

    @classmethod
    def in_slices(
        cls, anchors: pa.Table, rows: pa.Table, scale: float
    ) -> Iterator[_ScoreMatrix]:
        width = max(
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (anchors, rows)
        )
        left, right = (
            np.floor(_pad_lists(side["vector"], width, 0.0) * scale)
            for side in (anchors, rows)
        )
        if (
            max(np.einsum("ij,ij->i", side, side).max() for side in (left, right))
            >= _EXACT_IN_DOUBLES
        ):
            left, right = left.astype(np.int64), right.astype(np.int64)
        labels = pc.unique(rows["label"])
        own, other = (
            pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
            for side in (anchors, rows)
        )
        ids = rows["id"].to_numpy()
        step = max(_SCORES_AT_ONCE // len(rows), 1)
        for start in range(0, len(anchors), step):
            some = slice(start, start + step)
            yield cls(
                anchors[some],
                ids,
                (left[some] @ right.T).astype(np.int64),
                own[some, None] == other,
            )

    def first(self, eligible: np.ndarray, count: int) -> np.ndarray:
        """The flat positions of each anchor's first eligible rows, however many of them tie."""
        masked = np.where(eligible, self.values, -_SHIFT)
        cut = max(len(self.ids) - count, 0)
        contenders = np.flatnonzero(
            eligible & (masked >= np.partition(masked, cut, axis=1)[:, [cut]])
        )
        owners = contenders // len(self.ids)
        ranked = contenders[np.lexsort((-self.values.take(contenders), owners))]
        return ranked[np.arange(len(ranked)) - np.searchsorted(owners, owners) < count]

    def pairs(self, positions: np.ndarray) -> pa.RecordBatch:
        owners, others = np.divmod(positions, len(self.ids))
        anchor_ids = self.anchors["id"].to_numpy()[owners]
        return pa.record_batch(
            {
                "anchor_id": anchor_ids,
                "id": self.ids[others],
                "score": self.values.take(positions),
            }
        )


def _top_positives(
    mining: MiningConfig, anchors: pa.Table, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    for scores in _ScoreMatrix.in_slices(anchors, rows, mining.scale):
        is_other = scores.anchors["id"].to_numpy()[:, None] != scores.ids
        yield scores.pairs(
            scores.first(scores.same_label & is_other, mining.n_positives)
        )


def _candidate_sort_keys(
    mining: MiningConfig, anchors: pa.Table, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """The keys of the positives among these rows, and of the first negatives that they have for each window."""
    for scores in _ScoreMatrix.in_slices(anchors, rows, mining.scale):
        # A score below 0 has an empty window, and so stands in for a positive that an anchor lacks.
        windows = zip(
            *mining.window(
                _pad_lists(scores.anchors["positive_scores"], mining.n_positives, -1).T[
                    ..., None
                ]
            )
        )
        within = (
            ~scores.same_label & (low <= scores.values) & (scores.values <= high)
            for low, high in windows
        )
        negatives = np.concatenate(
            [scores.first(own, mining.n_negatives) for own in within]
        )
        listed = scores.anchors["positive_ids"].combine_chunks()
        owners = listed.value_parent_indices().to_numpy()
        positive_ids = listed.flatten().to_numpy()
        positives = owners * len(scores.ids) + np.searchsorted(scores.ids, positive_ids)
        positions = np.union1d(positives[np.isin(positive_ids, scores.ids)], negatives)
        yield _pack_sort_keys(
            scores.pairs(positions), ~scores.same_label.take(positions)
        )


def _pad_lists(lists: pa.ChunkedArray, width: int, filler: float) -> np.ndarray:
    matrix = np.full((len(lists), width), filler)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
