"""Passage-level deduplication: uses recompression to remove passages that occur earlier in the corpus."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.frames import MAX_ID, default_num_partitions
from modelframes.llm.recompression import WindowSignatures
from modelframes.llm.relays import ShuffleRouter
from modelframes.llm.texts import Words, list_array, text_or_empty
from modelframes.llm.vectors import changes, segment_ids, run_bounds, sums

BLOCK_BYTES = 4 * 2**20
_ROW_BYTES = 64
_COPIES_PER_TASK = 1000

# Schemas of the shuffle batches that each block emits: one for anchors and one for window covers.
_ANCHOR_SCHEMA = "station int, settled boolean, blocks array<int>, names array<bigint>"
_COVER_SCHEMA = (
    f"{_ANCHOR_SCHEMA}, checks array<int>, ids array<bigint>, places array<int>"
)
_RESULT_SCHEMA = """
    id bigint, text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>,
    copies bigint"""


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Words are split on ASCII
    whitespace and compared without normalization. Each output row has the id, the remaining text, ``n_words``,
    ``n_removed``, and ``removed_spans`` as zero-based, end-exclusive word offsets. Texts without duplicate passages
    are returned unchanged.

    Documents are hash-partitioned into blocks of about ``block_bytes``, which is the only shuffle of the texts. Two
    exchanges between the blocks follow:

    1. Candidate generation: recompression gives each window an anchor, a high-level symbol shared by identical windows
       (about one per four words). Grouping by anchor finds the windows that may be duplicates.
    2. Verification: only those candidates are compared, using 96-bit hashes of the symbols that cover them. Every
       window after the first with a given cover is a duplicate.

    Each block emits each hash once, and with very many blocks the entries are reduced at intermediate nodes. This
    bounds the per-task load of a passage even if it occurs in a third of all documents, and keeps shuffle batches full.

    Null text is treated as empty, and null ids sort last. Rows with the same id are ordered by a hash of their text.
    Rows with the same id and text count as one document, and each gets its result. A text larger than a block is still
    processed whole, empty input returns no rows, and all other columns are dropped.
    """
    if not 1 <= width <= 2**18:
        raise ValueError("A window has between 1 and 262,144 words.")
    rows = docs.select(
        column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    rows = rows.withColumn("tie", F.shiftrightunsigned(F.xxhash64("id", "text"), 1))
    row_bytes = F.octet_length("text") + _ROW_BYTES
    group_sizes_df = rows.groupBy("tie").agg(
        F.sum(row_bytes).alias("size"), F.count("*").alias("n")
    )
    total_bytes, max_duplicate_bytes = group_sizes_df.agg(
        F.sum("size"), F.max(F.when(F.col("n") > 1, F.col("size")))
    ).first()
    # Identical rows hash to the same block. If they would exceed its size, pre-aggregate them in an extra shuffle.
    is_skewed = (max_duplicate_bytes or 0) > block_bytes
    rows = (
        rows.groupBy(*rows.columns).count()
        if is_skewed
        else rows.withColumn("count", F.lit(1).cast("bigint"))
    )

    spark = docs.sparkSession
    n_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    router = ShuffleRouter.between(
        n_blocks,
        n_tasks=min(n_blocks, max(default_num_partitions(spark), n_blocks // 64)),
    )

    def cogroup_with_blocks(
        replies_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = router.dealt(blocks_df, "block").cogroup(
            router.dealt(replies_df, "block")
        )
        return cogrouped.applyInArrow(
            lambda block, replies: func(_DocumentBlock(block, width, router), replies),
            schema,
        )

    # Blocks are ranges of the tie-breaker hash, so block order is consistent with the order of rows that share an id.
    blocks_df = rows.withColumn(
        "block", F.shiftright(F.shiftright("tie", 32) * n_blocks, 31).cast("int")
    )
    anchors_df = router.dealt(blocks_df, "block").applyInArrow(
        lambda block: _DocumentBlock(block, width, router).anchors(), _ANCHOR_SCHEMA
    )
    covers_df = cogroup_with_blocks(
        router.replies(anchors_df, _resolve_shared_anchors, "names"),
        _DocumentBlock.revealed_covers,
        _COVER_SCHEMA,
    )
    result_df = cogroup_with_blocks(
        router.replies(covers_df, _resolve_duplicate_covers, "places"),
        _DocumentBlock.without_repeats,
        _RESULT_SCHEMA,
    )
    result_df = _explode_copies(result_df) if is_skewed else result_df
    return result_df.drop("copies").toDF(
        id_col, text_col, "n_words", "n_removed", "removed_spans"
    )


class _DocumentBlock:
    """The documents of one block, in corpus order. Windows are identified by their starting word offset in it."""

    def __init__(self, rows: pa.Table, width: int, router: ShuffleRouter) -> None:
        self.rows = rows.sort_by([("id", "ascending"), ("tie", "ascending")])
        self.number = rows["block"][0].as_py()
        self.texts = self.rows["text"].to_pylist()
        self.ids = self.rows["id"].fill_null(MAX_ID).to_numpy()
        self.is_distinct = changes(self.ids, self.rows["tie"].to_numpy())
        self.words = Words.of(
            [
                text if distinct else ""
                for text, distinct in zip(self.texts, self.is_distinct)
            ]
        )
        self.width, self.routes = width, router

    def anchors(self) -> pa.Table:
        """Return shuffle batches with the distinct anchor hashes of the block's windows."""
        signatures = WindowSignatures.of(
            self.words.hashes(), self.width, with_covers=False
        )
        hashes = signatures.anchors[self.words.window_starts(self.width)]
        hashes = np.sort(hashes[changes(hashes)])
        entries = self._entries(names=hashes[changes(hashes)].view(np.int64))
        return self.routes.posted(self.number, entries, settled=entries[:0])

    def revealed_covers(self, replies: pa.Table) -> pa.Table:
        """Return shuffle batches with the cover hashes of the windows whose anchor occurs more than once.

        Duplicates within the block are resolved locally.
        """
        signatures, starts = WindowSignatures.of(
            self.words.hashes(), self.width
        ), self.words.window_starts(self.width)
        runs = run_bounds(signatures.occurrences[starts])
        anchor_hashes = np.append(
            signatures.anchors[starts[runs[:-1]]],
            _flatten_column(replies, "names").view(np.uint64),
        )
        starts = starts[
            np.repeat(_is_duplicated(anchor_hashes)[: len(runs) - 1], np.diff(runs))
        ]

        hashes, checksums = (half[starts] for half in signatures.covers)
        is_first = _is_first_occurrence(hashes, checksums)
        first_starts = starts[is_first]
        entries = self._entries(
            names=hashes[is_first].view(np.int64),
            checks=checksums[is_first].astype(np.int32),
            ids=self.ids[np.searchsorted(self.words.bounds, first_starts, "right") - 1],
            places=first_starts.astype(np.int32),
        )
        return self.routes.posted(
            self.number,
            entries,
            self._entries(places=starts[~is_first].astype(np.int32)),
        )

    def without_repeats(self, replies: pa.Table) -> pa.Table:
        words = self.words
        duplicate_starts = np.sort(_flatten_column(replies, "places")).astype(np.int64)
        doc_indices = np.searchsorted(words.bounds, duplicate_starts, "right") - 1
        span_indices = np.flatnonzero(
            changes(doc_indices) | (np.diff(duplicate_starts, prepend=0) > self.width)
        )
        starts = duplicate_starts[span_indices]
        ends = duplicate_starts[np.roll(span_indices, -1) - 1] + self.width
        bounds = np.searchsorted(starts, words.bounds)

        texts = list(self.texts)
        for row in np.flatnonzero(np.diff(bounds)):
            row_spans = slice(bounds[row], bounds[row + 1])
            byte_spans = (
                np.column_stack(
                    [words.starts[starts[row_spans]], words.ends[ends[row_spans] - 1]]
                )
                - words.offsets[row]
            )
            texts[row] = _remove_spans(
                texts[row].encode(), byte_spans.ravel().tolist()
            ).decode()
        result = {
            "id": self.rows["id"],
            "text": pa.array(texts, pa.string()),
            "n_words": np.diff(words.bounds),
            "n_removed": sums(ends - starts, bounds),
            "removed_spans": list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
            ),
        }
        canonical_indices = np.flatnonzero(self.is_distinct)[
            np.cumsum(self.is_distinct) - 1
        ]
        return (
            pa.table(result)
            .take(canonical_indices)
            .append_column("copies", self.rows["count"])
        )

    def _entries(self, **columns: np.ndarray) -> pa.Table:
        entries = pa.table(columns)
        return entries.add_column(
            0, "blocks", pa.array(np.full(len(entries), self.number, np.int32))
        )


def _resolve_shared_anchors(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Resolve anchors shared by multiple blocks, and forward one entry per hash to match the remaining blocks."""
    hashes = entries["names"].to_numpy()
    return _is_duplicated(hashes), _is_first_occurrence(hashes)


def _resolve_duplicate_covers(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Forward the first window for each cover hash, and resolve the rest as duplicates."""
    hashes, checksums, ids, blocks = (
        entries[name].to_numpy() for name in ("names", "checks", "ids", "blocks")
    )
    is_first = _is_first_occurrence(hashes, checksums, ranks=(ids, blocks))
    return ~is_first, is_first


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _is_duplicated(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = (np.diff(bounds) > 1)[segment_ids(bounds)]
    return is_duplicate


def _is_first_occurrence(
    *keys: np.ndarray, ranks: tuple[np.ndarray, ...] = ()
) -> np.ndarray:
    """Return a mask of the first entry for each composite key, ordered by ``ranks`` and then by position."""
    duplicate_indices = np.flatnonzero(_is_duplicated(keys[0]))
    order = duplicate_indices[
        np.lexsort([values[duplicate_indices] for values in (*reversed(ranks), *keys)])
    ]
    is_first = np.ones(len(keys[0]), bool)
    is_first[order] = changes(*(values[order] for values in keys))
    return is_first


def _remove_spans(text: bytes, span_offsets: list[int]) -> bytes:
    """Remove byte spans and the whitespace after each. ``span_offsets`` alternates start and end offsets."""
    head, *rest = (
        text[start:end]
        for start, end in list(pairwise([0, *span_offsets, len(text)]))[::2]
    )
    return b"".join([head, *map(bytes.lstrip, rest)])


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, spreading the copies of a row across tasks to avoid skew."""
    chunk_start = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_TASK))
    )
    chunks_df = df.withColumn("first", chunk_start).repartition(
        "id", "n_words", "first"
    )
    chunk_end = F.least(F.col("first") + _COPIES_PER_TASK, "copies") - 1
    return chunks_df.withColumn(
        "first", F.explode(F.sequence("first", chunk_end))
    ).drop("first")
