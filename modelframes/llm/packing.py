"""Hierarchical best-fit packing of tokenized documents into training sequences of a fixed capacity."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.frames import stored
from modelframes.llm.texts import text_or_empty
from modelframes.llm.tokens import binary_array, broadcast_encoder
from modelframes.llm.vectors import lengths_to_bounds, segment_ids, concat_ranges
from modelframes.session import materialize

_PIECE_SCHEMA = "id bigint, piece int, start bigint, length bigint, ids binary"
# ``open_fill`` is the token count of a bin that is passed to the next level, or null once the bin is sealed.
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint, open_fill bigint"


@dataclass(frozen=True)
class Packing:
    """Sequence packing settings.

    A bin with at most ``slack`` free tokens is sealed. A task packs up to ``buffer_bytes`` of pieces at a time. Higher
    levels pack groups of about ``group_bins`` underfull bins, and ``fan_in`` groups feed one group at the next level.
    """

    capacity: int = 4096
    slack: int = 2
    buffer_bytes: int = 48 * 2**20
    group_bins: int = 4096
    fan_in: int = 16

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.slack < 0
            or not 2 <= self.fan_in <= self.group_bins
        ):
            raise ValueError(
                "Packing needs capacity >= 1, slack >= 0 and 2 <= fan_in <= group_bins."
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each item, longest first, in the fullest bin that fits it.

    Returns each item's bin, each item's offset within that bin, and each bin's total length.
    """
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(open_bins, (length,))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets, np.bincount(bins, lengths).astype(np.int64)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packing: Packing = Packing(),
    id_col: str = "doc_id",
    text_col: str = "text",
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences using best-fit decreasing.

    Only documents longer than a sequence are split, into full-length pieces and a remainder. The result has one row
    per piece: the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian 32-bit), ``sequence_id`` and ``offset`` (contiguous from 0 in each sequence).

    Each task packs the documents it tokenizes and seals the nearly full bins, whose tokens are never shuffled. The
    underfull bins are then packed as items in a tree reduction that shuffles only their lengths.

    A null or empty text produces one piece containing ``end_id``. Rows with null or duplicate ids are packed normally,
    and empty input returns no rows. Special token strings in a text are encoded as special tokens unless
    ``specials_as_text`` is set.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, tokenizer_file, end_id, specials_as_text
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = get_encoder().encode_batches(batches)
        piece_batches = (
            _split_into_pieces(rows["id"], ids, bounds, packing.capacity)
            for rows, ids, bounds in encoded
        )
        base_id = TaskContext.get().partitionId() << 36
        for pieces in _buffer_batches(piece_batches, packing.buffer_bytes):
            bins, offsets, bin_lengths = best_fit_decreasing(
                pieces["length"].to_numpy(), packing.capacity
            )
            is_sealed = bin_lengths >= packing.capacity - packing.slack
            yield from _add_placement_columns(
                pieces, base_id + bins, offsets, bin_lengths[bins], is_sealed[bins]
            ).to_batches()
            base_id += len(bin_lengths)
            del pieces

    texts = docs.select(
        column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    packed = stored(
        texts.mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}"),
        "pieces",
    )
    return _merge_underfull_bins(packed, packing).withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length`` and piece start ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-np.diff(bounds) // capacity)
    doc_index = segment_ids(lengths_to_bounds(n_pieces))
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_bounds = np.append(bounds[doc_index] + piece_index * capacity, len(token_ids))
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        piece_index * capacity,
        np.diff(piece_bounds),
        binary_array(token_ids, piece_bounds),
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _add_placement_columns(
    items: pa.Table,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
    bin_lengths: np.ndarray,
    is_sealed: np.ndarray,
) -> pa.Table:
    columns = [
        *items.columns,
        sequence_ids,
        offsets,
        pa.array(bin_lengths, mask=is_sealed),
    ]
    return pa.table(
        columns, [*items.column_names, "sequence_id", "offset", "open_fill"]
    )


def _merge_underfull_bins(packed: DataFrame, packing: Packing) -> DataFrame:
    """Recursively pack the open bins of a materialized level as items and remap their contents to the merged bins."""
    is_open = F.col("open_fill").isNotNull()
    first_items = packed.where(is_open & (F.col("offset") == 0))
    underfull = first_items.select(
        F.col("sequence_id").alias("bin"), F.col("open_fill").alias("length")
    )
    n_underfull = underfull.count()
    if n_underfull < 2:
        return packed.drop("open_fill")
    n_groups = math.ceil(n_underfull / packing.group_bins)

    def pack_group(group: pa.Table) -> pa.Table:
        items = group.sort_by("bin")
        bins, offsets, bin_lengths = best_fit_decreasing(
            items["length"].to_numpy(), packing.capacity
        )
        sequence_ids = np.empty(len(bin_lengths), np.int64)
        sequence_ids[bins[offsets == 0]] = items["bin"].to_numpy()[offsets == 0]
        # Best fit leaves at most one bin under half full, so the emptiest bins are the ones that can still merge.
        is_sealed = bin_lengths >= packing.capacity - packing.slack
        is_sealed[
            np.argsort(bin_lengths, kind="stable")[
                len(items) // packing.fan_in if n_groups > 1 else 0 :
            ]
        ] = True
        return _add_placement_columns(
            items.select(["bin"]),
            sequence_ids[bins],
            offsets,
            bin_lengths[bins],
            is_sealed[bins],
        )

    groups = underfull.withColumn(
        "group", F.pmod(F.xxhash64("bin", F.lit(n_groups)), F.lit(n_groups))
    ).groupBy("group")
    merged = _merge_underfull_bins(
        materialize(
            groups.applyInArrow(pack_group, f"bin bigint, {_PLACEMENT_SCHEMA}")
        ),
        packing,
    )
    bin_mapping = merged.toDF("old_id", "new_id", "shift")
    remapped = packed.where(is_open).join(
        bin_mapping, F.col("sequence_id") == F.col("old_id")
    )
    remapped = remapped.withColumns(
        {"sequence_id": F.col("new_id"), "offset": F.col("offset") + F.col("shift")}
    )
    return (
        packed.where(~is_open).union(remapped.select(packed.columns)).drop("open_fill")
    )
