"""Utilities for processing text columns in size-bounded slices and splitting them into words with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelframes.functions.columns import column
from modelframes.llm.vectors import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    sums,
)

# Tasks process about this much text at a time, so their memory usage does not depend on Spark's batch size.
SLICE_BYTES = 2**20
# Per-row overhead added to the text length when sizing a slice.
_ROW_BYTES = 512
WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")


def text_or_empty(name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of the text for use as a grouping or join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice may exceed ``max_bytes``, by less than its last text's size."""
    starts = lengths_to_bounds(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_bounds(starts // max_bytes).tolist())
    )


def make_text_udf(
    function: Callable[[list[str]], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``function``, which takes a list of texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(function(texts[row_slice].to_pylist()), arrow_type)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from duplicating it in downstream filters.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each byte span, reading eight bytes at a time."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_blocks(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[positions] << (64 - 8 * np.minimum(n_bytes, 8)).view(
            np.uint64
        )

    lengths = ends - starts
    hashes = read_blocks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_blocks)
    extra_blocks = (
        read_blocks(starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets)
        + block_offsets.view(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_spans] += sums(mix64(extra_blocks), lengths_to_bounds(n_extra_blocks))
    return mix64(hashes)


class Words(NamedTuple):
    """Word spans for a batch of texts, split on separator bytes (ASCII whitespace by default).

    ``data`` holds the UTF-8 texts, starting at ``offsets``, padded with spaces and with separators replaced by spaces.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` has the words from ``bounds[j]`` up to ``bounds[j + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], separators: bytes = WHITE_SPACE) -> Words:
        encoded = [text.encode() for text in texts]
        normalized = b" ".join([b"", *encoded, b""]).translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        data = np.frombuffer(normalized, np.uint8)
        offsets = lengths_to_bounds([len(text) + 1 for text in encoded]) + 1
        is_space = data == SPACE
        edges = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
