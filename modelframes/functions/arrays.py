"""Conversions between Arrow list columns and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Array column holding a row's features during training, scoring and nearest-neighbor search.
VECTOR_COL = "feature_vector"


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert lists to matrix rows. Requires a non-empty array of equal-length lists without nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to a list. Additional dimensions become nested lists."""
    n_rows, width = matrix.shape[:2]
    flat = matrix.reshape(n_rows * width, *matrix.shape[2:])
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, pa.array(flat) if flat.ndim == 1 else to_lists(flat)
    )


def to_byte_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert binary values to rows of a byte matrix. Requires a non-empty array of equal-length values."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    width = len(values[0].as_py())
    fixed = values.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert each row of a byte matrix to a binary value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )


def to_binary_chunks(data: bytes, chunk_size: int) -> pa.BinaryArray:
    """Split ``data`` into binary values of ``chunk_size`` bytes. The last chunk may be shorter."""
    offsets = np.append(np.arange(0, len(data), chunk_size), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary(values: pa.BinaryArray | pa.ChunkedArray) -> pa.Buffer:
    """Concatenate binary values, which must not be null. Zero-copy for a single chunk, as its data is contiguous."""
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if pa.types.is_large_binary(values.type) else np.int32
    )
    return data_buffer[
        int(offsets[values.offset]) : int(offsets[values.offset + len(values)])
    ]


def group_into_lists(
    group_ids: np.ndarray, n_groups: int, values: pa.Array
) -> pa.ListArray:
    """Collect ``values`` into one list per group id from 0 to ``n_groups - 1``. ``group_ids`` must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def lists_missing_value(lists: pa.ListArray, value: int) -> np.ndarray:
    """Return a boolean mask of the lists that do not contain ``value``."""
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    mask = np.ones(len(lists), dtype=bool)
    mask[parent_indices[lists.flatten().to_numpy() == value]] = False
    return mask


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
