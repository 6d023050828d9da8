"""Executor-side helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed overhead added to each row's size, which bounds the number of empty rows in a slice.
ROW_OVERHEAD = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row's values along the first axis; empty rows sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=dtype
    )
    return sums


def get_row_lengths(array: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string; 0 for nulls."""
    is_list = pa.types.is_list(array.type) or pa.types.is_large_list(array.type)
    lengths = pc.list_value_length(array) if is_list else pc.binary_length(array)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all strings. The input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or not data_buffer:
        return np.empty(0, np.uint8)
    offsets = np.frombuffer(offsets_buffer, np.int64, strings.offset + len(strings) + 1)
    return np.frombuffer(data_buffer, np.uint8)[offsets[strings.offset] : offsets[-1]]


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from flat bytes and row lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def split_batch(
    data: pa.RecordBatch | pa.Table, column: str, max_values: int
) -> Iterator[pa.RecordBatch]:
    """Yield evenly sized slices with at most ``max_values`` values in ``column``, plus one row."""
    for batch in data.to_batches() if isinstance(data, pa.Table) else [data]:
        offsets = lengths_to_offsets(get_row_lengths(batch[column]) + ROW_OVERHEAD)
        split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // max_values) + 1)
        for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
