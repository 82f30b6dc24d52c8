"""NumPy views of Arrow columns, and operations on ragged arrays stored as values and offsets.

Sequence `i` of a ragged array is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buf, data = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the raw bytes of one sequence per row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column that has no nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one sequence per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers do not retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` at row boundaries into chunks with about `chunk_bytes` bytes in `column`."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        for start, end in pairwise(run_offsets(offsets[:-1] // chunk_bytes)):
            yield batch.slice(start, end - start)
    release_memory()


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column `key` with its rows. Input must be sorted by `key`."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    yield from groupby(runs, lambda run: run[key][0].as_py())
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the bytes `data` whose item `i` is the `dtype` value at byte offset `i`."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))
