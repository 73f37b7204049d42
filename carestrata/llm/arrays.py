"""NumPy and Arrow helpers used inside Spark tasks.

Nested lists are stored as flat values plus offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROW_BITS = 11
"""Rows per chunk are capped so that a row index fits in this many bits."""

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
"""2^64 divided by the golden ratio: an odd multiplier whose multiples are evenly distributed."""

_SUM_BLOCK_ROWS = 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_list_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    offsets = find_run_offsets(values)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group small non-negative keys. Return the distinct keys, the sort order and the group offsets in that order."""
    # NumPy sorts integers of up to 16 bits in linear time.
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    sorted_keys = keys[order]
    offsets = find_run_offsets(sorted_keys)
    return sorted_keys[offsets[:-1]], order, offsets


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each key.

    ``reduceat`` traverses a matrix column by column, so most rows are pre-aggregated in blocks by vectorized additions.
    """
    unique_keys, order, offsets = group_by_key(keys)
    block_counts, remainders = np.divmod(np.diff(offsets), _SUM_BLOCK_ROWS)
    block_starts = np.repeat(
        offsets[:-1] + remainders, block_counts
    ) + _SUM_BLOCK_ROWS * spans(0, block_counts)
    block_sums = rows.take(order[block_starts], axis=0)
    for i in range(1, _SUM_BLOCK_ROWS):
        block_sums += rows.take(order[block_starts + i], axis=0)
    group_starts = sizes_to_offsets(remainders + block_counts)[:-1]
    partial_sums = rows.take(
        order[spans(offsets[:-1], remainders + block_counts)], axis=0
    )
    partial_sums[spans(group_starts + remainders, block_counts)] = block_sums
    return unique_keys, np.add.reduceat(partial_sums, group_starts)


def search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in the sorted keys, and a mask of the queries that were found."""
    indices = np.searchsorted(keys, queries)
    found = (
        keys.take(indices, mode="clip") == queries
        if len(keys)
        else np.zeros(len(queries), bool)
    )
    return indices, found


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into row slices of about ``chunk_bytes`` bytes."""
    row_sizes = np.maximum(
        pc.binary_length(values).fill_null(0).to_numpy(),
        -(-chunk_bytes >> CHUNK_ROW_BITS),
    )
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(row_sizes)[:-1] // chunk_bytes).tolist()
        )
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that working memory scales with ``chunk_bytes`` or the longest value, not the row count."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[column], chunk_bytes)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list as raw bytes, which Spark transfers much faster than an array column."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a string or binary column into flat values and offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format. ``bounds`` holds the row offsets."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        columns, offsets = from_binary(table["columns"], np.int32)
        return cls(offsets, columns, from_binary(table["values"], np.float32)[0])

    def to_arrow(self) -> dict[str, pa.Array]:
        return {
            "columns": to_binary(self.columns.astype(np.int32), self.bounds),
            "values": to_binary(self.values.astype(np.float32), self.bounds),
        }

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = spans(self.bounds[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return sum_lists(
            matrix.take(self.columns, axis=0) * self.values[:, None], self.bounds
        )
