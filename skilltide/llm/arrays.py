"""Helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_COUNT_BUFFER_SIZE = 1 << 20


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = list_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def iter_value_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run :func:`value_counts` over a stream of arrays, yielding partial counts to bound memory."""
    partial_counts, buffer_size = [], 0
    for chunk in chunks:
        partial_counts.append(value_counts(chunk))
        buffer_size += len(partial_counts[-1][0])
        if buffer_size >= _COUNT_BUFFER_SIZE:
            partial_counts = [_merge_counts(partial_counts)]
            buffer_size = len(partial_counts[0][0])
            if buffer_size >= _COUNT_BUFFER_SIZE // 2:
                yield partial_counts.pop()
                buffer_size = 0
    if buffer_size:
        yield _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def overlapping_view(data: np.ndarray, dtype: type[np.unsignedinteger]) -> np.ndarray:
    """Return a strided view that reads a wider integer at each element of a contiguous array."""
    count = max(len(data) - np.dtype(dtype).itemsize // data.itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(data.itemsize,))


def to_lists(
    parent_indices: np.ndarray, num_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build ``num_lists`` Arrow lists from flat values and their ascending parent indices."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return parent indices and flat values, inverting :func:`to_lists`. Nulls count as empty."""
    return (
        list_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
