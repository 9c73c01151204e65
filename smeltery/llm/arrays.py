"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position where any column changes."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mark_duplicate_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Given the mask from `mark_run_starts`, mark all positions in runs of two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run over which all columns are constant."""
    boundaries = [*np.flatnonzero(mark_run_starts(*columns)).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def flatten(rows: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array without nulls as flat values and offsets."""
    rows = rows.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def flatten_lists(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return numeric lists as flat values and offsets, treating null lists as empty."""
    return rows.flatten().to_numpy(), lengths_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of each row as a binary value, without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_rows(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(rows: pa.Array) -> list:
    """Return strings or binary values as a list, several times faster than `to_pylist`."""
    return rows.to_numpy(zero_copy_only=False).tolist()
