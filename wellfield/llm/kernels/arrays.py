"""NumPy array utilities for runs, ranges and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_CACHE_CHUNK_SIZE = 1 << 14


def hash_combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each ordered pair of unsigned values."""
    result = left * _GOLDEN
    result += right
    for start in range(0, len(result), _CACHE_CHUNK_SIZE):
        chunk = result[start : start + _CACHE_CHUNK_SIZE]
        chunk ^= chunk >> 30
        chunk *= _FIRST
        chunk ^= chunk >> 27
        chunk *= _SECOND
        chunk ^= chunk >> 31
    return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand integer ranges and concatenate them into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges, dropping empty ones."""
    starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
    is_new_range = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size``, true inside any range. Ranges may overlap or be empty."""
    lengths = np.diff(
        np.column_stack(merged(starts, ends)).ravel(), prepend=0, append=size
    )
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``length`` fits within one segment."""
    return covered(offsets[-1], offsets[:-1], offsets[1:] - length + 1)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    binary_array = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each segment of ``values`` into one binary element."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
