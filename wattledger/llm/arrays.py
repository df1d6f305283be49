"""NumPy helpers for hashing and ragged arrays, where row `i` spans `offsets[i]:offsets[i + 1]`."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(30)
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> np.uint64(27)
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash equal-length integer columns row by row. The result depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start:start + length`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    if values.dtype.kind != "f":
        prefix_sums = np.zeros(
            len(values) + 1, np.uint64 if values.dtype.kind == "u" else np.int64
        )
        np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
        return np.diff(prefix_sums[offsets])
    # With floats, a cumulative sum would make each row's rounding error depend on earlier rows.
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned integers in ascending order and return them with their original indices.

    Packing each index into the low bits of its value and sorting is several times faster than
    `argsort`. A second sort corrects the few values that differ only in the truncated bits.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(0, 8 * values.itemsize + index_bits - 64)
    order = values.astype(np.uint64) >> truncated_bits << index_bits
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    order = order.view(np.int64) & (1 << index_bits) - 1
    values = values[order]
    if (values[1:] < values[:-1]).any():
        correction = np.argsort(values, kind="stable")
        return values[correction], order[correction]
    return values, order


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_matching_indices(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `sorted_keys` and `lookup_keys` of every pair of equal values."""
    starts = np.searchsorted(sorted_keys, lookup_keys)
    match_counts = np.searchsorted(sorted_keys, lookup_keys, "right") - starts
    return ranges(starts, match_counts), np.repeat(
        np.arange(len(lookup_keys)), match_counts
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow string array from `strings_to_buffers` output, without validating UTF-8."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lists_to_buffers(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
