"""Vectorized word splitting and string hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
    strings_to_buffers,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it.

    Words are delimited by ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return (words if non_empty.all() else words.filter(non_empty)), offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each string.

    The result sums the hashes of the string's 8-byte chunks, each keyed by its offset from the end.
    """
    data, offsets = strings_to_buffers(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = hash_chunks(starts, lengths)
    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    tail_rows = np.repeat(long_rows, tail_counts)
    tail_offsets = 8 * ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[tail_rows] + tail_offsets, lengths[tail_rows] - tail_offsets
    )
    hashes[long_rows] += row_sums(tail_hashes, lengths_to_offsets(tail_counts))
    return hashes


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and each string's offsets into it."""
    data, _ = strings_to_buffers(strings)
    char_codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return char_codes, lengths_to_offsets(pc.utf8_length(strings).to_numpy())
