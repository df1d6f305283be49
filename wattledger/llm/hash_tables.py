"""Sharded tables mapping sorted hashes to counts, in files that tasks write and memory-map."""

import re
import tempfile
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs
from pyspark import SparkFiles

from wattledger.llm.arrays import hash_columns, lengths_to_offsets
from wattledger.llm.blocks import Columns, partition_by_shard, downcast_unsigned
from wattledger.sources.files import SharedFileStore

KEYS_PER_BUCKET = 8


@dataclass(frozen=True)
class HashTable:
    """Hash table stored as one file per shard in a shared folder. Missing keys map to zeros.

    A shard's keys are sorted, and their leading bits index a directory of bucket offsets. Only
    `key_bytes` bytes of the remaining bits are stored, as a fingerprint: with 4, the false positive
    rate is about 3 in a billion. Values are dictionary-encoded against the shard's distinct rows of
    counts, with code 0 reserved for an all-zero row.
    """

    uri: str
    shards: int
    width: int
    key_bytes: int = 4

    def write(self, shard: int, keys: np.ndarray, values: Columns) -> None:
        """Write a shard idempotently. Keys must be distinct and sorted in ascending order."""
        bucket_bits = max(1, (len(keys) // (2 * KEYS_PER_BUCKET)).bit_length())
        buckets, fingerprints = _split(keys, bucket_bits, self.key_bytes)
        bucket_sizes = np.bincount(buckets, minlength=1 << bucket_bits)
        codes, unique_hashes = pd.factorize(hash_columns(values))
        unique_idx = np.empty(len(unique_hashes), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        rows = np.stack(
            [np.pad(column[unique_idx], (1, 0)) for column in values], axis=1
        )
        arrays = {
            "directory": downcast_unsigned(lengths_to_offsets(bucket_sizes)),
            "rests": np.pad(fingerprints, (0, max(1, bucket_sizes.max()))),
            "codes": downcast_unsigned(np.append(codes + 1, 0)),
            "rows": downcast_unsigned(rows.ravel()),
        }
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(list_arrays, names=list(arrays))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        SharedFileStore(self.uri).write(f"{shard}.arrow", sink.getvalue())

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for `keys` as an array of shape `(width, len(keys))`."""
        order, slices = partition_by_shard(keys, self.shards)
        keys = keys[order]
        values = np.empty((len(keys), self.width), np.int64)
        for shard, shard_slice in slices.items():
            values[shard_slice] = self._shard(shard).lookup(keys[shard_slice])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=0).T

    def value_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct value rows and the number of keys that map to each."""
        shard_data = self._shard(shard)
        return shard_data.rows[1:].astype(np.int64), np.bincount(shard_data.codes)[1:]

    def _shard(self, shard: int) -> "_Shard":
        cache = _get_shard_cache(self.uri)
        if shard not in cache:
            cache[shard] = _Shard(_memory_map(f"{self.uri}/{shard}.arrow"), self.width)
        return cache[shard]


class _Shard:
    def __init__(self, content: pa.Buffer, width: int):
        columns = pa.ipc.open_file(content).get_batch(0).columns
        self._directory, fingerprints, self.codes, rows = (
            column.values.to_numpy() for column in columns
        )
        self.rows = rows.reshape(-1, width)
        self._bits = (len(self._directory) - 1).bit_length() - 1
        self._windows = sliding_window_view(
            fingerprints, len(fingerprints) - len(self.codes) + 1
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = _split(keys, self._bits, self._windows.itemsize)
        starts = self._directory[buckets].astype(np.int64)
        slots = starts + (self._windows[starts] == fingerprints[:, None]).argmax(axis=1)
        is_present = (slots < self._directory[buckets + 1]) & (
            self._windows[slots, 0] == fingerprints
        )
        return self.rows.take(self.codes[slots] * is_present, axis=0)


def _split(
    keys: np.ndarray, bucket_bits: int, key_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = keys << np.uint64(bucket_bits) >> np.uint64(64 - 8 * key_bytes)
    return (keys >> np.uint64(64 - bucket_bits)).view(np.int64), fingerprints.astype(
        f"u{key_bytes}"
    )


@lru_cache(maxsize=8)
def _get_shard_cache(uri: str) -> dict[int, _Shard]:
    """Return this worker's cache of memory-mapped shards for a table."""
    return {}


def _memory_map(uri: str) -> pa.Buffer:
    """Memory-map a local file in place, or a remote one via a copy in the SparkFiles directory."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    with tempfile.NamedTemporaryFile(dir=SparkFiles.getRootDirectory()) as local_copy:
        fs.copy_files(path, local_copy.name, source_filesystem=filesystem)
        return _memory_map(local_copy.name)
