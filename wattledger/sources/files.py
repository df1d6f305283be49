"""Utilities for reading and writing individual files from Spark tasks."""

import io
import re
import shutil
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, when

from wattledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CHECKSUM_SUFFIX = ".sha256"
CHUNK_BYTES = 1 << 20

_SPECIAL_SUFFIXES = "sha256|_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd"
_SAFE_FILENAME_PATTERN = (
    rf"^(?!.*\.(?i:{_SPECIAL_SUFFIXES})\z)[A-Za-z0-9][A-Za-z0-9._-]{{0,199}}\z"
)


def sanitize_filename(name: Column) -> Column:
    """Convert an untrusted name to a safe filename.

    Safe names are unchanged. A name is replaced by its hash if it could allow path traversal, be
    hidden from Spark, exceed the length limit or be mistaken for a checksum or compressed file.
    """
    return when(name.rlike(_SAFE_FILENAME_PATTERN), name).otherwise(
        concat(lit("~"), sha2(name, 256))
    )


class SharedFileStore:
    """File access on shared storage, using paths relative to a root directory."""

    def __init__(self, root_uri: str):
        self._files, self._root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", root_uri)
        )

    def open(self, location: str) -> BinaryIO:
        """Open the file as a binary input stream."""
        return self._files.open_input_stream(
            f"{self._root}/{location}", None, CHUNK_BYTES
        )

    def read(self, location: str) -> bytes | None:
        """Return the file's bytes, or None if it doesn't exist."""
        try:
            with self.open(location) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, location: str, content: bytes) -> None:
        """Write the file atomically so that a failed or retried task can't leave it incomplete."""
        self.copy(location, io.BytesIO(content))

    def copy(self, location: str, source: BinaryIO) -> None:
        """Copy a stream to a temporary file in chunks, then atomically move it to `location`."""
        target_path = f"{self._root}/{location}"
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        self._files.create_dir(parent_dir)
        with self._files.open_output_stream(temp_path, compression=None) as file:
            shutil.copyfileobj(source, file, CHUNK_BYTES)
        self._files.move(temp_path, target_path)
