"""Directory listing and metadata file storage on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system, used only for metadata and never for row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same directory on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def read_json(self, name: str) -> Any:
        """Read and parse the named JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document via `write_bytes`, serializing dates as ISO strings."""
        self.write_bytes(name, json.dumps(document, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")


class VersionLog:
    """Log of JSON documents versioned consecutively from 0 or 1. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def latest(self) -> tuple[int, Any] | None:
        """Return the latest version number and its document, or None if the log is empty.

        Uses exponential search followed by binary search to avoid listing the directory.
        """
        version, upper_bound = 0, 1
        while self._has(upper_bound):
            version = upper_bound
            upper_bound = 2 * upper_bound
        while upper_bound - version > 1:
            mid = (version + upper_bound) // 2
            version, upper_bound = (
                (mid, upper_bound) if self._has(mid) else (version, mid)
            )
        if not version and not self._has(0):
            return None
        return version, self._folder.read_json(_version_filename(version))

    def publish(self, version: int, document: Any) -> None:
        """Commit a version. Raises `FileExistsError` if another writer already committed it."""
        self._folder.write_json(_version_filename(version), document)

    def _has(self, version: int) -> bool:
        return self._folder.has(_version_filename(version))


def _version_filename(version: int) -> str:
    return f"{version:012d}.json"
