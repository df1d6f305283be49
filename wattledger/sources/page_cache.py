"""Per-day cache of fetched pages, batched into compressed pack files.

Batching avoids the small-files problem: a disk block, an inode and a read request for every page.
A pack is an immutable Parquet file, written atomically. Bodies are deduplicated within a pack.
"""

import hashlib
import io
import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.operators.dedupe import last_per_key
from wattledger.runtime import create_local_df, register_pickle_by_value
from wattledger.sources.files import SharedFileStore
from wattledger.sources.folders import HadoopDirectory

register_pickle_by_value(__name__)

CACHE_KEY = ["cache_name", "as_of_date"]

# A pack is flushed when it reaches any of these limits. The size limits bound task memory, and the
# age limit bounds how much must be refetched if a slow fetch is killed.
PACK_BYTES = 8 << 20
PACK_PAGES = 50_000
PACK_SECONDS = 30

_PACK = pa.schema(
    {
        "cache_name": pa.string(),
        "as_of_date": pa.date32(),
        "fetch_started": pa.int64(),
        "checksum": pa.binary(),
        "body_id": pa.string(),
        "html": pa.string(),
    }
)


class PackWriter:
    """Buffers the pages of one fetch and writes them to the cache from within a Spark task."""

    def __init__(self, dir_uri: str):
        self._folder_uri = dir_uri
        self._fetch_started = time.time_ns()
        self._rows = []

    def add(self, request: Mapping, html: str) -> dict:
        """Buffer the page fetched for a request, and return its `checksum` and `body_id`."""
        if not self._rows:
            self._name, self._opened = uuid.uuid4().hex, time.monotonic()
            self._body_ids, self._size = {}, 0
        content = html.encode()
        checksum = hashlib.sha256(content).digest()
        row = {name: request[name] for name in CACHE_KEY}
        if checksum not in self._body_ids:
            self._body_ids[checksum] = f"{len(self._body_ids):x}-{self._name}"
            self._size += len(content)
            row["html"] = html
        body_ref = {"checksum": checksum, "body_id": self._body_ids[checksum]}
        self._rows.append({**row, **body_ref, "fetch_started": self._fetch_started})
        return body_ref

    def is_due(self) -> bool:
        """Return whether the buffered pack is large or old enough to flush."""
        return bool(self._rows) and (
            self._size >= PACK_BYTES
            or len(self._rows) >= PACK_PAGES
            or time.monotonic() - self._opened >= PACK_SECONDS
        )

    def flush(self) -> None:
        """Write any buffered pages to a pack file."""
        if self._rows:
            buffer = io.BytesIO()
            pq.write_table(
                pa.Table.from_pylist(self._rows, _PACK), buffer, compression="zstd"
            )
            SharedFileStore(self._folder_uri).write(
                f"{self._name}.parquet", buffer.getvalue()
            )
            self._rows = []


class PageCache:
    """Page cache for the given days. Packs are stored by fetch date range in `root`/FIRST_LAST/."""

    def __init__(self, spark: SparkSession, root: str, days: Sequence[date]):
        self._folder = HadoopDirectory(spark, root)
        self._days = list(days)
        self._first = str(min(days, default=""))
        self._last = str(max(days, default=""))

    def writer(self) -> PackWriter:
        """Create a writer for the tasks of a new fetch. Its pages supersede existing entries."""
        return PackWriter(f"{self._folder.uri}/{self._first}_{self._last}")

    def entries(self) -> DataFrame:
        """Return the latest `checksum` and `body_id` per cached page, without reading bodies."""
        entries = self._packs().where(col("as_of_date").isin(self._days))
        latest = last_per_key(entries, CACHE_KEY, ["fetch_started", "body_id"])
        return latest.select(*CACHE_KEY, "checksum", "body_id")

    def bodies(self) -> DataFrame:
        """Return the `html` for each `body_id`."""
        return self._packs().where(isnotnull("html")).select("body_id", "html")

    def _packs(self) -> DataFrame:
        date_ranges = (name.partition("_") for name in self._folder.names("*_*"))
        paths = [
            f"{self._folder.path}/{first}_{last}"
            for first, _, last in date_ranges
            if first <= self._last and last >= self._first
        ]
        spark = self._folder.spark
        schema = from_arrow_schema(_PACK)
        if not paths:
            return create_local_df(spark, [], schema.toDDL())
        return spark.read.schema(schema).parquet(*paths)
