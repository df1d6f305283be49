"""Landing zone that stores raw downloaded files and their checksums under dataset/day/."""

import csv
import hashlib
import io
from collections.abc import Collection, Iterable, Iterator, Mapping
from datetime import date
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    max_by,
    sha2,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattledger.functions.csv_text import csv_row_count
from wattledger.operators.dedupe import last_per_key
from wattledger.operators.ordering import with_previous
from wattledger.runtime import (
    create_local_df,
    materialize,
    materialize_as_parquet,
    register_pickle_by_value,
)
from wattledger.sources.files import (
    CHECKSUM_SUFFIX,
    CHUNK_BYTES,
    SharedFileStore,
    sanitize_filename,
)
from wattledger.sources.folders import HadoopDirectory

register_pickle_by_value(__name__)

FILE_KEY = ["dataset", "as_of_date", "filename"]
DOWNLOAD_ORDER = ["fetched_at", "download_id"]

_LANDING_RESULT_SCHEMA = pa.schema(
    {
        "checksum_sha256": pa.string(),
        "written": pa.bool_(),
        "is_readable": pa.bool_(),
        "header": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "has_crlf": pa.bool_(),
    }
)
_MAX_CELL_LENGTH = 1 << 30
_CSV_DIALECT = {
    "multiLine": True,
    "encoding": "UTF-8",
    # An explicit line separator makes Spark preserve line breaks inside quoted fields.
    "lineSep": "\n",
    "escape": '"',
    # The default drops a NUL next to a quote. U+FFFF is a noncharacter, so text shouldn't have it.
    "charToEscapeQuoteEscaping": "\uffff",
}


def add_download_metadata(downloads: DataFrame) -> DataFrame:
    """Add each download's landing path, and the checksum and row count of its `content`."""
    return downloads.withColumns(
        {
            "location": _landing_path(),
            "checksum_sha256": sha2("content", 256),
            "row_count": csv_row_count(col("content").cast("string")),
        }
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest download of each file, ranking on metadata columns only."""
    latest_ids = last_per_key(downloads, FILE_KEY, DOWNLOAD_ORDER).select("download_id")
    return downloads.join(latest_ids, "download_id", "left_semi")


class LandingZone:
    """A directory of landed files, written and read by the executors."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = HadoopDirectory(spark, root)

    def land(self, downloads: DataFrame) -> DataFrame:
        """Eagerly land one download per file, and return its checksum, `header` and `row_count`.

        The bytes come from `content`, or are streamed from `uri` and decompressed if `compression`
        is set. A file is `written` unless it already exists with the same checksum and isn't
        `forced`.
        """
        files = downloads.withColumn("location", _landing_path())
        if "content" in files.columns:
            files = files.withColumn("content", col("content").cast("binary"))
        schema = StructType(
            [*files.drop("content").schema, *from_arrow_schema(_LANDING_RESULT_SCHEMA)]
        )
        return materialize_as_parquet(
            files.mapInArrow(partial(_land_batches, self._folder.uri), schema)
        )

    def land_history(self, downloads: DataFrame) -> DataFrame:
        """Land downloads that may repeat a file, as if they were processed sequentially.

        Returns one row per download, marked `skipped` if it would have been a no-op at that point.
        Only the latest download of each file, marked `is_current`, is actually written.
        """
        files = materialize(add_download_metadata(downloads).drop("content"))
        ordered = with_previous(
            files, "before", "checksum_sha256", DOWNLOAD_ORDER, ["location"]
        )
        root_uri = self._folder.uri
        stored_checksum_udf = arrow_udf(
            lambda paths: _read_stored_checksums(root_uri, paths), "string"
        )
        first_location = when(isnull("before"), col("location"))
        previous_checksum = coalesce("before", stored_checksum_udf(first_location))
        skipped = ~col("forced") & previous_checksum.eqNullSafe(col("checksum_sha256"))
        # Materialize before writing any file, so a recomputed task can't read the new checksums.
        history = materialize(ordered.withColumn("skipped", skipped).drop("before"))

        current = history.groupBy("location").agg(
            max_by("download_id", struct(*DOWNLOAD_ORDER)).alias("download_id"),
            bool_or(~col("skipped")).alias("forced"),
        )
        landed = self.land(downloads.drop("forced").join(current, "download_id"))
        result = history.join(
            landed.select("download_id", "written"), "download_id", "left"
        )
        return result.withColumn("is_current", isnotnull("written")).drop("written")

    def records(
        self,
        datasets: Iterable[str],
        num_columns: int,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the datasets' CSV records, optionally restricted to `days`.

        Each row has the first `num_columns` fields as `cells`, the file's `location`, and a
        `record_no` that is 0 for the header. Each file is read by a single task, because quoted
        line breaks make it unsplittable. A record that ends in CRLF keeps the CR in its last cell,
        unless that cell is quoted.
        """
        requested_days = None if days is None else {str(day) for day in days}
        paths = [
            f"{self._folder.path}/{dataset}/{day}"
            for dataset in datasets
            for day in self._folder.names(f"{dataset}/*")
            if requested_days is None or day in requested_days
        ]
        spark = self._folder.spark
        if not paths:
            return create_local_df(
                spark, [], "location string, cells array<string>, record_no bigint"
            )
        column_names = [f"cell_{index}" for index in range(max(num_columns, 2))]
        reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
        row_number_udf = arrow_udf(
            _consecutive_row_numbers, "bigint"
        ).asNondeterministic()
        return (
            reader.csv(paths, **_CSV_DIALECT)
            .where(~col("_metadata.file_name").endswith(CHECKSUM_SUFFIX))
            .where(~col(column_names[0]).eqNullSafe("\r") | isnotnull(column_names[1]))
            .select(
                substring_index("_metadata.file_path", "/", -3), array(*column_names)
            )
            .toDF("location", "cells")
            .withColumn("record_no", row_number_udf(xxhash64("location")))
        )


def _landing_path() -> Column:
    parts = (
        sanitize_filename(col("dataset")),
        "as_of_date",
        sanitize_filename(col("filename")),
    )
    return concat_ws("/", *parts)


def _consecutive_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number rows from 0 within each run of equal values, to avoid sorting a file's records."""
    previous, offset = None, 0
    for values in (batch.to_numpy() for batch in batches):
        row_numbers = np.arange(len(values))
        is_run_start = np.append(values[0] != previous, values[1:] != values[:-1])
        row_numbers -= np.maximum.accumulate(
            np.where(is_run_start, row_numbers, -offset)
        )
        previous, offset = values[-1], row_numbers[-1] + 1
        yield pa.array(row_numbers)


def _read_stored_checksum(store: SharedFileStore, location: str) -> str | None:
    content = store.read(location + CHECKSUM_SUFFIX)
    return content.decode(errors="replace").strip() if content else None


def _read_stored_checksums(root_uri: str, locations: pa.Array) -> pa.Array:
    store = SharedFileStore(root_uri)
    checksums = [
        path and _read_stored_checksum(store, path) for path in locations.to_pylist()
    ]
    return pa.array(checksums, pa.string())


def _land_batches(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = SharedFileStore(root_uri)
    for batch in batches:
        landed = [
            row | _land_file(store, row) | _extract_csv_metadata(row)
            for row in batch.to_pylist()
        ]
        metadata_fields = [field for field in batch.schema if field.name != "content"]
        yield pa.RecordBatch.from_pylist(
            landed, pa.schema([*metadata_fields, *_LANDING_RESULT_SCHEMA])
        )


def _open(download: Mapping[str, Any]) -> BinaryIO:
    if "content" in download:
        return io.BytesIO(download["content"])
    dir_uri, _, name = download["uri"].rpartition("/")
    stream = SharedFileStore(dir_uri).open(unquote(name))
    compression = download.get("compression")
    return pa.CompressedInputStream(stream, compression) if compression else stream


def _land_file(store: SharedFileStore, download: Mapping[str, Any]) -> dict[str, Any]:
    location = download["location"]
    digest = hashlib.sha256()
    with _open(download) as source:
        while chunk := source.read(CHUNK_BYTES):
            digest.update(chunk)
    checksum = digest.hexdigest()
    stored_checksum = _read_stored_checksum(store, location)
    should_write = download["forced"] or checksum != stored_checksum
    if should_write:
        if stored_checksum:
            # Invalidate the old checksum first, so a task failure mid-write can't leave it stale.
            store.write(location + CHECKSUM_SUFFIX, b"")
        with _open(download) as source:
            store.copy(location, source)
        store.write(location + CHECKSUM_SUFFIX, f"{checksum}\n".encode())
    return {"checksum_sha256": checksum, "written": should_write}


def _extract_csv_metadata(download: Mapping[str, Any]) -> dict[str, Any]:
    """Return a file's header, row count and CRLF flag, or mark it unreadable if not UTF-8 CSV."""
    csv.field_size_limit(_MAX_CELL_LENGTH)
    header, row_count, has_crlf, last_line = [], 0, False, ""
    with io.TextIOWrapper(_open(download), "utf-8-sig", newline="") as text:
        lines = ((last_line := line) for line in text)
        try:
            for record in csv.reader(lines):
                header, row_count = header or record, row_count + bool(
                    header and record
                )
                has_crlf = has_crlf or last_line.endswith("\r\n")
        except (UnicodeDecodeError, csv.Error):
            return {"is_readable": False}
    return {
        "is_readable": True,
        "header": header,
        "row_count": row_count,
        "has_crlf": has_crlf,
    }
