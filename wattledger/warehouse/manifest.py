"""The manifest of processed files, keyed by filename."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from wattledger.operators.merge import upsert
from wattledger.operators.ordering import with_previous
from wattledger.warehouse.schema import MANIFEST
from wattledger.warehouse.store import Warehouse, now


def upsert_manifest(
    warehouse: Warehouse, files: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert each filename with its first dataset and latest metadata, ordered by `order_by`."""
    sort_key = struct(*order_by)
    metadata_cols = ("checksum_sha256", "row_count", "as_of_date")
    entries = files.groupBy("filename").agg(
        min_by("dataset", sort_key).alias("dataset"),
        *(max_by(name, sort_key).alias(name) for name in metadata_cols),
    )
    table = warehouse[MANIFEST]
    updates = entries.withColumn("processed_at", now())
    table.replace(upsert(table.read(), updates, ["filename"], keep=["dataset"]))


def filter_already_processed(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the files whose name and checksum are already in the manifest."""
    return files.join(manifest, ["filename", "checksum_sha256"], "left_semi")


def count_duplicate_downloads(
    files: DataFrame, manifest: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Count the `downloads` per filename, and how many were `already_processed` on arrival.

    `manifest` must be the state before the first of these downloads.
    """
    downloads = with_previous(
        files, "before", "checksum_sha256", order_by, ["filename"]
    )
    checksum = col("checksum_sha256")
    file_stats = downloads.groupBy("filename").agg(
        count("*").alias("downloads"),
        count_if(checksum == col("before")).alias("repeats"),
        F.max(when(isnull("before"), checksum)).alias("first_checksum"),
    )
    first_in_manifest = checksum.eqNullSafe(col("first_checksum")).cast("int")
    return file_stats.join(manifest, "filename", "left").select(
        "filename",
        "downloads",
        (col("repeats") + first_in_manifest).alias("already_processed"),
    )
