"""Landing and staging queries that read Parquet tables and write to the session's scratch space."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower

from wattledger.analytics.queries import latest_catalog
from wattledger.analytics.resale import resale_values, get_latest_retention_rates
from wattledger.pages.candidates import page_candidates
from wattledger.pages.extraction import parse_pages, variant_rows
from wattledger.pages.queries import fetched_pages
from wattledger.runtime import (
    materialize,
    materialize_as_parquet,
    run_concurrently,
    new_scratch_path,
)
from wattledger.sources import feeds, landing
from wattledger.sources.recording import MORNING_OFFSET, RecordedSite
from wattledger.sources.tables import read_table
from wattledger.warehouse import manifest, schema
from wattledger.warehouse.staging import stage_feed, stage_variants, get_staging_table
from wattledger.warehouse.store import Warehouse, collect_partition_values

# The id of the first run in a new warehouse.
_RUN_ID = 1
# (time of day, force refresh) for each of the three daily fetch runs.
FETCH_RUNS = (
    (MORNING_OFFSET, False),
    (timedelta(hours=12), False),
    (timedelta(hours=18), True),
)


def create_recorded_site(spark: SparkSession, data_dir: str) -> RecordedSite:
    """Create a source that replays each morning's recorded responses, with an empty page cache."""
    responses = read_table(spark, data_dir, "site_responses")
    return RecordedSite(
        spark, new_scratch_path(spark, "page-cache"), responses=responses
    )


def detail_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every listed car's page three times a day, and return the result of each attempt.

    The morning run populates the day's cache, the noon run reuses it and retries only failed
    requests, and the evening run forces a full refresh.
    """
    lines = read_table(spark, data_dir, "tracker_feed")
    site = create_recorded_site(spark, data_dir)
    days = collect_partition_values(lines, "as_of_date")
    candidates = materialize_as_parquet(page_candidates(lines).drop("natural_key"))
    runs = (
        replace(site, time_of_day=time_of_day)
        .pages(days, lambda: candidates, force, with_html=False)
        .withColumn("run_no", lit(run_no))
        for run_no, (time_of_day, force) in enumerate(FETCH_RUNS, start=1)
    )
    return reduce(DataFrame.union, runs).select(
        "run_no",
        col("page_id").alias("line_id"),
        "as_of_date",
        col("url").alias("detail_url"),
        "status",
        "error",
        lower(F.hex("checksum")).alias("page_sha256"),
    )


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all downloads in per-day directories, and flag those skipped as unchanged."""
    zone = landing.LandingZone(spark, new_scratch_path(spark, "landing"))
    return zone.land_history(read_table(spark, data_dir, "feed_downloads")).select(
        "download_id",
        concat_ws("/", "dataset", "as_of_date", "filename").alias("path"),
        "checksum_sha256",
        "row_count",
        "skipped",
        "is_current",
    )


def file_manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all downloads into a manifest, and count the duplicate downloads per file."""
    warehouse = Warehouse.scratch(spark, schema.MANIFEST)
    table = warehouse[schema.MANIFEST]
    downloads = read_table(spark, data_dir, "feed_downloads")
    files = materialize(landing.add_download_metadata(downloads).drop("content"))
    existing = table.read()
    counts, _ = run_concurrently(
        spark,
        [
            lambda: manifest.count_duplicate_downloads(
                files, existing, landing.DOWNLOAD_ORDER
            ),
            lambda: manifest.upsert_manifest(warehouse, files, landing.DOWNLOAD_ORDER),
        ],
    )
    return table.read().drop("processed_at").join(counts, "filename")


def tracker_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the price-list files and stage their records, regardless of header spelling."""
    return _land_and_stage(spark, data_dir, feeds.TRACKER)


def price_change_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the price-change files and stage every record with its source lineage."""
    return _land_and_stage(spark, data_dir, feeds.PRICE_CHANGES)


def brand_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the car and bike brand files and stage them in one table, tagged by vehicle kind."""
    return _land_and_stage(spark, data_dir, feeds.BRANDS)


def tax_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the provincial tax files and stage their records, with `verified` as a boolean."""
    return _land_and_stage(spark, data_dir, feeds.TAX).drop("verified_cell")


def variant_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every variant parsed from the pages with its raw JSON, for audit and replay."""
    warehouse = Warehouse.scratch(spark, schema.STAGING_VARIANTS)
    variants = variant_rows(parse_pages(fetched_pages(spark, data_dir)))
    staged = stage_variants(
        warehouse, variants.withColumn("run_id", lit(_RUN_ID)), [_RUN_ID]
    )
    columns = ("kind", "brand", "model", "detail_url", "variant_name")
    return staged.select("page_id", "position", "as_of_date", *columns, "raw_json")


def resale_value_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current model's resale value by age from its brand's retention rates."""
    files, lines = _land_feed(spark, data_dir, feeds.RESALE)
    timestamped = lines.join(files.select("download_id", "fetched_at"), "download_id")
    rates = get_latest_retention_rates(
        timestamped, ["as_of_date", *landing.DOWNLOAD_ORDER, "record_no"]
    )
    return resale_values(latest_catalog(spark, data_dir), rates)


def _land_feed(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> tuple[DataFrame, DataFrame]:
    """Land the latest download of each file in a feed, and return the files and their records."""
    zone = landing.LandingZone(spark, new_scratch_path(spark, "landing"))
    feed_filter = col("dataset").isin(*feed.datasets)
    downloads = read_table(spark, data_dir, "feed_downloads").filter(feed_filter)
    files = zone.land(landing.get_latest_downloads(downloads))
    return files, feeds.read_feed(zone, feed, files)


def _land_and_stage(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark, get_staging_table(feed))
    lines = _land_feed(spark, data_dir, feed)[1].withColumn("run_id", lit(_RUN_ID))
    return stage_feed(warehouse, feed, lines, [_RUN_ID]).drop(
        "line_id", "run_id", "loaded_at"
    )
