"""Cleaning jobs that run against a directory of Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wattledger.cleaning.brands import clean_brand_snapshots, with_brand_kind
from wattledger.cleaning.catalog import clean_catalog
from wattledger.cleaning.price_changes import (
    clean_price_changes,
    deduplicate_lines,
    has_missing_date,
    has_invalid_date,
)
from wattledger.cleaning.tax import clean_tax_lines
from wattledger.cleaning.variants import (
    clean_variants,
    enrich_catalog,
    with_value_measures,
)
from wattledger.runtime import (
    materialize_as_parquet,
    run_concurrently,
    repartition_if_needed,
)
from wattledger.sources.tables import read_table
from wattledger.warehouse.staging import set_aside_unreadable_dates
from wattledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_LINE_KEY_COLUMNS = ("line_id", "as_of_date", "natural_key")


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price list into typed catalog rows with natural keys and mid prices."""
    return clean_catalog(
        repartition_if_needed(read_table(spark, data_dir, "tracker_feed"))
    )


def staged_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the variants staged by previous runs."""
    return clean_variants(read_table(spark, data_dir, "staged_variants"))


def enriched_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the catalog with staged variant specifications and all derived measures."""
    catalog = catalog_clean(spark, data_dir)
    variants = staged_variants(spark, data_dir)
    return with_value_measures(enrich_catalog(catalog, variants, "record_id"))


def catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's specifications from its detail page, falling back to the feed."""
    return enriched_catalog(spark, data_dir).select(
        *_LINE_KEY_COLUMNS,
        "spec_source",
        "detail_url",
        "body_type",
        "battery_kwh",
        "range_km",
        "range_cycle",
        "motor_kw",
        "dc_charge_kw",
        "seating",
    )


def catalog_value_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's estimated WLTP range and its price per kilometre and per kWh."""
    return enriched_catalog(spark, data_dir).select(
        *_LINE_KEY_COLUMNS,
        "price_mid_npr",
        "battery_kwh",
        "range_km",
        "range_cycle",
        "range_km_wltp_est",
        "npr_per_km",
        "npr_per_kwh",
    )


def price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed price events without deduplicating the feed."""
    return clean_price_changes(
        repartition_if_needed(read_table(spark, data_dir, "price_change_feed"))
    )


def price_change_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed event per distinct feed row, with a key that is stable across deliveries.

    Rows with a missing date are dropped and their count is logged. Rows with an unparseable date
    are quarantined.
    """
    feed = read_table(spark, data_dir, "price_change_feed")
    warehouse = Warehouse.scratch(spark)
    rejected = materialize_as_parquet(
        feed.filter(has_missing_date() | has_invalid_date())
    )
    missing_date_ids = rejected.filter(has_missing_date()).select("line_id").distinct()
    num_dropped, _ = run_concurrently(
        spark,
        [
            missing_date_ids.count,
            lambda: set_aside_unreadable_dates(warehouse, rejected),
        ],
    )
    log.info(
        "Dropped %d undated lines; unreadable ones are under %s",
        num_dropped,
        warehouse.root,
    )
    return clean_price_changes(deduplicate_lines(feed))


def brand_snapshot_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source site's car and bike brand statistics into one typed DataFrame."""
    return clean_brand_snapshots(
        with_brand_kind(read_table(spark, data_dir, "brand_feed"))
    )


def tax_band_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tax feed into typed rows, dropping those with an incomplete band key."""
    return clean_tax_lines(read_table(spark, data_dir, "tax_feed"))
