"""Data quality reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from wattledger.cleaning.queries import (
    brand_snapshot_clean,
    catalog_clean,
    staged_variants,
)
from wattledger.quality import gate, reconcile
from wattledger.quality.cell_types import NUMERIC_COLUMNS, cell_type_report
from wattledger.quality.integrity import integrity_report, uniqueness_report
from wattledger.quality.quarantine import quarantine_lines
from wattledger.runtime import materialize, repartition_if_needed
from wattledger.sources.tables import read_table
from wattledger.warehouse.dimensions import with_dimension_keys
from wattledger.warehouse.schema import EXPORTED_TABLES, PRICE_CHANGE_QUARANTINE
from wattledger.warehouse.staging import set_aside_unreadable_dates
from wattledger.warehouse.store import Warehouse


def catalog_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven catalog checks for each day and flag the one that blocks its load."""
    dates_df = (
        read_table(spark, data_dir, "tracker_feed").select("as_of_date").distinct()
    )
    return _log_check_results(
        gate.catalog_checks(catalog_clean(spark, data_dir), dates_df)
    )


def price_change_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two price-change checks for each day in the price-change or tracker feed."""
    price_changes_df = read_table(spark, data_dir, "price_change_feed")
    tracker_df = read_table(spark, data_dir, "tracker_feed")
    dates_df = (
        price_changes_df.select("as_of_date")
        .union(tracker_df.select("as_of_date"))
        .distinct()
    )
    return _log_check_results(gate.price_change_checks(price_changes_df, dates_df))


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid catalog rows to a quarantine table and return their failure reasons."""
    tracker_df = read_table(spark, data_dir, "tracker_feed")
    quarantined_df = quarantine_lines(Warehouse.scratch(spark), tracker_df)
    return quarantined_df.select("line_id", "reason", "as_of_date", "dropped")


def price_change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write price-change rows with unparseable dates to a quarantine table and return them."""
    warehouse = Warehouse.scratch(spark)
    set_aside_unreadable_dates(
        warehouse, read_table(spark, data_dir, "price_change_feed")
    )
    return warehouse[PRICE_CHANGE_QUARANTINE].read()


def staging_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that parse cleanly, need lenient parsing or fail, per feed, day and column."""
    feeds = {
        name: repartition_if_needed(read_table(spark, data_dir, name))
        for name in NUMERIC_COLUMNS
    }
    return cell_type_report(feeds)


def fact_key_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows that a fact load would skip due to a missing vehicle or brand key."""
    dimensions = (
        read_table(spark, data_dir, name) for name in ("dim_vehicle", "dim_brand")
    )
    return (
        with_dimension_keys(catalog_clean(spark, data_dir), *dimensions)
        .select(
            "line_id",
            "as_of_date",
            "natural_key",
            isnull("vehicle_key").alias("vehicle_missing"),
            isnull("brand_key").alias("brand_missing"),
        )
        .filter("vehicle_missing OR brand_missing")
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit exported tables' referential integrity, accepted values and keys, one row per rule."""
    return integrity_report(
        *(read_table(spark, data_dir, spec.name) for spec in EXPORTED_TABLES)
    )


def warehouse_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the surrogate and natural keys of each exported table are unique."""
    tables = {spec: read_table(spark, data_dir, spec.name) for spec in EXPORTED_TABLES}
    return uniqueness_report(tables)


def brand_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site-reported brand metrics with those recomputed from the same day's catalog."""
    reported_df = brand_snapshot_clean(spark, data_dir)
    return reconcile.reconcile_brands(reported_df, catalog_clean(spark, data_dir))


def spec_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog specifications that match no variant on the vehicle's page."""
    catalog_df = catalog_clean(spark, data_dir)
    return reconcile.find_spec_conflicts(catalog_df, staged_variants(spark, data_dir))


def price_change_vs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored price event with its vehicle's price band as of the change date."""
    events_df = read_table(spark, data_dir, "fact_price_change")
    snapshots_df = read_table(spark, data_dir, "fact_catalog_snapshot")
    return reconcile.reconcile_price_events(events_df, snapshots_df)


def _log_check_results(checks_df: DataFrame) -> DataFrame:
    """Log every check result and rejected day, then return the materialized report."""
    report_df = materialize(checks_df)
    gate.collect_rejections(report_df)
    return report_df
