"""Standalone loads that run against a directory of Parquet tables.

Each imports the exported tables it modifies into a new warehouse in the session's shared directory,
loads all days of the feeds without a quality gate, and reads the result back from that warehouse.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wattledger.cleaning import queries as cleaned
from wattledger.cleaning.price_changes import EVENT_VALUE_COLUMNS
from wattledger.cleaning.variants import with_value_measures, with_feed_only_specs
from wattledger.quality import gate
from wattledger.runtime import create_local_df, materialize_as_parquet, run_concurrently
from wattledger.sources.tables import read_table
from wattledger.warehouse import dimensions, maintenance, price_events, schema, setup
from wattledger.warehouse.constraints import KeyViolationError
from wattledger.warehouse.snapshots import (
    build_snapshot_rows,
    load_snapshots,
    load_variant_specs,
)
from wattledger.warehouse.store import Warehouse, now, collect_partition_values
from wattledger.warehouse.table import TableSpec

log = logging.getLogger(__name__)

# More conservative than the default factors for the two most lenient test cycles.
REVISED_CYCLE_FACTORS = {
    "WLTP": "1",
    "CLTC": "0.80",
    "NEDC": "0.75",
    "MIDC": "0.88",
    "ARA": "0.90",
}

_WRITE_REPORT_COLUMNS = """as_of_date date, offered bigint, missing_date bigint, missing_brand bigint,
    missing_vehicle bigint, repeated_keys bigint, accepted boolean, fact_rows bigint"""


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a warehouse from the export, reinitialise it, and return row counts per table."""
    warehouse = Warehouse.scratch(spark)
    setup.initialise(warehouse, export_dir=data_dir)
    setup.initialise(warehouse)
    tables = {spec.name: warehouse[spec].read() for spec in schema.CORE_TABLES}
    return setup.row_counts(tables, "table_name")


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after adding feed and event dates, flagging inserts as `is_new`."""
    warehouse = Warehouse.scratch(spark, schema.DATES)
    facts = (
        read_table(spark, data_dir, s.name)
        for s in (schema.SNAPSHOTS, schema.PRICE_EVENTS)
    )
    dimensions.load_dates(warehouse, *facts)
    existing = (
        warehouse[schema.DATES].read().select("date_key", lit(False).alias("is_new"))
    )
    tracker = read_table(spark, data_dir, "tracker_feed")
    dimensions.load_dates(warehouse, tracker, cleaned.price_events(spark, data_dir))
    return (
        warehouse[schema.DATES]
        .read()
        .join(existing, "date_key", "left")
        .fillna({"is_new": True})
    )


def dim_brand_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand dimension after an upsert from the catalog and brand snapshots."""
    warehouse = _create_warehouse_with_table(spark, data_dir, schema.BRANDS)
    changes = _ChangeTracker(warehouse, schema.BRANDS, "updated_at")
    feeds = cleaned.catalog_clean(spark, data_dir), cleaned.brand_snapshot_clean(
        spark, data_dir
    )
    dimensions.load_brands(warehouse, *feeds)
    return changes.read().select(
        "kind_code", "brand_name", "brand_key", "distributor", "action"
    )


def dim_vehicle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle dimension after an upsert from the enriched catalog."""
    warehouse = _create_warehouse_with_table(spark, data_dir, schema.VEHICLES)
    changes = _ChangeTracker(warehouse, schema.VEHICLES, "updated_at")
    dimensions.load_vehicles(warehouse, cleaned.enriched_catalog(spark, data_dir))
    attribute_cols = (
        "kind_code",
        "brand_name",
        "model_name",
        "detail_url",
        "body_type",
    )
    status_cols = ("is_active", "first_seen_date", "last_seen_date")
    return changes.read().select(
        "natural_key", "vehicle_key", *attribute_cols, *status_cols, "action"
    )


def dim_tax_band_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tax feed and return each province's tax bands with their latest values."""
    warehouse = Warehouse.scratch(spark, schema.PROVINCES, schema.TAX_BANDS)
    dimensions.load_tax(warehouse, cleaned.tax_band_clean(spark, data_dir))
    bands = warehouse[schema.TAX_BANDS].read()
    provinces = warehouse[schema.PROVINCES].read()
    keys = ("province_name", "vehicle_type", "band", "province_key", "tax_band_key")
    return bands.join(provinces, "province_key").select(
        *keys, "annual_tax_npr", "verified"
    )


def catalog_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched catalog using exported dimension keys and return the snapshot fact."""
    warehouse = _create_warehouse_with_table(spark, data_dir, schema.SNAPSHOTS)
    changes = _ChangeTracker(warehouse, schema.SNAPSHOTS, "loaded_at")
    catalog = cleaned.enriched_catalog(spark, data_dir)
    load_snapshots(
        warehouse,
        catalog.withColumn("run_id", _next_run_id(spark, data_dir, schema.SNAPSHOTS)),
        read_table(spark, data_dir, "dim_vehicle"),
        read_table(spark, data_dir, "dim_brand"),
    )
    fact = changes.read()
    value_cols = fact.drop(
        "snapshot_key", "as_of_date", "vehicle_key", "run_id", "loaded_at"
    ).columns
    return fact.select("as_of_date", "vehicle_key", *value_cols)


def key_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog as is, one write per day, and report any key constraint violations.

    Only days that pass the quality gate are loaded into the dimensions, so the other days may
    violate foreign keys.
    """
    warehouse = Warehouse.scratch(spark)
    setup.initialise(warehouse, export_dir=data_dir)
    days = read_table(spark, data_dir, "tracker_feed").select("as_of_date").distinct()
    catalog = materialize_as_parquet(
        with_feed_only_specs(cleaned.catalog_clean(spark, data_dir))
    )
    rejected_days = list(gate.collect_rejections(gate.catalog_checks(catalog, days)))
    valid_catalog = catalog.filter(~col("as_of_date").isin(rejected_days))
    loaders = (dimensions.load_dates, dimensions.load_brands, dimensions.load_vehicles)
    run_concurrently(
        spark, [partial(load, warehouse, valid_catalog) for load in loaders]
    )

    fact, reports = warehouse[schema.SNAPSHOTS], []
    snapshots = build_snapshot_rows(warehouse, with_value_measures(catalog))
    snapshots = materialize_as_parquet(snapshots.hint("rebalance", "as_of_date"))
    input_counts = dict(snapshots.groupBy("as_of_date").count().collect())
    fact_rows = fact.read().count()
    for day in collect_partition_values(days, "as_of_date"):
        report = {
            "as_of_date": day,
            "offered": input_counts.get(day, 0),
            "accepted": True,
        }
        try:
            fact.append(snapshots.filter(col("as_of_date") == day))
            fact_rows += report["offered"]
        except KeyViolationError as error:
            log.warning("%s: %s", day, error)
            report |= {
                f"missing_{key.removesuffix('_key')}": n
                for key, n in error.missing.items()
            }
            report |= {
                "repeated_keys": error.repeated.get(fact.spec.grain),
                "accepted": False,
            }
        reports.append(report | {"fact_rows": fact_rows})
    return create_local_df(spark, reports, _WRITE_REPORT_COLUMNS).fillna(0)


def variant_spec_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant fact after upserting the staged variants by vehicle, name and date."""
    warehouse = Warehouse.scratch(spark, schema.VARIANT_SPECS)
    vehicles = read_table(spark, data_dir, "dim_vehicle")
    load_variant_specs(
        warehouse, cleaned.staged_variants(spark, data_dir), vehicles, ["record_id"]
    )
    return (
        warehouse[schema.VARIANT_SPECS]
        .read()
        .drop("variant_spec_key", "run_id", "loaded_at")
    )


def price_change_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-event fact after loading each delivery's events past the watermark."""
    return _load_price_events(spark, data_dir, full_reload=False)


def price_change_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-event fact after loading every distinct event, ignoring the watermark."""
    return _load_price_events(spark, data_dir, full_reload=True)


def price_change_cursor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery would advance the watermark and how many events it would load."""
    days = read_table(spark, data_dir, "price_change_feed").select("as_of_date")
    existing = read_table(spark, data_dir, "fact_price_change")
    return price_events.build_watermark_log(
        days, cleaned.price_events(spark, data_dir), existing
    )


def late_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving events that only a full reload would add, with their delay."""
    existing = read_table(spark, data_dir, "fact_price_change")
    return price_events.find_late_events(
        cleaned.price_events(spark, data_dir), existing
    )


def delisted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate and return the vehicles that are no longer in the catalog."""
    snapshots = read_table(spark, data_dir, "fact_catalog_snapshot")
    return maintenance.delist_vehicles(
        _create_warehouse_with_table(spark, data_dir, schema.VEHICLES), snapshots
    )


def range_estimate_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all snapshots with `REVISED_CYCLE_FACTORS` and return the changed rows."""
    warehouse = _create_warehouse_with_table(spark, data_dir, schema.SNAPSHOTS)
    return maintenance.restate_estimates(warehouse, REVISED_CYCLE_FACTORS)


def price_change_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill `vehicle_key` on orphaned events where possible and return the outcome for each."""
    vehicles = read_table(spark, data_dir, "dim_vehicle")
    return maintenance.relink_events(
        _create_warehouse_with_table(spark, data_dir, schema.PRICE_EVENTS), vehicles
    )


def read_events_with_delivery_date(warehouse: Warehouse) -> DataFrame:
    """Read the price events with their event key and delivery date (null for imported rows)."""
    keys = ("natural_event_key", "change_date", "date_key", "vehicle_key")
    return (
        warehouse[schema.PRICE_EVENTS]
        .read()
        .select(*keys, *EVENT_VALUE_COLUMNS, "delivered_on")
    )


class _ChangeTracker:
    """Detects rows inserted or updated since its creation, using surrogate keys and timestamps."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, timestamp_col: str):
        self._table = warehouse[spec]
        self._stamp = timestamp_col
        self._last_key = self._table.last_key
        self._since = now()

    def read(self) -> DataFrame:
        action = (
            when(col(self._table.spec.key) > self._last_key, "inserted")
            .when(col(self._stamp).between(self._since, now()), "updated")
            .otherwise("untouched")
        )
        return self._table.read().withColumn("action", action)


def _load_price_events(
    spark: SparkSession, data_dir: str, full_reload: bool
) -> DataFrame:
    warehouse = _create_warehouse_with_table(spark, data_dir, schema.PRICE_EVENTS)
    run_id = _next_run_id(spark, data_dir, schema.PRICE_EVENTS)
    events = cleaned.price_events(spark, data_dir).withColumn("run_id", run_id)
    vehicles = read_table(spark, data_dir, "dim_vehicle")
    price_events.load_events(warehouse, events, vehicles, full_reload)
    return read_events_with_delivery_date(warehouse)


def _create_warehouse_with_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, spec, schema.WATERMARKS)
    setup.import_tables(warehouse, data_dir, [spec])
    return warehouse


def _next_run_id(spark: SparkSession, data_dir: str, fact: TableSpec) -> Column:
    last_run_id = read_table(spark, data_dir, fact.name).agg(F.max("run_id")).scalar()
    return coalesce(last_run_id, lit(0)) + 1
