"""Dimension loads and surrogate key lookups.

A load may cover many days. It first reduces its input to one row per dimension member, with the
same result as applying the rows in feed order. Loads are idempotent: reruns change no key or value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from wattledger.cleaning.tax import current_tax_bands
from wattledger.functions.aggregates import last_non_null
from wattledger.functions.dates import calendar_attributes
from wattledger.operators.dedupe import first_per_key
from wattledger.operators.joins import lookup
from wattledger.operators.merge import find_new_rows, upsert
from wattledger.runtime import create_local_df
from wattledger.settings import KIND_LABELS, SOURCE_SYSTEM
from wattledger.warehouse import schema
from wattledger.warehouse.store import Warehouse, now

BRAND_KEY = ["kind_code", "brand_name"]
FEED_ORDER = ["as_of_date", "line_id"]


def load_kinds(warehouse: Warehouse) -> None:
    """Insert any missing vehicle kinds."""
    table = warehouse[schema.VEHICLE_KINDS]
    rows = [
        {"kind_code": code, "kind_label": label} for code, label in KIND_LABELS.items()
    ]
    kinds = create_local_df(warehouse.spark, rows, table.spec.columns)
    table.append(find_new_rows(table.read(), kinds, ["kind_code"]).coalesce(1))


def load_dates(
    warehouse: Warehouse, days: DataFrame, events: DataFrame | None = None
) -> None:
    """Insert any missing dates from `days.as_of_date` and `events.change_date`."""
    table = warehouse[schema.DATES]
    dates = days.select(col("as_of_date").alias("full_date"))
    if events is not None:
        dates = dates.union(events.select("change_date"))
    new_dates = find_new_rows(table.read(), dates.distinct(), ["full_date"])
    table.append(new_dates.withColumns(calendar_attributes("full_date")))


def load_brands(
    warehouse: Warehouse, catalog: DataFrame, brand_snapshots: DataFrame | None = None
) -> None:
    """Upsert the brands from both feeds. An existing distributor is never overwritten with null."""
    source = catalog.select(
        *BRAND_KEY, *FEED_ORDER, lit(None).cast("string").alias("distributor")
    )
    if brand_snapshots is not None:
        source = source.union(brand_snapshots.select(*source.columns))
    brands = source.groupBy(*BRAND_KEY).agg(
        last_non_null("distributor", struct(*FEED_ORDER)).alias("distributor")
    )
    table = warehouse[schema.BRANDS]
    merged = upsert(
        table.read(),
        _with_audit_columns(brands),
        BRAND_KEY,
        keep=["source_system"],
        keep_if_null=["distributor"],
    )
    table.replace(merged)


def load_vehicles(
    warehouse: Warehouse, enriched: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert the listed vehicles as active, preserving `first_seen_date` and known page details."""
    sort_key = struct(*FEED_ORDER)
    name_cols = ["kind_code", "brand_name", "model_name"]
    detail_cols = ["detail_url", "body_type"]
    vehicles = (
        enriched.groupBy("natural_key")
        .agg(
            min_by(struct(*name_cols), sort_key).alias("names"),
            *(last_non_null(name, sort_key).alias(name) for name in detail_cols),
            F.min("as_of_date").alias("first_seen_date"),
            F.max("as_of_date").alias("last_seen_date"),
        )
        .select("*", "names.*", lit(True).alias("is_active"))
        .withColumn("inserted_by", lit(batch_id))
    )
    table = warehouse[schema.VEHICLES]
    merged = upsert(
        table.read(),
        _with_audit_columns(vehicles),
        ["natural_key"],
        keep=[*name_cols, "source_system", "first_seen_date", "inserted_by"],
        keep_if_null=detail_cols,
    )
    table.replace(merged)


def load_tax(warehouse: Warehouse, tax_lines: DataFrame) -> None:
    """Insert any missing provinces, then upsert their tax bands from the cleaned tax lines."""
    provinces = warehouse[schema.PROVINCES]
    bands = warehouse[schema.TAX_BANDS]
    province_names = tax_lines.select("province_name").distinct()
    provinces.append(find_new_rows(provinces.read(), province_names, ["province_name"]))
    incoming = lookup(current_tax_bands(tax_lines), provinces.read(), ["province_name"])
    bands.replace(upsert(bands.read(), incoming, bands.spec.grain))


def with_vehicle_key(df: DataFrame, vehicles: DataFrame, *extra_cols: str) -> DataFrame:
    """Look up `vehicle_key` and `extra_cols` by natural key; unmatched rows get nulls.

    If the dimension has duplicate natural keys, the oldest row is used to avoid join fan-out.
    """
    vehicle_keys = vehicles.select("natural_key", "vehicle_key", *extra_cols)
    deduplicated = first_per_key(vehicle_keys, ["natural_key"], ["vehicle_key"])
    return lookup(df, deduplicated, ["natural_key"], large=True)


def with_dimension_keys(
    catalog: DataFrame, vehicles: DataFrame, brands: DataFrame
) -> DataFrame:
    """Add each catalog row's `vehicle_key` and `brand_key`; null where a lookup fails."""
    brand_keys = brands.groupBy(*BRAND_KEY).agg(F.min("brand_key").alias("brand_key"))
    return lookup(with_vehicle_key(catalog, vehicles), brand_keys, BRAND_KEY)


def _with_audit_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"source_system": lit(SOURCE_SYSTEM), "updated_at": now()})
