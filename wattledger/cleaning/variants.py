"""Clean detail-page variants and use them to enrich the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from wattledger.functions.aggregates import first_non_null
from wattledger.functions.keys import natural_key, vehicle_names
from wattledger.functions.measures import (
    CycleFactors,
    price_per_km,
    unit_price,
    wltp_estimate,
)
from wattledger.functions.text import all_non_blank, clean_text
from wattledger.operators.joins import lookup
from wattledger.settings import CYCLE_FACTORS, UNNAMED_VARIANT

VEHICLE_DAY_KEY = ["as_of_date", "natural_key"]

# Specification columns provided by both the price list and the detail pages.
SHARED_SPECS = ("battery_kwh", "range_km", "motor_kw")


def clean_variants(
    variants: DataFrame, factors: CycleFactors = CYCLE_FACTORS
) -> DataFrame:
    """Clean variant text columns and add a natural key and an estimated WLTP range.

    Rows with a blank kind, brand or model are dropped.
    """
    text_columns = ("detail_url", "range_cycle", "body_type", "drivetrain")
    cleaned = variants.withColumns(
        {
            **{name: clean_text(name) for name in text_columns},
            "natural_key": natural_key(**vehicle_names()),
            "variant_name": coalesce(clean_text("variant_name"), lit(UNNAMED_VARIANT)),
        }
    )
    valid = cleaned.filter(all_non_blank("kind", "brand", "model"))
    return valid.withColumn("range_km_wltp_est", wltp_estimate(factors))


def aggregate_variants(variants: DataFrame, order_by: str) -> DataFrame:
    """Aggregate cleaned variants into one `page` struct per vehicle and date.

    Battery and range take the maximum across variants, since those are the advertised figures.
    The test cycle should match that range, and falls back to another variant's only if missing.
    For the remaining fields, variants take precedence in `order_by` order.
    """
    sort_key = col(order_by)
    has_range_and_cycle = isnotnull("range_km") & isnotnull("range_cycle")
    longest_range = F.min(
        when(
            has_range_and_cycle,
            struct(-col("range_km"), order_by, "range_km", "range_cycle"),
        )
    )
    cycle = when(
        longest_range["range_km"] == F.max("range_km"), longest_range["range_cycle"]
    )
    page_specs = struct(
        min_by("detail_url", sort_key).alias("detail_url"),
        min_by("body_type", sort_key).alias("body_type"),
        F.max("battery_kwh").alias("battery_kwh"),
        F.max("range_km").alias("range_km"),
        coalesce(cycle, first_non_null("range_cycle", sort_key)).alias("range_cycle"),
        *(
            first_non_null(name, sort_key).alias(name)
            for name in ("motor_kw", "dc_charge_kw", "seating")
        ),
    )
    return variants.groupBy(*VEHICLE_DAY_KEY).agg(page_specs.alias("page"))


def enrich_catalog(catalog: DataFrame, variants: DataFrame, order_by: str) -> DataFrame:
    """Join cleaned variant specifications to the catalog, preferring them over feed values."""
    page_only_columns = (
        "detail_url",
        "body_type",
        "range_cycle",
        "dc_charge_kw",
        "seating",
    )
    return (
        lookup(
            catalog, aggregate_variants(variants, order_by), VEHICLE_DAY_KEY, large=True
        )
        .withColumns(
            {
                "spec_source": when(isnull("page"), "csv").otherwise("detail"),
                **{name: col(f"page.{name}") for name in page_only_columns},
                **{name: coalesce(f"page.{name}", name) for name in SHARED_SPECS},
            }
        )
        .drop("page")
    )


def with_feed_only_specs(catalog: DataFrame) -> DataFrame:
    """Mark rows as feed-sourced and add the null detail columns needed for measures and loading."""
    null_cols = dict.fromkeys(
        ("detail_url", "body_type", "range_cycle"), lit(None).cast("string")
    )
    return catalog.withColumns({"spec_source": lit("csv"), **null_cols})


def with_value_measures(
    enriched: DataFrame, factors: CycleFactors = CYCLE_FACTORS
) -> DataFrame:
    """Add the WLTP estimate and the prices per kilometre and per kilowatt-hour."""
    return enriched.withColumn("range_km_wltp_est", wltp_estimate(factors)).withColumns(
        {
            "npr_per_km": price_per_km(),
            "npr_per_kwh": unit_price("price_mid_npr", "battery_kwh"),
        }
    )
