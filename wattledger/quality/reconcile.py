"""Reconciliation checks between sources that should be consistent."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from wattledger.cleaning.variants import SHARED_SPECS, VEHICLE_DAY_KEY
from wattledger.operators.dedupe import last_per_key
from wattledger.operators.joins import lookup, lookup_as_of
from wattledger.operators.medians import exact_medians
from wattledger.operators.ordering import (
    SLICE,
    magnitude_bucket,
    with_running_aggregate,
)
from wattledger.runtime import materialize

BRAND_DAY_KEYS = ["as_of_date", "kind_code", "brand_name"]
VEHICLE_SPEC_KEYS = [*VEHICLE_DAY_KEY, "spec"]


def reconcile_brands(brand_snapshots_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare site-reported metrics with catalog aggregates for each brand and day."""
    reported_df = last_per_key(brand_snapshots_df, BRAND_DAY_KEYS, ["line_id"]).select(
        *BRAND_DAY_KEYS,
        col("model_count").cast("bigint").alias("claimed_models"),
        *(
            col(f"{stat}_price").alias(f"claimed_{stat}")
            for stat in ("min", "median", "max")
        ),
    )
    deduped_df = last_per_key(catalog_df, VEHICLE_DAY_KEY, ["line_id"])
    models_df = materialize(
        deduped_df.select(
            *BRAND_DAY_KEYS, "price_lo_npr", "price_mid_npr", "price_hi_npr"
        )
    )
    catalog_stats_df = (
        models_df.groupBy(*BRAND_DAY_KEYS)
        .agg(
            count("*").alias("listed_models"),
            F.min("price_lo_npr").alias("listed_min"),
            F.max("price_hi_npr").alias("listed_max"),
        )
        .join(
            exact_medians(models_df, BRAND_DAY_KEYS, "price_mid_npr", "listed_median"),
            BRAND_DAY_KEYS,
            "left",
        )
        .select(
            *BRAND_DAY_KEYS,
            "listed_models",
            "listed_min",
            "listed_median",
            "listed_max",
        )
    )
    metrics_match = expr(
        "(claimed_models, claimed_min, claimed_max) <=> (listed_models, listed_min, listed_max)"
    )
    verdict = (
        when(isnull("listed_models"), "snapshot_only")
        .when(isnull("claimed_models"), "tracker_only")
        .when(metrics_match, "agrees")
        .otherwise("differs")
    )
    return reported_df.join(catalog_stats_df, BRAND_DAY_KEYS, "full").withColumn(
        "verdict", verdict
    )


def find_spec_conflicts(
    catalog_df: DataFrame, variants_df: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return feed specs that differ from every variant by more than the relative `tolerance`.

    To avoid a pairwise join of feed rows and variants, each feed value's upper bound is sorted
    together with the page values. A running max finds the nearest page value below that bound,
    which is then checked against the lower bound.
    """
    feed_specs_df = _unpivot_specs(catalog_df, ["line_id"], "feed_value")
    page_specs_df = materialize(
        _unpivot_specs(variants_df, [], "page_value")
        .groupBy(*VEHICLE_SPEC_KEYS, "page_value")
        .count()
    )
    page_stats_df = page_specs_df.groupBy(*VEHICLE_SPEC_KEYS).agg(
        F.min("page_value").alias("page_min"),
        F.max("page_value").alias("page_max"),
        F.sum("count").alias("page_values"),
    )
    margin = F.abs("feed_value") * lit(tolerance)
    lower_bound = col("feed_value") - margin
    upper_bound = col("feed_value") + margin
    # Most feed values are within tolerance of the page min or max and can skip the search.
    near_min, near_max = (
        col(name).between(lower_bound, upper_bound) for name in ("page_min", "page_max")
    )
    joined_df = lookup(feed_specs_df, page_stats_df, VEHICLE_SPEC_KEYS, "inner")
    candidates_df = materialize(joined_df.filter(~near_min & ~near_max))
    probes_df = candidates_df.select(
        *VEHICLE_SPEC_KEYS, "feed_value", upper_bound.alias("at")
    ).distinct()
    combined_df = (
        page_specs_df.select(
            *VEHICLE_SPEC_KEYS, "page_value", col("page_value").alias("at")
        )
        .unionByName(probes_df, allowMissingColumns=True)
        .withColumn(SLICE, magnitude_bucket(col("at"), resolution=16))
    )
    running_max_df = with_running_aggregate(
        combined_df,
        "below",
        F.max,
        col("page_value"),
        order=["at", "feed_value"],
        group=VEHICLE_SPEC_KEYS,
    )
    matched_df = running_max_df.filter(col("below") >= lower_bound).select(
        *VEHICLE_SPEC_KEYS, "feed_value"
    )
    return lookup(candidates_df, matched_df, matched_df.columns, "left_anti").select(
        "line_id",
        "spec",
        *VEHICLE_DAY_KEY,
        "feed_value",
        "page_min",
        "page_max",
        "page_values",
    )


def _unpivot_specs(df: DataFrame, id_cols: list[str], value_col: str) -> DataFrame:
    unpivoted_df = df.unpivot(
        [*id_cols, *VEHICLE_DAY_KEY], list(SHARED_SPECS), "spec", value_col
    )
    return unpivoted_df.filter(isnotnull(value_col))


def reconcile_price_events(events_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Check each event's new price against its vehicle's price band as of the change date."""
    price_bands_df = snapshots_df.select(
        "vehicle_key",
        col("as_of_date").alias("snapshot_date"),
        "price_lo_npr",
        "price_hi_npr",
    )
    price_changes_df = events_df.select(
        "price_change_key", "vehicle_key", "change_date", "new_price_npr"
    )
    price = col("new_price_npr")
    low = col("price_lo_npr")
    high = col("price_hi_npr")
    verdict = (
        when(isnull("snapshot_date"), "no_snapshot")
        .when(price.isNull() | low.isNull() | high.isNull(), "no_price")
        .when(price < low, "below_band")
        .when(price > high, "above_band")
        .otherwise("in_band")
    )
    joined_df = lookup_as_of(
        price_changes_df, price_bands_df, "vehicle_key", "change_date", "snapshot_date"
    )
    return joined_df.withColumn("verdict", verdict)
