"""The five analytical views, and spot checks that verify a load."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
)

from wattledger.cleaning.price_changes import EVENT_VALUE_COLUMNS
from wattledger.functions.measures import comparable_range
from wattledger.functions.numbers import exact_mean, percentage_of_rows
from wattledger.operators.dedupe import last_per_key, top_rows
from wattledger.operators.merge import find_new_rows
from wattledger.operators.ordering import (
    magnitude_bucket,
    with_ascending_rank,
    with_rank,
)
from wattledger.runtime import materialize, materialize_as_parquet

# Above this many vehicle keys, skip the broadcast join and rank the full history instead.
MAX_BROADCAST_KEYS = 2_000_000

MODEL_NAMES = ("kind_code", "brand_name", "model_name")
RANGES = ("range_km", "range_cycle", "range_km_wltp_est")
SNAPSHOT_VALUES = (
    "price_lo_npr",
    "price_hi_npr",
    "price_mid_npr",
    "battery_kwh",
    *RANGES,
    "motor_kw",
    "dc_charge_kw",
    "seating",
    "npr_per_km",
    "npr_per_kwh",
    "spec_source",
)


def latest_catalog(snapshots: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join each vehicle to its latest snapshot, regardless of the snapshot's age."""
    snapshot_values = snapshots.select("vehicle_key", "as_of_date", *SNAPSHOT_VALUES)
    latest_snapshots = last_per_key(snapshot_values, ["vehicle_key"], ["as_of_date"])
    return latest_snapshots.join(vehicles, "vehicle_key").select(
        "vehicle_key",
        "as_of_date",
        "natural_key",
        *MODEL_NAMES,
        "detail_url",
        *SNAPSHOT_VALUES,
    )


def kept_latest_catalog(snapshots: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute and materialize `latest_catalog` for reuse across queries.

    Older snapshots are only needed for vehicles missing from the latest date, so the rest of the
    history is filtered out on read, before any sort or shuffle.
    """
    as_of_date = col("as_of_date")
    latest_date = lit(snapshots.agg(F.max(as_of_date)).first()[0]).cast("date")
    current = snapshots.filter(as_of_date.eqNullSafe(latest_date))
    vehicle_keys = vehicles.select("vehicle_key")
    missing = materialize(
        find_new_rows(current.hint("merge"), vehicle_keys, ["vehicle_key"])
    )
    if missing.count() <= MAX_BROADCAST_KEYS:
        history = snapshots.filter(~as_of_date.eqNullSafe(latest_date))
        snapshots = current.unionByName(
            history.join(broadcast(missing), "vehicle_key", "semi")
        )
    return materialize_as_parquet(latest_catalog(snapshots, vehicles.hint("merge")))


def brand_market_summary(models: DataFrame) -> DataFrame:
    """Aggregate model count, price, battery, range and missing-battery rate by kind and brand."""
    whole_rupees_type = "decimal(14,0)"
    return models.groupBy("kind_code", "brand_name").agg(
        F.count("*").alias("model_count"),
        exact_mean("price_mid_npr", whole_rupees_type).alias("avg_price_mid_npr"),
        F.min("price_lo_npr").cast(whole_rupees_type).alias("min_price_npr"),
        F.max("price_hi_npr").cast(whole_rupees_type).alias("max_price_npr"),
        exact_mean("battery_kwh", "decimal(10,2)").alias("avg_battery_kwh"),
        exact_mean("range_km_wltp_est", "decimal(10,1)").alias("avg_range_wltp_est"),
        percentage_of_rows(isnull("battery_kwh")).alias("pct_missing_battery"),
    )


def spec_completeness(models: DataFrame) -> DataFrame:
    """Count the models missing each specification, by vehicle kind."""
    spec_columns = {
        "missing_battery": "battery_kwh",
        "missing_range": "range_km",
        "missing_cycle": "range_cycle",
        "missing_motor": "motor_kw",
    }
    return models.groupBy("kind_code").agg(
        F.count("*").alias("models"),
        *(
            count_if(isnull(column)).alias(metric)
            for metric, column in spec_columns.items()
        ),
        percentage_of_rows(isnotnull("range_cycle")).alias("pct_with_cycle"),
    )


def mover_order() -> list[Column]:
    """Return ascending sort keys: latest date first, then largest absolute % change, nulls last."""
    return [-unix_date("change_date"), isnull("pct_change"), -F.abs("pct_change")]


def price_movers(events: DataFrame) -> DataFrame:
    """Rank all price events by `mover_order`; ties share a `sort_rank`."""
    date_order, nulls_last, magnitude_order = mover_order()
    bucket = struct(
        date_order, nulls_last, magnitude_bucket(magnitude_order, resolution=4)
    )
    ranked = with_rank(
        events, "sort_rank", struct(date_order, nulls_last, magnitude_order), bucket
    )
    return ranked.select(
        "price_change_key", "sort_rank", "change_date", *EVENT_VALUE_COLUMNS
    )


def buyer_value_picks(models: DataFrame) -> DataFrame:
    """Rank models that have both a price and a range by price per kilometre."""
    comparable = models.filter(
        isnotnull("price_mid_npr") & isnotnull(comparable_range())
    )
    return with_ascending_rank(comparable, "sort_rank", "npr_per_km").select(
        "vehicle_key",
        "sort_rank",
        *MODEL_NAMES,
        "price_mid_npr",
        "battery_kwh",
        *RANGES,
        "motor_kw",
        "npr_per_km",
        "npr_per_kwh",
        "detail_url",
    )


def analytical_views(
    models: DataFrame, events: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Map each view name to a callable that builds it from the latest catalog or price events."""
    return {
        "latest_catalog": lambda: models,
        "brand_market_summary": partial(brand_market_summary, models),
        "spec_completeness": partial(spec_completeness, models),
        "price_movers": partial(price_movers, events),
        "buyer_value_picks": partial(buyer_value_picks, models),
    }


def recent_runs(runs: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recent ETL runs with their status and row counts."""
    return top_rows(runs, [desc("run_id")], count).select(
        "run_id", "position", "status", "rows_catalog", "rows_details", "rows_price_chg"
    )


def models_per_kind(models: DataFrame) -> DataFrame:
    """Count the current models of each vehicle kind."""
    return models.groupBy("kind_code").agg(F.count("*").alias("models"))


def known_cycle_examples(models: DataFrame, count: int = 20) -> DataFrame:
    """Return the first models by natural key with a test cycle, which only detail pages supply."""
    with_cycle = models.filter(isnotnull("range_cycle"))
    examples = with_cycle.orderBy("natural_key", "vehicle_key").limit(count)
    return examples.select(
        "vehicle_key", "brand_name", "model_name", *RANGES, "spec_source"
    )
