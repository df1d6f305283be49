"""Day-over-day analyses of the catalog.

The snapshot fact has one row per vehicle and day, so the size of a window over one vehicle's
snapshots, or over the distinct dates, is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    isnotnull,
    lag,
    lead,
    ln,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wattledger.runtime import materialize


def daily_changes(snapshots: DataFrame) -> DataFrame:
    """Return the vehicles added, removed or repriced between consecutive snapshot dates."""
    date_window = Window.orderBy("as_of_date")
    snapshot_dates = (
        snapshots.select("as_of_date")
        .distinct()
        .withColumn("day_before", lag("as_of_date").over(date_window))
        .withColumn("day_after", lead("as_of_date").over(date_window))
    )
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("as_of_date")
    vehicle_history = snapshots.select(
        "vehicle_key",
        "as_of_date",
        col("price_mid_npr").alias("price"),
        lag("price_mid_npr").over(vehicle_window).alias("price_before"),
        lag("as_of_date").over(vehicle_window).alias("seen_before"),
        lead("as_of_date").over(vehicle_window).alias("seen_after"),
    )
    # Each row can emit an addition or repricing on its own date and a removal on the next one.
    changes_expr = """stack(
        2,
        as_of_date, day_before,
        CASE WHEN NOT seen_before <=> day_before THEN 'added'
             WHEN seen_before = day_before AND NOT price <=> price_before THEN 'repriced' END,
        CASE WHEN seen_before = day_before THEN price_before END, price,
        day_after, as_of_date,
        CASE WHEN NOT seen_after <=> day_after THEN 'removed' END,
        price, NULL
    ) AS (as_of_date, previous_date, change_type, old_price_mid_npr, new_price_mid_npr)"""
    changes = (
        vehicle_history.join(broadcast(snapshot_dates), "as_of_date")
        .selectExpr("vehicle_key", changes_expr)
        .filter(isnotnull("change_type"))
    )
    return changes.select("as_of_date", *changes.drop("as_of_date").columns)


def price_intervals(snapshots: DataFrame) -> DataFrame:
    """Return constant-price intervals per vehicle; `valid_to` is exclusive, null for the last."""
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("as_of_date")
    full_window = vehicle_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = struct("price_lo_npr", "price_hi_npr")
    numbered = snapshots.withColumns(
        {
            "place": row_number().over(vehicle_window),
            "end": count("*").over(full_window) + 1,
            "unchanged": prices.eqNullSafe(lag(prices).over(vehicle_window)),
        }
    )
    next_start = coalesce(lead("place").over(vehicle_window), "end")
    return numbered.filter(~col("unchanged")).select(
        "vehicle_key",
        col("as_of_date").alias("valid_from"),
        lead("as_of_date").over(vehicle_window).alias("valid_to"),
        "price_lo_npr",
        "price_hi_npr",
        (next_start - col("place")).alias("snapshots"),
    )


def price_index(snapshots: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per vehicle kind, with a base of 100.

    Each link compares only vehicles priced on both that date and the kind's previous snapshot
    date, so launches and delistings don't affect the index.
    """
    vehicle_window = Window.partitionBy("vehicle_key", "kind_code").orderBy(
        "as_of_date"
    )
    price = when(col("price_mid_npr") > 0, col("price_mid_npr").cast("double"))
    log_ratios = snapshots.select(
        "kind_code",
        "as_of_date",
        lag("as_of_date").over(vehicle_window).alias("seen_before"),
        ln(price / lag(price).over(vehicle_window)).alias("log_ratio"),
    )
    date_pair_totals = log_ratios.groupBy("kind_code", "as_of_date", "seen_before").agg(
        count("log_ratio").alias("vehicles"), F.sum("log_ratio").alias("log_ratios")
    )
    kind_window = Window.partitionBy("kind_code").orderBy(unix_date("as_of_date"))
    prev_date = F.max("as_of_date").over(
        kind_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_consecutive = col("seen_before") == col("day_before")
    matched_count = zeroifnull(F.sum(when(is_consecutive, col("vehicles"))))
    log_link = zeroifnull(
        try_divide(F.sum(when(is_consecutive, col("log_ratios"))), matched_count)
    )
    links = (
        date_pair_totals.withColumn("day_before", prev_date)
        .groupBy("kind_code", "as_of_date")
        .agg(matched_count.alias("matched"), log_link.alias("log_link"))
    )
    index = 100 * exp(F.sum("log_link").over(kind_window))
    return links.withColumns({"link": exp("log_link"), "price_index": index}).drop(
        "log_link"
    )


def coverage_trend(snapshots: DataFrame) -> DataFrame:
    """Return model counts and specification coverage per vehicle kind and calendar day.

    Days without a run show as zeros, and runs without detail pages as a drop in `from_pages`.
    """
    daily_counts = materialize(
        snapshots.groupBy("kind_code", "as_of_date").agg(
            count("*").alias("models"),
            count_if(col("spec_source") == "detail").alias("from_pages"),
            count("battery_kwh").alias("with_battery"),
            count("range_km").alias("with_range"),
            count("range_cycle").alias("with_cycle"),
        )
    )
    date_spine = daily_counts.agg(
        sequence(F.min("as_of_date"), F.max("as_of_date"))
    ).scalar()
    kinds = daily_counts.select("kind_code").distinct().withColumn("days", date_spine)
    kind_window = Window.partitionBy("kind_code").orderBy("as_of_date")
    return (
        kinds.select("kind_code", explode_outer("days").alias("as_of_date"))
        .join(daily_counts, ["kind_code", "as_of_date"], "left")
        .fillna(0)
        .withColumn("models_change", col("models") - lag("models").over(kind_window))
    )
