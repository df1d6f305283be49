"""Watermark-based loading of the price-event fact table.

Each delivery repeats weeks of history. The watermark (the latest event date seen so far) lets a
load skip that history, and the remaining rows are deduplicated on the event key. The watermark
before a delivery is a running maximum, so any number of deliveries can be loaded in one pass.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    when,
    year,
)

from wattledger.functions.keys import event_month
from wattledger.operators.dedupe import first_per_key
from wattledger.operators.merge import find_new_rows
from wattledger.runtime import create_local_df, materialize
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import FEED_ORDER, with_vehicle_key
from wattledger.warehouse.store import Warehouse, now

WATERMARK_NAME = "price_changes_date"
EVENT_KEY = ["natural_event_key"]


@dataclass(frozen=True)
class WatermarkHistory:
    """The watermark before a load and after each of its non-empty deliveries."""

    start: date | None
    after_delivery: dict[date, date]
    delivered_months: set[int]

    def months_beyond(self, watermark: date | None) -> set[int]:
        """Return the month partitions that can hold delivered events later than `watermark`."""
        min_month = watermark.year * 100 + watermark.month if watermark else 0
        return {month for month in self.delivered_months if month >= min_month}

    def after(self, day: date = date.max) -> date | None:
        """Return the watermark after loading the deliveries through `day` (all by default)."""
        days = [
            delivery_date
            for delivery_date in self.after_delivery
            if delivery_date <= day
        ]
        return self.after_delivery[max(days)] if days else self.start


def read_cursor(warehouse: Warehouse) -> date | None:
    """Return the stored watermark, or None if it isn't set."""
    watermarks = warehouse[schema.WATERMARKS].read()
    row = watermarks.filter(col("watermark_name") == WATERMARK_NAME).first()
    return row and row.watermark_value


def save_watermark(warehouse: Warehouse, watermark: date | None) -> None:
    """Save the watermark. Passing None is a no-op."""
    if watermark is None:
        return
    table = warehouse[schema.WATERMARKS]
    values = {"watermark_name": WATERMARK_NAME, "watermark_value": watermark}
    update = create_local_df(
        warehouse.spark, [values], "watermark_name string, watermark_value date"
    )
    others = table.read().filter(col("watermark_name") != WATERMARK_NAME)
    table.replace(
        others.unionByName(update.withColumn("updated_at", now())).coalesce(1)
    )


def get_max_change_date(events: DataFrame) -> date | None:
    """Return the latest `change_date`, which is the watermark for these events."""
    return events.agg(F.max("change_date")).first()[0]


def compute_daily_watermarks(
    events: DataFrame, watermark: date | None, full_reload: bool = False
) -> DataFrame:
    """Return one row per delivery date with its event `months`, `cursor_before` and `cursor_after`.

    A full reload ignores the watermark and resets it to each delivery's latest event date, even if
    that moves it backwards.
    """
    month = year("change_date") * 100 + F.month("change_date")
    deliveries = events.groupBy("as_of_date").agg(
        F.max("change_date").alias("newest"), collect_set(month).alias("months")
    )
    previous = lit(None if full_reload else watermark).cast("date")
    if not full_reload:
        preceding_days = Window.orderBy("as_of_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        previous = greatest(previous, F.max("newest").over(preceding_days))
    watermark_cols = {
        "cursor_before": previous,
        "cursor_after": greatest(previous, "newest"),
    }
    return deliveries.withColumns(watermark_cols).drop("newest")


def insert_events(
    warehouse: Warehouse,
    events: DataFrame,
    vehicles: DataFrame,
    full_reload: bool = False,
) -> WatermarkHistory:
    """Deduplicate and insert the cleaned events that pass the watermark filter.

    `events` must include `run_id`. The watermark isn't saved here; if the job stops before it is
    saved, the next load safely reprocesses the same events.
    """
    watermark = read_cursor(warehouse)
    daily_watermarks = materialize(
        compute_daily_watermarks(events, watermark, full_reload)
    )
    days = daily_watermarks.collect()
    months = {month for day in days for month in day.months}
    history = WatermarkHistory(
        watermark, {day.as_of_date: day.cursor_after for day in days}, months
    )
    if not history.after_delivery:
        return history

    table = warehouse[schema.PRICE_EVENTS]
    if watermark and not full_reload:
        events = events.filter(col("change_date") > watermark)
        months = history.months_beyond(watermark)
    accepted = _with_watermark(events, daily_watermarks).filter(_passes_watermark())
    new_events = _linked(
        _deduplicate_new_events(accepted, table.read(months)), vehicles
    )
    load_cols = {
        "delivered_on": col("as_of_date"),
        "event_month": event_month(),
        "loaded_at": now(),
    }
    table.append(new_events.withColumns(load_cols).hint("rebalance", "event_month"))
    return history


def load_events(
    warehouse: Warehouse,
    events: DataFrame,
    vehicles: DataFrame,
    full_reload: bool = False,
) -> WatermarkHistory:
    """Run `insert_events`, and save the watermark only after the insert succeeds."""
    history = insert_events(warehouse, events, vehicles, full_reload)
    if history.after() != history.start:
        save_watermark(warehouse, history.after())
    return history


def build_watermark_log(
    days: DataFrame, events: DataFrame, existing: DataFrame
) -> DataFrame:
    """Report an incremental load's watermarks and event counts for each of `days`."""
    dates = events.select("as_of_date", "change_date").unionByName(
        days, allowMissingColumns=True
    )
    daily_watermarks = materialize(
        compute_daily_watermarks(dates, get_max_change_date(existing))
    )
    flagged = _with_watermark(events, daily_watermarks).withColumn(
        "is_accepted", _passes_watermark()
    )
    input_counts = (
        flagged.select("as_of_date", "line_id", "is_accepted")
        .distinct()
        .groupBy("as_of_date")
        .agg(count("*").alias("offered"), count_if("is_accepted").alias("accepted"))
    )
    new_events = _deduplicate_new_events(flagged.filter("is_accepted"), existing)
    insert_counts = new_events.groupBy("as_of_date").agg(count("*").alias("inserted"))
    return (
        daily_watermarks.join(input_counts, "as_of_date", "left")
        .join(insert_counts, "as_of_date", "left")
        .fillna(0)
        .select(
            "as_of_date",
            "cursor_before",
            "offered",
            "accepted",
            "inserted",
            "cursor_after",
        )
    )


def find_late_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the events an incremental load misses: those first seen at or behind the watermark."""
    daily_watermarks = compute_daily_watermarks(events, get_max_change_date(existing))
    late_events = _with_watermark(
        _deduplicate_new_events(events, existing), daily_watermarks
    ).filter(~_passes_watermark())
    return late_events.select(
        "natural_event_key",
        "change_date",
        "natural_key",
        "variant_name",
        "old_price_npr",
        "new_price_npr",
        col("as_of_date").alias("delivered_on"),
        col("cursor_before").alias("cursor_date"),
        datediff("as_of_date", "change_date").alias("days_late"),
    )


def _with_watermark(events: DataFrame, daily_watermarks: DataFrame) -> DataFrame:
    return events.join(broadcast(daily_watermarks), "as_of_date")


def _passes_watermark() -> Column:
    return isnull("cursor_before") | (col("change_date") > col("cursor_before"))


def _deduplicate_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first occurrence of each event that isn't in `existing`.

    The key is prefixed with a hash because sorting compares the first eight bytes, which are
    identical for all event keys in a month.
    """
    hash_col = {"_hash": F.hash(*EVENT_KEY)}
    keys = ["_hash", *EVENT_KEY]
    deduplicated = first_per_key(events.withColumns(hash_col), keys, FEED_ORDER)
    return find_new_rows(
        existing.withColumns(hash_col).hint("merge"), deduplicated, keys
    ).drop("_hash")


def _linked(events: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add `vehicle_key`; null if the vehicle's optional `known_from` is after the delivery date."""
    if "known_from" not in vehicles.columns:
        return with_vehicle_key(events, vehicles)
    not_yet_known = col("known_from") > col("as_of_date")
    return with_vehicle_key(events, vehicles, "known_from").withColumn(
        "vehicle_key", when(not_yet_known, None).otherwise(col("vehicle_key"))
    )
