"""Streaming jobs for the price-change feed.

The feed redelivers events of any age, so a watermark can't bound the deduplication state. Seen keys
are stored in tables partitioned by month instead, and a micro-batch reads only the affected months.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, trunc, when
from pyspark.sql.streaming import StreamingQuery

from wattledger.cleaning.price_changes import clean_price_changes
from wattledger.functions.dates import week_start
from wattledger.functions.keys import brand_labels, event_month
from wattledger.functions.measures import price_delta
from wattledger.operators.dedupe import first_per_key
from wattledger.operators.merge import find_new_rows
from wattledger.runtime import materialize, materialize_as_parquet, run_concurrently
from wattledger.streaming.arrivals import append_changes, start_stream
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import FEED_ORDER, load_dates, with_vehicle_key
from wattledger.warehouse.price_events import EVENT_KEY, load_events
from wattledger.warehouse.staging import set_aside_unreadable_dates
from wattledger.warehouse.store import Warehouse, collect_partition_values

PRICE_DROP_ALERT_THRESHOLD = Decimal("0.05")
BRAND_WEEK_KEY = ["week_start", "kind_code", "brand_name"]


def ingest_price_changes(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load the fact table as the daily job does. Deliveries must arrive complete, oldest first."""

    def process_batch(batch: DataFrame) -> None:
        events = clean_price_changes(batch)
        writes = [
            partial(set_aside_unreadable_dates, warehouse, batch),
            partial(load_dates, warehouse, batch, events),
        ]
        run_concurrently(warehouse.spark, writes)
        load_events(warehouse, events, warehouse[schema.VEHICLES].read())

    return start_stream(warehouse, "price_changes", lines, process_batch, interval)


def count_weekly_moves(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count distinct events, price rises and cuts per week and brand, including all late data."""
    seen_table = warehouse[schema.SEEN_PRICE_MOVES].create()
    weekly_table = warehouse[schema.WEEKLY_PRICE_MOVES].create()

    def process_batch(batch: DataFrame) -> None:
        events = materialize(batch.distinct())
        weeks = collect_partition_values(events, "week_start")
        seen_events = seen_table.read({week.replace(day=1) for week in weeks})
        batch_keys = materialize_as_parquet(events.select(*BRAND_WEEK_KEY).distinct())
        existing = seen_events.filter(col("week_start").isin(weeks)).join(
            batch_keys, BRAND_WEEK_KEY, "semi"
        )
        new_events = find_new_rows(existing, events, [*BRAND_WEEK_KEY, *EVENT_KEY])
        append_changes(seen_table, new_events.hint("rebalance", "week_month"))
        # Recompute the counts instead of incrementing them, so micro-batch replays are idempotent.
        counts = _aggregate_weekly_moves(existing.unionByName(new_events))
        append_changes(weekly_table, counts.hint("rebalance", "week_month"))

    week = week_start("change_date")
    derived_columns = {
        "week_start": week,
        "week_month": trunc(week, "month"),
        "move_npr": price_delta(),
    }
    stream = seen_table.spec.conform(
        clean_price_changes(lines).withColumns(brand_labels() | derived_columns)
    )
    return start_stream(
        warehouse, "weekly_price_moves", stream, process_batch, interval
    )


def alert_price_drops(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per price drop of at least `PRICE_DROP_ALERT_THRESHOLD` on a known vehicle.

    Events already in the fact table are skipped.
    """
    alerts_table = warehouse[schema.PRICE_DROP_ALERTS].create()

    def process_batch(batch: DataFrame) -> None:
        priced = batch.filter("new_price_npr > 0").withColumn(
            "saving_npr", -price_delta()
        )
        joined = with_vehicle_key(
            priced, warehouse[schema.VEHICLES].read(), "detail_url"
        )
        matched = first_per_key(
            joined.filter(isnotnull("vehicle_key")), EVENT_KEY, FEED_ORDER
        )
        drops = materialize(matched.withColumn("event_month", event_month()))
        months = collect_partition_values(drops, "event_month")
        for table in (warehouse[schema.PRICE_EVENTS], alerts_table):
            drops = find_new_rows(table.read(months), drops, EVENT_KEY)
        alerts_table.append(drops.hint("rebalance", "event_month"))

    meets_threshold = col("new_price_npr") <= col("old_price_npr") * (
        1 - PRICE_DROP_ALERT_THRESHOLD
    )
    candidates = clean_price_changes(lines).filter(meets_threshold)
    return start_stream(
        warehouse, "price_drop_alerts", candidates, process_batch, interval
    )


def _aggregate_weekly_moves(events: DataFrame) -> DataFrame:
    delta = col("move_npr")
    return events.groupBy("week_month", *BRAND_WEEK_KEY).agg(
        count("*").alias("events"),
        count_if(delta > 0).alias("rises"),
        count_if(delta < 0).alias("cuts"),
        F.max(when(delta < 0, -delta)).alias("largest_cut_npr"),
    )
