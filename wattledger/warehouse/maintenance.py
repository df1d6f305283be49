"""Maintenance jobs outside the daily load. Each is idempotent and returns a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from wattledger.functions.keys import natural_key
from wattledger.functions.measures import CycleFactors, price_per_km, wltp_estimate
from wattledger.operators.merge import upsert
from wattledger.runtime import materialize
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import with_vehicle_key
from wattledger.warehouse.store import Warehouse, now, collect_partition_values


def delist_vehicles(
    warehouse: Warehouse, snapshots: DataFrame, recent_days: int = 3
) -> DataFrame:
    """Deactivate the vehicles that are missing from all of the most recent snapshot dates.

    Several dates are checked so that a single incomplete load doesn't delist any vehicle.
    """
    dates = snapshots.select("as_of_date").distinct().orderBy(desc("as_of_date"))
    recent_dates = [row.as_of_date for row in dates.take(recent_days)]
    max_date, min_date = (
        lit(agg(recent_dates, default=None)).cast("date") for agg in (max, min)
    )
    last_seen = snapshots.groupBy("vehicle_key").agg(
        F.max("as_of_date").alias("last_snapshot_date"),
        max_by("price_mid_npr", "as_of_date").alias("last_price_mid_npr"),
    )
    is_delisted = coalesce(
        col("last_snapshot_date") < min_date, lit(bool(recent_dates))
    )
    table = warehouse[schema.VEHICLES]
    vehicles = table.read()
    delisted = materialize(
        vehicles.filter("is_active")
        .select("vehicle_key", "natural_key")
        .join(last_seen, "vehicle_key", "left")
        .filter(is_delisted)
        .withColumn("days_absent", datediff(max_date, "last_snapshot_date"))
    )
    changes = delisted.withColumns({"is_active": lit(False), "updated_at": now()})
    table.replace(upsert(vehicles, changes, ["vehicle_key"]))
    return delisted


def restate_estimates(warehouse: Warehouse, factors: CycleFactors) -> DataFrame:
    """Recompute every snapshot's WLTP estimate and price per kilometre with new cycle factors.

    Only date partitions with changed rows are rewritten.
    """

    def recompute_estimates(snapshots: DataFrame) -> DataFrame:
        old = {
            "old_estimate": col("range_km_wltp_est"),
            "old_npr_per_km": col("npr_per_km"),
        }
        estimated = snapshots.withColumns(
            {**old, "range_km_wltp_est": wltp_estimate(factors)}
        )
        return estimated.withColumn("npr_per_km", price_per_km())

    table = warehouse[schema.SNAPSHOTS]
    snapshots = recompute_estimates(table.read())
    estimate_changed = expr("NOT old_estimate <=> range_km_wltp_est")
    changed = snapshots.filter(
        estimate_changed | expr("NOT old_npr_per_km <=> npr_per_km")
    )
    # Exact division is expensive, so prices are compared only on days with no estimate changes.
    days = collect_partition_values(snapshots.filter(estimate_changed), "as_of_date")
    days += collect_partition_values(
        changed.filter(~col("as_of_date").isin(days)), "as_of_date"
    )
    if days:
        table.replace_partitions(recompute_estimates(table.read(days)))
    return changed.select(
        "snapshot_key",
        "as_of_date",
        "vehicle_key",
        "old_estimate",
        "range_km_wltp_est",
        "old_npr_per_km",
        "npr_per_km",
    )


def relink_events(warehouse: Warehouse, vehicles: DataFrame) -> DataFrame:
    """Backfill `vehicle_key` on events loaded before their vehicle was in the dimension.

    Only month partitions with newly linked events are rewritten.
    """
    table = warehouse[schema.PRICE_EVENTS]
    orphans = table.read().filter(isnull("vehicle_key"))
    orphan_keys = orphans.select(
        "price_change_key", "event_month", natural_key().alias("natural_key")
    )
    looked_up = materialize(with_vehicle_key(orphan_keys, vehicles))
    linked = looked_up.filter(isnotnull("vehicle_key"))
    if months := collect_partition_values(linked, "event_month"):
        relinked = upsert(table.read(months), linked, ["price_change_key"])
        table.replace_partitions(relinked.hint("rebalance", "event_month"))
    outcome = (
        when(isnull("natural_key"), "incomplete")
        .when(isnull("vehicle_key"), "unknown")
        .otherwise("linked")
        .alias("outcome")
    )
    return looked_up.select("price_change_key", "natural_key", outcome, "vehicle_key")
