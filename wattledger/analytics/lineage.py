"""Vehicle entity resolution and price-change lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from wattledger.functions.keys import natural_key
from wattledger.functions.text import empty_to_null, fold_name
from wattledger.operators.components import connected_components
from wattledger.operators.forest import find_roots
from wattledger.operators.joins import lookup
from wattledger.operators.ordering import with_range_slices, with_running_aggregate
from wattledger.runtime import materialize

SERIES_KEY = ["vehicle_key", "variant_name"]
EVENT_ORDER = ["change_date", "price_change_key"]


def alias_groups(vehicles: DataFrame) -> DataFrame:
    """Group vehicles that are transitively connected by a shared URL or normalized name.

    Vehicles sharing a value are each linked to the one with the lowest key, rather than pairwise.
    """
    normalized_name = natural_key(
        "kind_code", fold_name("brand_name"), fold_name("model_name")
    )
    match_keys = materialize(
        vehicles.withColumns(
            {"address": empty_to_null("detail_url"), "name": normalized_name}
        )
        .unpivot(col("vehicle_key").alias("node"), ["address", "name"], "sort", "trait")
        .filter(isnotnull("trait"))
    )
    shared_keys = (
        match_keys.groupBy("sort", "trait")
        .agg(F.min("node").alias("other"), count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    components = connected_components(
        lookup(match_keys, shared_keys, ["sort", "trait"], "inner")
    )
    members = materialize(
        vehicles.select("vehicle_key", "first_seen_date")
        .join(
            components.withColumnRenamed("node", "vehicle_key"), "vehicle_key", "left"
        )
        .withColumn("component", coalesce("component", "vehicle_key"))
    )
    groups = members.groupBy("component").agg(
        F.min("vehicle_key").alias("group_key"),
        count("*").alias("group_size"),
        F.min("first_seen_date").alias("group_first_seen"),
    )
    return lookup(members, groups, ["component"]).drop("component", "first_seen_date")


def price_chains(events: DataFrame) -> DataFrame:
    """Trace each event with a vehicle key back through the changes that led to its old price.

    `follows_gap` flags a missed event: the variant has earlier price changes, but none of them
    ended at this event's old price.
    """
    changes = materialize(_with_parent_key(events.filter(isnotnull("vehicle_key"))))
    nodes = changes.withColumns(
        {"node": col("price_change_key"), "parent": col("parent_key")}
    )
    lineage = find_roots(nodes, SERIES_KEY + EVENT_ORDER).toDF(
        "price_change_key", "root_key", "depth"
    )

    root_events = changes.filter(isnull("parent_key"))
    first_events = root_events.groupBy(*SERIES_KEY).agg(
        min_by("price_change_key", struct(*EVENT_ORDER)).alias("price_change_key"),
        lit(True).alias("opens_series"),
    )
    roots = root_events.join(
        first_events.drop(*SERIES_KEY), "price_change_key", "left"
    ).selectExpr(
        "price_change_key AS root_key",
        "old_price_npr AS start_price_npr",
        "opens_series",
    )
    return lookup(
        changes.join(lineage, "price_change_key"), roots, ["root_key"]
    ).select(
        "price_change_key",
        "vehicle_key",
        "parent_key",
        "root_key",
        col("depth").cast("int"),
        "start_price_npr",
        (isnull("parent_key") & isnull("opens_series")).alias("follows_gap"),
    )


def _with_parent_key(events: DataFrame) -> DataFrame:
    """Add `parent_key`, the latest earlier event of the series that ended at the event's old price.

    Each event is unpivoted into an old-price row followed by a new-price row. Within a series and
    price, the parent of an old-price row is the last preceding new-price row.
    """
    event_cols = SERIES_KEY + EVENT_ORDER
    unpivot_expr = (
        "stack(2, false, old_price_npr, true, new_price_npr) AS (arrives, price)"
    )
    prices = events.selectExpr(*event_cols, unpivot_expr).filter(
        "NOT arrives OR price IS NOT NULL"
    )
    group_cols = [*SERIES_KEY, "price"]
    order_cols = [*EVENT_ORDER, "arrives"]
    sliced = with_range_slices(prices, group_cols + order_cols)
    candidate_parent = when(col("arrives"), struct(*EVENT_ORDER))
    return (
        with_running_aggregate(
            sliced,
            "arrival",
            F.max,
            candidate_parent,
            order=order_cols,
            group=group_cols,
        )
        .filter("NOT arrives")
        .selectExpr(
            *event_cols,
            "price AS old_price_npr",
            "arrival.price_change_key AS parent_key"
        )
    )
