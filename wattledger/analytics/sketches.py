"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Limits the quantile rank error to 0.1% of the row count.
QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def price_quantiles(snapshots: DataFrame) -> DataFrame:
    """Return the priced model count and approximate price `QUANTILES` per day and vehicle kind."""
    quantiles = percentile_approx(
        "price_mid_npr", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        snapshots.filter(isnotnull("price_mid_npr"))
        .groupBy("as_of_date", "kind_code")
        .agg(
            count("*").alias("priced"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def feed_cardinality(events: DataFrame) -> DataFrame:
    """Return the exact line count and HyperLogLog cardinality estimates per delivery.

    The estimates cover distinct events, distinct vehicles and cumulative distinct events.
    """
    line_counts = events.groupBy("as_of_date").agg(
        count_distinct("line_id").alias("lines")
    )
    sketches = events.groupBy("as_of_date").agg(
        hll_sketch_agg("natural_event_key", HLL_PRECISION).alias("event_sketch"),
        hll_sketch_agg("natural_key", HLL_PRECISION).alias("vehicle_sketch"),
    )
    cumulative_sketch = hll_union_agg("event_sketch").over(Window.orderBy("as_of_date"))
    return sketches.join(line_counts, "as_of_date").select(
        "as_of_date",
        "lines",
        hll_sketch_estimate("event_sketch").alias("events"),
        hll_sketch_estimate("vehicle_sketch").alias("vehicles"),
        hll_sketch_estimate(cumulative_sketch).alias("events_to_date"),
    )


def most_repriced(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every vehicle with at least `min_share` of all lines, and none below half of that.

    A frequent-items sketch tracking 20 / min_share keys has an error under a fifth of `min_share`,
    so a threshold of 0.75 * min_share satisfies both guarantees.
    """
    lines = (
        events.select("line_id", "natural_key")
        .filter(isnotnull("natural_key"))
        .distinct()
    )
    top_k = expr(
        f"approx_top_k(natural_key, {round(2 / min_share)}, {round(20 / min_share)})"
    )
    return (
        lines.agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("natural_key", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") >= 0.75 * min_share * col("total_lines"))
    )
