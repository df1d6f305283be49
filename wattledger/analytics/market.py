"""Market analyses: monthly price changes, the price/range Pareto frontier and annual tax."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    sequence,
    trunc,
    zeroifnull,
)

from wattledger.analytics.views import MODEL_NAMES
from wattledger.functions.keys import brand_labels
from wattledger.functions.measures import comparable_range, price_delta
from wattledger.functions.numbers import UNSIGNED_NUMBER
from wattledger.functions.text import empty_to_null
from wattledger.operators.dedupe import first_per_key
from wattledger.operators.joins import lookup
from wattledger.operators.medians import exact_medians
from wattledger.operators.ordering import (
    SLICE,
    magnitude_bucket,
    with_running_aggregate,
)
from wattledger.runtime import materialize

ALL_LABEL = "(all)"

# Tax bands by motor power are written "50-125 kW" or "200+ kW".
POWER_BAND_PATTERN = rf"^({UNSIGNED_NUMBER})(?:-({UNSIGNED_NUMBER})|\+) kW\z"

_MODEL_SALT_BUCKETS = 1024


def monthly_price_changes(events: DataFrame) -> DataFrame:
    """Roll up price-change counts and the median percent change by month, kind and brand."""
    group_cols = ["level", "month_start", "kind_code", "brand_name"]
    rollup_expr = f"""stack(
        3, 'brand', kind_code, brand_name, 'kind', kind_code, '{ALL_LABEL}', 'month', '{ALL_LABEL}', '{ALL_LABEL}'
    ) AS (level, kind_code, brand_name)"""
    changes = events.withColumns(
        {
            **brand_labels(),
            "month_start": trunc("change_date", "month"),
            "move": price_delta(),
        }
    ).selectExpr("month_start", "move", "vehicle_key", "pct_change", rollup_expr)
    counts = changes.groupBy(*group_cols).agg(
        count("*").alias("events"),
        count_if(col("move") > 0).alias("rises"),
        count_if(col("move") < 0).alias("cuts"),
        count_distinct("vehicle_key").alias("vehicles"),
    )
    return counts.join(
        exact_medians(changes, group_cols, "pct_change", "median_pct"),
        group_cols,
        "left",
    )


def price_range_frontier(models: DataFrame) -> DataFrame:
    """Return the models on the Pareto frontier of price and range for each vehicle kind.

    A model is on the frontier if it has more range than every cheaper model and at least as much
    as any at the same price. A running maximum ordered by price avoids pairwise comparisons.
    """
    join_keys = ["kind_code", "price_mid_npr", "range_for_chart"]
    candidates = materialize(
        models.withColumn("range_for_chart", comparable_range())
        .filter("price_mid_npr > 0 AND range_for_chart > 0")
        .select("vehicle_key", *MODEL_NAMES, "price_mid_npr", "range_for_chart")
    )
    max_range_by_price = (
        candidates.groupBy("kind_code", "price_mid_npr")
        .agg(F.max("range_for_chart").alias("range_for_chart"))
        .withColumn(SLICE, magnitude_bucket(col("price_mid_npr")))
    )
    range_col = col("range_for_chart")
    with_running_max = with_running_aggregate(
        max_range_by_price,
        "cheaper_reach",
        F.max,
        range_col,
        order=["price_mid_npr"],
        group=["kind_code"],
    )
    frontier = with_running_max.filter(range_col > zeroifnull("cheaper_reach")).select(
        *join_keys
    )
    return lookup(candidates, frontier, join_keys, "left_semi")


def annual_tax(models: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each model's annual tax in every province, based on its motor power band.

    Where bands overlap, the one with the highest lower bound applies. Bands are matched once per
    distinct motor power, not once per model.
    """
    power_cols = ["kind_code", "motor_kw"]
    models_with_power = materialize(
        models.filter(isnotnull("motor_kw")).select("vehicle_key", *power_cols)
    )
    lower_kw, upper_kw = (
        empty_to_null(regexp_extract("band", POWER_BAND_PATTERN, group)).cast("double")
        for group in (1, 2)
    )
    power_bands = bands.withColumns({"above_kw": lower_kw, "up_to_kw": upper_kw})
    vehicle_type = concat(lit("electric "), "kind_code").alias("vehicle_type")
    matches = (
        models_with_power.select(*power_cols, vehicle_type)
        .distinct()
        .join(power_bands, "vehicle_type")
        .filter("above_kw < motor_kw AND (up_to_kw IS NULL OR motor_kw <= up_to_kw)")
    )
    join_keys = ["province_name", *power_cols]
    tax_cols = ["band", "annual_tax_npr", "verified"]
    rates = first_per_key(matches, join_keys, [desc("above_kw"), "band"]).select(
        *join_keys, *tax_cols
    )
    # Replicate provinces across salt buckets so the join stays parallel even without a broadcast.
    salt = explode(sequence(lit(0), lit(_MODEL_SALT_BUCKETS - 1)))
    provinces = (
        bands.select("province_name").dropna().distinct().withColumn("share", salt)
    )
    model_provinces = (
        models_with_power.withColumn(
            "share", pmod(F.hash("vehicle_key"), _MODEL_SALT_BUCKETS)
        )
        .join(provinces, "share")
        .select("vehicle_key", "province_name", *power_cols)
    )
    return lookup(model_provinces, rates, join_keys)
