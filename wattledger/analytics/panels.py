"""Datasets for the dashboard panels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from wattledger.analytics.views import MODEL_NAMES, RANGES, mover_order
from wattledger.cleaning.price_changes import EVENT_VALUE_COLUMNS
from wattledger.functions.measures import comparable_range
from wattledger.functions.numbers import to_lakh
from wattledger.operators.dedupe import top_rows
from wattledger.operators.medians import exact_medians
from wattledger.operators.ordering import with_ascending_rank, with_row_number
from wattledger.runtime import materialize
from wattledger.settings import RUPEES_PER_LAKH

MIN_BUDGET_SLIDER_LAKH = 10.0


@dataclass(frozen=True)
class DashboardFilters:
    """User-selected dashboard filters. None, or a minimum of 0, disables a filter."""

    kinds: Sequence[str] | None = None
    brands: Sequence[str] | None = None
    budget_lakh: float | None = None
    use_estimated_range: bool = True
    min_range_km: float = 200
    min_battery_kwh: float = 0


def filter_by_kind_and_brand(models: DataFrame, choices: DashboardFilters) -> DataFrame:
    """Filter models to the selected kinds and brands, ignoring the budget."""
    for column, selected in (
        ("kind_code", choices.kinds),
        ("brand_name", choices.brands),
    ):
        if selected is not None:
            models = models.filter(col(column).isin(list(selected)))
    return models


def apply_dashboard_filters(
    models: DataFrame, choices: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Apply the sidebar filters and add `price_lakh` and `range_for_chart`.

    Models without a price always pass the budget filter, so they aren't hidden from buyers.
    """
    filtered = filter_by_kind_and_brand(models, choices)
    if choices.budget_lakh is not None:
        budget = Decimal(str(choices.budget_lakh)) * RUPEES_PER_LAKH
        filtered = filtered.filter(zeroifnull("price_mid_npr") <= budget)
    chart_range = comparable_range() if choices.use_estimated_range else col("range_km")
    return filtered.withColumns(
        {"price_lakh": to_lakh(col("price_mid_npr")), "range_for_chart": chart_range}
    )


def filter_options(models: DataFrame) -> DataFrame:
    """Return sidebar kinds and brands, their alphabetical positions and the slider maximum."""
    brands = materialize(
        models.groupBy("kind_code", "brand_name").agg(
            F.max("price_mid_npr").alias("dearest")
        )
    )
    labels = brands.unpivot([], ["kind_code", "brand_name"], "list", "label").distinct()
    positions = with_row_number(labels, "place", ["label"], group=["list"])

    def get_positions(column: str, alias: str) -> DataFrame:
        return (
            positions.filter(col("list") == column)
            .select("label", "place")
            .toDF(column, alias)
        )

    max_price_lakh = to_lakh(brands.agg(F.max("dearest")).scalar())
    return (
        brands.join(get_positions("kind_code", "kind_position"), "kind_code")
        .join(get_positions("brand_name", "brand_position"), "brand_name")
        .select("kind_code", "brand_name", "kind_position", "brand_position")
        .withColumn(
            "budget_max_lakh", greatest(max_price_lakh, lit(MIN_BUDGET_SLIDER_LAKH))
        )
    )


def market_kpis(explored: DataFrame) -> DataFrame:
    """Return one row with the model and brand counts and the exact median price and range."""
    models = materialize(
        explored.select("brand_name", "price_mid_npr", "range_for_chart")
    )
    values = models.unpivot(
        [], ["price_mid_npr", "range_for_chart"], "measure", "value"
    )
    is_price = col("measure") == "price_mid_npr"
    medians = exact_medians(values, ["measure"], "value", "median").agg(
        struct(
            to_lakh(F.max(when(is_price, col("median")))).alias("median_price_lakh"),
            F.max(when(~is_price, col("median"))).alias("median_range_km"),
        )
    )
    counts = models.agg(F.count("*"), count_distinct("brand_name")).toDF(
        "models", "brands"
    )
    return counts.withColumn("medians", medians.scalar()).select(
        "models", "brands", "medians.*"
    )


def price_histogram(explored: DataFrame, bins: int = 30) -> DataFrame:
    """Count models per kind in equal-width bins between the minimum and maximum price."""
    priced = explored.filter(isnotnull("price_mid_npr"))
    prices = materialize(priced.groupBy("kind_code", "price_mid_npr").count())
    min_price, max_price = prices.agg(
        F.min("price_mid_npr"), F.max("price_mid_npr")
    ).first()
    start = min_price or Decimal(0)
    span = (max_price or 0) - (min_price or Decimal(0))

    scaled_offset = (col("price_mid_npr") - lit(start)) * bins
    bin_index = least(
        call_function("div", scaled_offset, lit(span or 1)), lit(bins - 1)
    )
    counts = prices.groupBy("kind_code", bin_index.cast("int").alias("bin")).agg(
        F.sum("count").alias("models")
    )
    lower, upper = (
        to_lakh(lit(start) + (lit(span) * (col("bin") + step)).cast("double") / bins)
        for step in (0, 1)
    )
    return counts.select(
        "kind_code",
        "bin",
        lower.alias("bin_from_lakh"),
        upper.alias("bin_to_lakh"),
        "models",
    )


def price_vs_range(explored: DataFrame) -> DataFrame:
    """Return one scatter plot point per model that has both a price and a range."""
    axis_cols = ["price_lakh", "range_for_chart"]
    detail_cols = ["range_cycle", "battery_kwh", "spec_source"]
    points = explored.dropna(subset=axis_cols)
    return points.select(
        "vehicle_key", "brand_name", "model_name", *axis_cols, *detail_cols
    )


def buyer_finder(
    explored: DataFrame, choices: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Return models known to meet the range and battery minimums, ranked by ascending price."""
    minimums = {
        "range_for_chart": choices.min_range_km,
        "battery_kwh": choices.min_battery_kwh,
    }
    for column, minimum in minimums.items():
        if minimum:
            explored = explored.filter(col(column) >= Decimal(str(minimum)))
    return with_ascending_rank(explored, "sort_rank", "price_mid_npr").select(
        "vehicle_key",
        "sort_rank",
        *MODEL_NAMES,
        "price_mid_npr",
        "price_lo_npr",
        "price_hi_npr",
        "battery_kwh",
        *RANGES,
        "motor_kw",
        "npr_per_km",
        "spec_source",
        "detail_url",
    )


def top_brands(models: DataFrame, count: int = 20) -> DataFrame:
    """Return the brands with the most models, treating each kind and brand pair separately."""
    brands = models.groupBy("kind_code", "brand_name").agg(
        F.count("*").alias("model_count")
    )
    top = top_rows(brands, [desc("model_count"), "kind_code", "brand_name"], count)
    return top.select("kind_code", "brand_name", "position", "model_count")


def best_value_models(models: DataFrame, count: int = 15) -> DataFrame:
    """Return the models with the lowest price per kilometre of range."""
    candidates = models.filter(isnotnull("npr_per_km"))
    return top_rows(
        candidates, ["npr_per_km", "natural_key", "vehicle_key"], count
    ).select(
        "vehicle_key",
        "position",
        "brand_name",
        "model_name",
        "price_mid_npr",
        *RANGES,
        "npr_per_km",
        "npr_per_kwh",
    )


def recent_price_movers(
    events: DataFrame, count: int = 200, charted: int = 25
) -> DataFrame:
    """Return the most recent price changes.

    The first `charted` rows are flagged `in_chart`, unless every returned `pct_change` is null.
    """
    top = top_rows(
        events, [*mover_order(), "natural_event_key", "price_change_key"], count
    )
    has_any_pct_change = F.count("pct_change").over(Window.partitionBy()) > 0
    in_chart = (col("position") <= charted) & has_any_pct_change
    return top.select(
        "price_change_key",
        "position",
        in_chart.alias("in_chart"),
        "change_date",
        *EVENT_VALUE_COLUMNS,
    )


def missing_spec_rates(models: DataFrame) -> DataFrame:
    """Return the null percentages of test cycle and battery capacity per vehicle kind."""
    metrics = {"missing_cycle": "range_cycle", "missing_battery": "battery_kwh"}
    rates = [
        (count_if(isnull(column)) * 100 / F.count("*")).alias(metric)
        for metric, column in metrics.items()
    ]
    return (
        models.groupBy("kind_code")
        .agg(*rates)
        .unpivot("kind_code", None, "metric", "pct")
    )


def dashboard_panels(
    models: DataFrame, events: DataFrame, choices: DashboardFilters
) -> dict[str, Callable[[], DataFrame]]:
    """Map each panel name to a callable that builds its DataFrame.

    `top_brands` ignores the budget; `filter_options` and `recent_price_movers` ignore all filters.
    """
    filtered = apply_dashboard_filters(models, choices)
    return {
        "filter_options": partial(filter_options, models),
        "market_kpis": partial(market_kpis, filtered),
        "price_histogram": partial(price_histogram, filtered),
        "price_vs_range": partial(price_vs_range, filtered),
        "buyer_finder": partial(buyer_finder, filtered, choices),
        "top_brands": partial(top_brands, filter_by_kind_and_brand(models, choices)),
        "best_value_models": partial(best_value_models, filtered),
        "recent_price_movers": partial(recent_price_movers, events),
        "missing_spec_rates": partial(missing_spec_rates, filtered),
    }
