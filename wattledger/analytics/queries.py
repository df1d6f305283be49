"""Entry points that run the views, panels and analyses over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics import history, lineage, market, panels, sketches, views
from wattledger.analytics.panels import DashboardFilters
from wattledger.cleaning.queries import price_events, tax_band_clean
from wattledger.cleaning.tax import current_tax_bands
from wattledger.runtime import materialize
from wattledger.sources.tables import read_table

# Example buyer shortlist: two car brands, a budget of 50 lakh, and published range.
SHORTLIST_FILTERS = DashboardFilters(
    kinds=("car",),
    brands=("Quorvanth", "Zelmuthra"),
    budget_lakh=50,
    use_estimated_range=False,
)


def latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog: every vehicle with its latest snapshot."""
    return views.latest_catalog(
        _read_snapshots(spark, data_dir), _read_vehicles(spark, data_dir)
    )


def brand_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current models, prices, battery capacity, range and missing data per brand."""
    return views.brand_market_summary(latest_catalog(spark, data_dir))


def spec_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current models missing each specification, per vehicle kind."""
    return views.spec_completeness(latest_catalog(spark, data_dir))


def price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all price events by date, newest first, then by the size of the change."""
    return views.price_movers(_read_price_events(spark, data_dir))


def buyer_value_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current models that have a price and a range by price per kilometre."""
    return views.buyer_value_picks(materialize(latest_catalog(spark, data_dir)))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five ETL runs, to verify a load."""
    return views.recent_runs(read_table(spark, data_dir, "etl_runs"))


def models_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current cars and bikes, to verify a load."""
    return views.models_per_kind(latest_catalog(spark, data_dir))


def known_cycle_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 current models with a test cycle, to verify that detail pages were loaded."""
    return views.known_cycle_examples(latest_catalog(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options for the dashboard sidebar."""
    return panels.filter_options(latest_catalog(spark, data_dir))


def market_explorer(
    spark: SparkSession, data_dir: str, choices: DashboardFilters = SHORTLIST_FILTERS
) -> DataFrame:
    """Return the current models that match the sidebar filters."""
    display_cols = (
        "price_mid_npr",
        "price_lakh",
        "range_for_chart",
        "range_cycle",
        "battery_kwh",
    )
    return _read_filtered_models(spark, data_dir, choices).select(
        "vehicle_key", *views.MODEL_NAMES, *display_cols
    )


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market KPIs: model count, brand count, median price and median range."""
    return panels.market_kpis(_read_filtered_models(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of current prices by vehicle kind."""
    return panels.price_histogram(latest_catalog(spark, data_dir))


def price_vs_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the scatter plot of price against range."""
    return panels.price_vs_range(_read_filtered_models(spark, data_dir))


def buyer_finder(
    spark: SparkSession, data_dir: str, choices: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Rank the models within budget that meet the range and battery minimums, cheapest first."""
    return panels.buyer_finder(
        materialize(_read_filtered_models(spark, data_dir, choices)), choices
    )


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 brands with the most current models."""
    return panels.top_brands(latest_catalog(spark, data_dir))


def best_value_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 current models with the lowest price per kilometre of range."""
    return panels.best_value_models(latest_catalog(spark, data_dir))


def recent_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent price changes, flagging those shown in the chart."""
    return panels.recent_price_movers(_read_price_events(spark, data_dir))


def missing_spec_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null percentages of test cycle and battery capacity for current models, per kind."""
    return panels.missing_spec_rates(latest_catalog(spark, data_dir))


def catalog_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles added, removed or repriced on each snapshot date."""
    return history.daily_changes(_read_snapshots(spark, data_dir))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constant-price intervals per vehicle."""
    return history.price_intervals(_read_snapshots(spark, data_dir))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily matched-model price index per vehicle kind."""
    return history.price_index(_read_snapshots(spark, data_dir))


def spec_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshot row counts and specification coverage, to detect missed runs."""
    return history.coverage_trend(_read_snapshots(spark, data_dir))


def price_change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price increases and decreases by month, kind and brand, with subtotals."""
    return market.monthly_price_changes(_read_price_events(spark, data_dir))


def price_range_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current models on the Pareto frontier of price and range."""
    return market.price_range_frontier(latest_catalog(spark, data_dir))


def annual_tax_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current model's annual tax in every province."""
    bands = current_tax_bands(tax_band_clean(spark, data_dir))
    return market.annual_tax(latest_catalog(spark, data_dir), bands)


def vehicle_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dimension rows that represent the same vehicle under different names or spellings."""
    return lineage.alias_groups(_read_vehicles(spark, data_dir))


def price_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each price event's chain of earlier changes; a gap indicates a missed event."""
    return lineage.price_chains(_read_price_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per day and vehicle kind."""
    return sketches.price_quantiles(_read_snapshots(spark, data_dir))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct event and vehicle counts in each price-change delivery."""
    return sketches.feed_cardinality(price_events(spark, data_dir))


def approx_most_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent vehicles in the price-change feed, with approximate line counts."""
    return sketches.most_repriced(price_events(spark, data_dir))


def _read_filtered_models(
    spark: SparkSession, data_dir: str, choices: DashboardFilters = DashboardFilters()
) -> DataFrame:
    snapshots = _read_snapshots(spark, data_dir)
    vehicles = panels.filter_by_kind_and_brand(_read_vehicles(spark, data_dir), choices)
    if choices.brands is not None:
        # Filter early, since Spark can't push this down past the latest-snapshot selection.
        snapshots = snapshots.join(vehicles, "vehicle_key", "left_semi")
    return panels.apply_dashboard_filters(
        views.latest_catalog(snapshots, vehicles), choices
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_catalog_snapshot")


def _read_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_price_change")


def _read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_vehicle")
