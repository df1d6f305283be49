"""DuckDB SQL reference implementations, used to test the jobs that read no detail pages."""

from wattledger.analytics import sql as analytics
from wattledger.cleaning.sql import CATALOG_CLEAN
from wattledger.functions.sql import price_per_unit
from wattledger.quality.sql import CATALOG_QUALITY_GATE, PRICE_CHANGE_QUARANTINE

DAILY_ETL_CSV_ONLY = f"""
WITH loaded AS (
    SELECT *, {price_per_unit("range_km")} AS npr_per_km, {price_per_unit("battery_kwh")} AS npr_per_kwh,
           'csv' AS spec_source
    FROM ({CATALOG_CLEAN})
    WHERE as_of_date NOT IN (SELECT as_of_date FROM ({CATALOG_QUALITY_GATE}) WHERE NOT passed)
      AND as_of_date NOT IN (SELECT as_of_date FROM ({PRICE_CHANGE_QUARANTINE}))
), stored AS (
    SELECT natural_key, s.* FROM fact_catalog_snapshot s JOIN dim_vehicle USING (vehicle_key)
)
SELECT DISTINCT ON (natural_key) natural_key, as_of_date, detail_url, price_lo_npr, price_hi_npr,
       price_mid_npr, battery_kwh, range_km, range_cycle, range_km_wltp_est, motor_kw, npr_per_km,
       npr_per_kwh, spec_source
FROM (FROM loaded UNION ALL BY NAME FROM stored) LEFT JOIN dim_vehicle USING (natural_key)
ORDER BY as_of_date DESC, line_id NULLS LAST
"""

DASHBOARD_RESULTS = {
    "latest_catalog": analytics.LATEST_CATALOG,
    "brand_market_summary": analytics.BRAND_MARKET_SUMMARY,
    "spec_completeness": analytics.SPEC_COMPLETENESS,
    "price_movers": analytics.PRICE_MOVERS,
    "buyer_value_picks": analytics.BUYER_VALUE_PICKS,
    "filter_options": analytics.FILTER_OPTIONS,
    "market_kpis": analytics.MARKET_KPIS,
    "price_histogram": analytics.PRICE_HISTOGRAM,
    "price_vs_range": analytics.PRICE_VS_RANGE,
    "buyer_finder": analytics.BUYER_FINDER,
    "top_brands": analytics.TOP_BRANDS,
    "best_value_models": analytics.BEST_VALUE_MODELS,
    "recent_price_movers": analytics.RECENT_PRICE_MOVERS,
    "missing_spec_rates": analytics.MISSING_SPEC_RATES,
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS result_name, count(*) AS row_count FROM ({query})"
    for name, query in DASHBOARD_RESULTS.items()
)
