"""DuckDB reference SQL used to test the analytical views, dashboard panels and analyses."""

from wattledger.cleaning.sql import CURRENT_TAX_BANDS
from wattledger.functions.sql import exact_divide

LATEST_CATALOG = """
SELECT vehicle_key, as_of_date, natural_key, v.kind_code, brand_name, model_name, detail_url,
       price_lo_npr, price_hi_npr, price_mid_npr, battery_kwh, range_km, range_cycle,
       range_km_wltp_est, motor_kw, dc_charge_kw, seating, npr_per_km, npr_per_kwh, spec_source
FROM dim_vehicle v JOIN fact_catalog_snapshot USING (vehicle_key)
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY vehicle_key)
"""

MODELS_SUBQUERY = f"""(
    SELECT *, price_mid_npr::double / 100000 AS price_lakh,
           coalesce(range_km_wltp_est, range_km) AS range_for_chart
    FROM ({LATEST_CATALOG})
)"""


def _mean_sql(column: str, precision: int, scale: int) -> str:
    return exact_divide(f"sum({column})", f"count({column})", precision, scale)


BRAND_MARKET_SUMMARY = f"""
SELECT kind_code, brand_name, count(*) AS model_count,
       {_mean_sql("price_mid_npr", 14, 0)} AS avg_price_mid_npr,
       min(price_lo_npr)::decimal(14,0) AS min_price_npr,
       max(price_hi_npr)::decimal(14,0) AS max_price_npr,
       {_mean_sql("battery_kwh", 10, 2)} AS avg_battery_kwh,
       {_mean_sql("range_km_wltp_est", 10, 1)} AS avg_range_wltp_est,
       {exact_divide("100 * (count(*) - count(battery_kwh))", "count(*)", 4, 1)} AS pct_missing_battery
FROM {MODELS_SUBQUERY} GROUP BY ALL
"""

SPEC_COMPLETENESS = f"""
SELECT kind_code, count(*) AS models, models - count(battery_kwh) AS missing_battery,
       models - count(range_km) AS missing_range, models - count(range_cycle) AS missing_cycle,
       models - count(motor_kw) AS missing_motor,
       {exact_divide("100 * count(range_cycle)", "models", 4, 1)} AS pct_with_cycle
FROM {MODELS_SUBQUERY} GROUP BY kind_code
"""

_PRICE_CHANGE_COLUMNS = """change_date, kind_code, brand_name, model_name, variant_name, old_price_npr,
    new_price_npr, pct_change"""
_MOVER_ORDER = "change_date DESC, abs(pct_change) DESC NULLS LAST"

PRICE_MOVERS = f"""
SELECT price_change_key, rank() OVER (ORDER BY {_MOVER_ORDER}) AS sort_rank, {_PRICE_CHANGE_COLUMNS}
FROM fact_price_change
"""

BUYER_VALUE_PICKS = f"""
SELECT vehicle_key, rank() OVER (ORDER BY npr_per_km NULLS LAST) AS sort_rank, kind_code,
       brand_name, model_name, price_mid_npr, battery_kwh, range_km, range_cycle,
       range_km_wltp_est, motor_kw, npr_per_km, npr_per_kwh, detail_url
FROM {MODELS_SUBQUERY} WHERE price_lakh IS NOT NULL AND range_for_chart IS NOT NULL
"""

RECENT_RUNS = """
SELECT run_id, (row_number() OVER (ORDER BY run_id DESC))::int AS position, status, rows_catalog,
       rows_details, rows_price_chg
FROM etl_runs QUALIFY position <= 5
"""

MODELS_PER_KIND = (
    f"SELECT kind_code, count(*) AS models FROM {MODELS_SUBQUERY} GROUP BY ALL"
)

KNOWN_CYCLE_SPOT_CHECK = f"""
SELECT vehicle_key, brand_name, model_name, range_km, range_cycle, range_km_wltp_est, spec_source
FROM {MODELS_SUBQUERY} WHERE range_cycle IS NOT NULL ORDER BY natural_key LIMIT 20
"""

FILTER_OPTIONS = f"""
SELECT DISTINCT kind_code, brand_name, dense_rank() OVER (ORDER BY kind_code) AS kind_position,
       dense_rank() OVER (ORDER BY brand_name) AS brand_position,
       greatest(max(price_lakh) OVER (), 10) AS budget_max_lakh
FROM {MODELS_SUBQUERY}
"""

MARKET_EXPLORER = f"""
SELECT vehicle_key, kind_code, brand_name, model_name, price_mid_npr, price_lakh,
       range_km AS range_for_chart, range_cycle, battery_kwh
FROM {MODELS_SUBQUERY}
WHERE kind_code = 'car' AND brand_name IN ('Quorvanth', 'Zelmuthra')
  AND coalesce(price_mid_npr, 0) <= 5000000
"""

MARKET_KPIS = f"""
SELECT count(*) AS models, count(DISTINCT brand_name) AS brands,
       median(price_mid_npr::decimal(15,3))::double / 100000 AS median_price_lakh,
       median(range_for_chart::decimal(15,3))::double AS median_range_km
FROM {MODELS_SUBQUERY}
"""

PRICE_HISTOGRAM = f"""
WITH binned AS (
    SELECT kind_code, min(price_mid_npr) OVER () AS low, max(price_mid_npr) OVER () - low AS span,
           ((price_mid_npr - low) * 100)::bigint AS cents_above,
           if(span = 0, 0, least(29, 30 * cents_above // (span * 100)::bigint))::int AS bin
    FROM {MODELS_SUBQUERY} WHERE price_mid_npr IS NOT NULL
)
SELECT kind_code, bin, (low::double + (span * bin)::double / 30) / 100000 AS bin_from_lakh,
       (low::double + (span * (bin + 1))::double / 30) / 100000 AS bin_to_lakh, count(*) AS models
FROM binned GROUP BY ALL
"""

PRICE_VS_RANGE = f"""
SELECT vehicle_key, brand_name, model_name, price_lakh, range_for_chart, range_cycle, battery_kwh,
       spec_source
FROM {MODELS_SUBQUERY} WHERE price_lakh IS NOT NULL AND range_for_chart IS NOT NULL
"""

BUYER_FINDER = f"""
SELECT vehicle_key, rank() OVER (ORDER BY price_mid_npr NULLS LAST) AS sort_rank, kind_code,
       brand_name, model_name, price_mid_npr, price_lo_npr, price_hi_npr, battery_kwh, range_km,
       range_cycle, range_km_wltp_est, motor_kw, npr_per_km, spec_source, detail_url
FROM {MODELS_SUBQUERY} WHERE range_for_chart >= 200
"""

TOP_BRANDS = f"""
SELECT kind_code, brand_name,
       (row_number() OVER (ORDER BY count(*) DESC, kind_code, brand_name))::int AS position,
       count(*) AS model_count
FROM {MODELS_SUBQUERY} GROUP BY kind_code, brand_name QUALIFY position <= 20
"""

BEST_VALUE_MODELS = f"""
SELECT vehicle_key, (row_number() OVER (ORDER BY npr_per_km, natural_key))::int AS position,
       brand_name, model_name, price_mid_npr, range_km, range_cycle, range_km_wltp_est, npr_per_km,
       npr_per_kwh
FROM {MODELS_SUBQUERY} WHERE npr_per_km IS NOT NULL QUALIFY position <= 15
"""

RECENT_PRICE_MOVERS = f"""
WITH newest AS (
    SELECT *, (row_number() OVER (ORDER BY {_MOVER_ORDER}, natural_event_key))::int AS position
    FROM fact_price_change QUALIFY position <= 200
)
SELECT price_change_key, position,
       position <= 25 AND EXISTS (FROM newest WHERE pct_change IS NOT NULL) AS in_chart, {_PRICE_CHANGE_COLUMNS}
FROM newest
"""

MISSING_SPEC_RATES = f"""
SELECT kind_code, unnest(['missing_cycle', 'missing_battery']) AS metric,
       100 * unnest([missing_cycle, missing_battery]) / models AS pct
FROM ({SPEC_COMPLETENESS})
"""

CATALOG_DAILY_CHANGES = """
WITH days AS (
    SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous_date
    FROM (SELECT DISTINCT as_of_date FROM fact_catalog_snapshot) QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT d.*, vehicle_key, price_mid_npr
    FROM days d JOIN fact_catalog_snapshot s ON s.as_of_date = d.previous_date
), later AS (
    SELECT d.*, vehicle_key, price_mid_npr FROM days d JOIN fact_catalog_snapshot USING (as_of_date)
)
SELECT as_of_date, vehicle_key, previous_date,
       CASE WHEN e.vehicle_key IS NULL THEN 'added' WHEN l.vehicle_key IS NULL THEN 'removed'
            WHEN e.price_mid_npr IS DISTINCT FROM l.price_mid_npr THEN 'repriced'
       END AS change_type,
       e.price_mid_npr AS old_price_mid_npr, l.price_mid_npr AS new_price_mid_npr
FROM earlier e FULL JOIN later l USING (as_of_date, previous_date, vehicle_key)
WHERE change_type IS NOT NULL
"""

PRICE_HISTORY_INTERVALS = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_key ORDER BY as_of_date) - row_number()
                  OVER (PARTITION BY vehicle_key, price_lo_npr, price_hi_npr ORDER BY as_of_date)
                  AS island
    FROM fact_catalog_snapshot
)
SELECT vehicle_key, min(as_of_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY vehicle_key ORDER BY valid_from) AS valid_to,
       price_lo_npr, price_hi_npr, count(*) AS snapshots
FROM islands GROUP BY vehicle_key, price_lo_npr, price_hi_npr, island
"""

MARKET_PRICE_INDEX = """
WITH days AS (
    SELECT *, lag(as_of_date) OVER (PARTITION BY kind_code ORDER BY as_of_date) AS previous_date
    FROM (SELECT DISTINCT kind_code, as_of_date FROM fact_catalog_snapshot)
), ratios AS (
    SELECT d.kind_code, d.as_of_date, l.price_mid_npr / e.price_mid_npr AS ratio
    FROM days d JOIN fact_catalog_snapshot l USING (kind_code, as_of_date)
    JOIN fact_catalog_snapshot e ON e.vehicle_key = l.vehicle_key AND e.kind_code = d.kind_code
                                AND e.as_of_date = d.previous_date
    WHERE l.price_mid_npr > 0 AND e.price_mid_npr > 0
)
SELECT kind_code, as_of_date, count(ratio) AS matched, coalesce(geomean(ratio), 1) AS link,
       100 * product(link) OVER (PARTITION BY kind_code ORDER BY as_of_date) AS price_index
FROM days LEFT JOIN ratios USING (kind_code, as_of_date) GROUP BY kind_code, as_of_date
"""

SPEC_COVERAGE_TREND = """
WITH days AS (
    SELECT unnest(generate_series(min(as_of_date), max(as_of_date), INTERVAL 1 DAY))::date
               AS as_of_date
    FROM fact_catalog_snapshot
), grid AS (FROM (SELECT DISTINCT kind_code FROM fact_catalog_snapshot), days)
SELECT kind_code, as_of_date, count(snapshot_key) AS models,
       count(*) FILTER (spec_source = 'detail') AS from_pages, count(battery_kwh) AS with_battery,
       count(range_km) AS with_range, count(range_cycle) AS with_cycle,
       models - lag(models) OVER (PARTITION BY kind_code ORDER BY as_of_date) AS models_change
FROM grid LEFT JOIN fact_catalog_snapshot USING (kind_code, as_of_date)
GROUP BY kind_code, as_of_date
"""

PRICE_CHANGE_ROLLUP = """
WITH moves AS (
    SELECT date_trunc('month', change_date)::date AS month_start,
           coalesce(kind_code, '(unknown)') AS kind, coalesce(brand_name, '(unknown)') AS brand, *
    FROM fact_price_change
)
SELECT CASE grouping(kind, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'kind' ELSE 'month' END AS level,
       month_start, coalesce(kind, '(all)') AS kind_code, coalesce(brand, '(all)') AS brand_name,
       count(*) AS events,
       count(*) FILTER (new_price_npr > old_price_npr AND old_price_npr > 0) AS rises,
       count(*) FILTER (new_price_npr < old_price_npr AND new_price_npr > 0) AS cuts,
       count(DISTINCT vehicle_key) AS vehicles,
       median(pct_change::decimal(11,5))::double AS median_pct
FROM moves GROUP BY month_start, ROLLUP (kind, brand)
"""

PRICE_RANGE_FRONTIER = f"""
WITH rivals AS (
    SELECT vehicle_key, kind_code, brand_name, model_name, price_mid_npr, range_for_chart
    FROM {MODELS_SUBQUERY} WHERE price_mid_npr > 0 AND range_for_chart > 0
)
SELECT * FROM rivals m WHERE NOT EXISTS (
    FROM rivals r
    WHERE r.kind_code = m.kind_code AND r.price_mid_npr <= m.price_mid_npr
      AND r.range_for_chart >= m.range_for_chart
      AND (r.price_mid_npr < m.price_mid_npr OR r.range_for_chart > m.range_for_chart)
)
"""

ANNUAL_TAX_BY_MODEL = rf"""
WITH bands AS ({CURRENT_TAX_BANDS}), by_power AS (
    SELECT *, regexp_extract_all(band, '[0-9]+(\.[0-9]+)?')::double[] AS ends FROM bands
    WHERE regexp_full_match(band, '[0-9]+(\.[0-9]+)?(-[0-9]+(\.[0-9]+)?|\+) kW')
), cases AS (
    SELECT vehicle_key, province_name, kind_code, motor_kw
    FROM {MODELS_SUBQUERY}, (SELECT DISTINCT province_name FROM bands) WHERE motor_kw IS NOT NULL
)
SELECT DISTINCT ON (vehicle_key, c.province_name) c.*, band, annual_tax_npr, verified
FROM cases c LEFT JOIN by_power b
    ON b.province_name = c.province_name AND vehicle_type = 'electric ' || kind_code
   AND ends[1] < motor_kw AND motor_kw <= coalesce(ends[2], 'infinity'::double)
ORDER BY ends[1] DESC, band
"""

VEHICLE_ALIAS_GROUPS = r"""
WITH RECURSIVE folded AS (
    SELECT vehicle_key, kind_code, nullif(detail_url, '') AS address,
           nullif(regexp_replace(lower(brand_name), '[^\pL\pN]', '', 'g'), '') AS brand,
           nullif(regexp_replace(lower(model_name), '[^\pL\pN]', '', 'g'), '') AS model
    FROM dim_vehicle
), links(here, there) AS (
    SELECT a.vehicle_key, b.vehicle_key FROM folded a JOIN folded b USING (address)
    UNION
    SELECT a.vehicle_key, b.vehicle_key FROM folded a JOIN folded b USING (kind_code, brand, model)
), reached(origin, here) AS (
    SELECT vehicle_key, vehicle_key FROM dim_vehicle
    UNION SELECT origin, there FROM reached JOIN links USING (here)
)
SELECT origin AS vehicle_key, min(here) AS group_key, count(*) AS group_size,
       min(first_seen_date) AS group_first_seen
FROM reached JOIN dim_vehicle v ON v.vehicle_key = here GROUP BY origin
"""

PRICE_CHANGE_CHAINS = """
WITH RECURSIVE series AS (
    SELECT *, row_number() OVER (
               PARTITION BY vehicle_key, variant_name ORDER BY change_date, price_change_key
           ) AS place
    FROM fact_price_change WHERE vehicle_key IS NOT NULL
), moves AS (
    SELECT e.price_change_key, e.vehicle_key, e.old_price_npr, e.place,
           arg_max(p.price_change_key, p.place) AS parent_key
    FROM series e LEFT JOIN series p
        ON p.vehicle_key = e.vehicle_key AND p.variant_name IS NOT DISTINCT FROM e.variant_name
       AND p.new_price_npr = e.old_price_npr AND p.place < e.place
    GROUP BY ALL
), chains AS (
    SELECT price_change_key, vehicle_key, parent_key, price_change_key AS root_key, 0 AS depth,
           old_price_npr AS start_price_npr, place > 1 AS follows_gap
    FROM moves WHERE parent_key IS NULL
    UNION ALL
    SELECT m.price_change_key, m.vehicle_key, m.parent_key, root_key, depth + 1, start_price_npr,
           false
    FROM chains c JOIN moves m ON m.parent_key = c.price_change_key
)
SELECT * FROM chains
"""
