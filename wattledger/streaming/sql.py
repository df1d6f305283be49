"""DuckDB reference SQL that the tests use to verify the streaming jobs' final results."""

from wattledger.cleaning.sql import CATALOG_CLEAN, PRICE_CHANGE_CLEAN
from wattledger.warehouse.sql import PRICE_CHANGE_INCREMENTAL_LOAD

STREAM_PRICE_CHANGE_INGEST = f"""
SELECT * FROM ({PRICE_CHANGE_INCREMENTAL_LOAD}) WHERE delivered_on IS NOT NULL
"""

STREAM_LATEST_CATALOG = f"""
SELECT DISTINCT ON (natural_key) natural_key, min(as_of_date) OVER vehicle AS first_seen_date,
       as_of_date AS last_seen_date, count(*) OVER vehicle AS lines, price_lo_npr, price_hi_npr,
       price_mid_npr, battery_kwh, range_km, motor_kw
FROM ({CATALOG_CLEAN}) WINDOW vehicle AS (PARTITION BY natural_key)
ORDER BY as_of_date DESC, line_id DESC
"""

STREAM_WEEKLY_PRICE_MOVES = f"""
WITH moves AS (
    SELECT DISTINCT date_trunc('week', change_date)::date AS week_start,
           coalesce(kind_code, '(unknown)') AS kind_code,
           coalesce(brand_name, '(unknown)') AS brand_name, natural_event_key,
           if(old_price_npr > 0 AND new_price_npr > 0, old_price_npr - new_price_npr, NULL) AS cut
    FROM ({PRICE_CHANGE_CLEAN})
)
SELECT week_start, kind_code, brand_name, count(*) AS events, count(*) FILTER (cut < 0) AS rises,
       count(*) FILTER (cut > 0) AS cuts,
       (max(cut) FILTER (cut > 0))::decimal(14,2) AS largest_cut_npr
FROM moves GROUP BY ALL
"""

STREAM_PRICE_DROP_ALERTS = f"""
SELECT DISTINCT ON (natural_event_key) natural_event_key, change_date, vehicle_key, variant_name,
       old_price_npr, new_price_npr, (old_price_npr - new_price_npr)::decimal(14,2) AS saving_npr,
       detail_url
FROM ({PRICE_CHANGE_CLEAN}) JOIN dim_vehicle USING (natural_key)
WHERE new_price_npr > 0 AND new_price_npr * 100 <= old_price_npr * 95
  AND natural_event_key NOT IN (SELECT natural_event_key FROM fact_price_change)
ORDER BY as_of_date, line_id
"""
