"""DuckDB reference queries that the tests use to verify the warehouse loads.

New surrogate keys are arbitrary, so the dimension queries return null in their place.
"""

from wattledger.cleaning.sql import (
    BRAND_SNAPSHOT_CLEAN,
    CATALOG_CLEAN,
    PRICE_CHANGE_CLEAN,
    clean_variants,
    enriched_catalog,
)
from wattledger.functions.sql import estimate, price_per_unit, yyyymmdd
from wattledger.quality.sql import CATALOG_QUALITY_GATE
from wattledger.warehouse.queries import REVISED_CYCLE_FACTORS

STORED_DATES = """
SELECT as_of_date AS full_date FROM fact_catalog_snapshot
UNION SELECT change_date FROM fact_price_change
"""

WAREHOUSE_INIT = f"""
SELECT 'dim_brand' AS table_name, count(*) AS row_count FROM dim_brand
UNION ALL SELECT 'dim_vehicle', count(*) FROM dim_vehicle
UNION ALL SELECT 'fact_catalog_snapshot', count(*) FROM fact_catalog_snapshot
UNION ALL SELECT 'fact_price_change', count(*) FROM fact_price_change
UNION ALL SELECT 'etl_runs', count(*) FROM etl_runs
UNION ALL SELECT 'dim_vehicle_kind', 2
UNION ALL SELECT 'dim_date', count(*) FROM ({STORED_DATES})
UNION ALL SELECT 'etl_watermark', least(count(*), 1) FROM fact_price_change
UNION ALL SELECT unnest([
    'dim_province', 'dim_tax_band', 'fact_variant_spec', 'processed_files', 'staging_ev_tracker',
    'staging_price_changes', 'staging_brand_snapshot', 'staging_provincial_tax',
    'staging_model_details'
]), 0
"""

DIM_DATE_LOAD = f"""
SELECT {yyyymmdd("full_date")} AS date_key, full_date, year(full_date)::int AS year,
       quarter(full_date)::int AS quarter, month(full_date)::int AS month,
       monthname(full_date) AS month_name, week(full_date)::int AS week_of_year,
       dayofweek(full_date)::int AS day_of_week, dayname(full_date) AS day_name,
       isodow(full_date) >= 6 AS is_weekend, full_date NOT IN ({STORED_DATES}) AS is_new
FROM (
    {STORED_DATES}
    UNION SELECT as_of_date FROM tracker_feed
    UNION SELECT change_date FROM ({PRICE_CHANGE_CLEAN})
)
"""


def _upsert_action_sql(existing_key: str, incoming_key: str) -> str:
    return f"""CASE WHEN {existing_key} IS NULL THEN 'inserted'
        WHEN {incoming_key} IS NULL THEN 'untouched' ELSE 'updated' END AS action"""


DIM_BRAND_UPSERT = f"""
WITH named AS (
    SELECT kind_code, brand_name,
           any_value(distributor ORDER BY as_of_date DESC, line_id DESC) AS distributor
    FROM (FROM ({CATALOG_CLEAN}) UNION ALL BY NAME FROM ({BRAND_SNAPSHOT_CLEAN})) GROUP BY ALL
)
SELECT kind_code, brand_name, brand_key, coalesce(n.distributor, d.distributor) AS distributor,
       {_upsert_action_sql("brand_key", "n.brand_name")}
FROM dim_brand d FULL JOIN named n USING (kind_code, brand_name)
"""

DIM_VEHICLE_UPSERT = f"""
WITH listed AS (
    SELECT natural_key,
           first(COLUMNS(['kind_code', 'brand_name', 'model_name']) ORDER BY as_of_date, line_id),
           any_value(COLUMNS(['detail_url', 'body_type']) ORDER BY as_of_date DESC, line_id DESC),
           min(as_of_date) AS first_day, max(as_of_date) AS last_day
    FROM ({enriched_catalog("staged_variants")}) GROUP BY natural_key
)
SELECT natural_key, vehicle_key, coalesce(d.kind_code, l.kind_code) AS kind_code,
       coalesce(d.brand_name, l.brand_name) AS brand_name,
       coalesce(d.model_name, l.model_name) AS model_name,
       coalesce(l.detail_url, d.detail_url) AS detail_url,
       coalesce(l.body_type, d.body_type) AS body_type,
       last_day IS NOT NULL OR is_active AS is_active,
       if(vehicle_key IS NULL, first_day, first_seen_date) AS first_seen_date,
       coalesce(last_day, last_seen_date) AS last_seen_date, {_upsert_action_sql("vehicle_key", "last_day")}
FROM dim_vehicle d FULL JOIN listed l USING (natural_key)
"""

_SNAPSHOT_VALUES = """brand_key, kind_code, price_lo_npr, price_hi_npr, price_mid_npr, battery_kwh,
    range_km, range_cycle, range_km_wltp_est, motor_kw, dc_charge_kw, seating, npr_per_km,
    npr_per_kwh, spec_source"""

CATALOG_SNAPSHOT_UPSERT = f"""
WITH incoming AS (
    SELECT DISTINCT ON (as_of_date, vehicle_key) c.*, vehicle_key, brand_key
    FROM ({enriched_catalog("staged_variants")}) c
    JOIN dim_brand USING (kind_code, brand_name) JOIN dim_vehicle USING (natural_key)
    ORDER BY line_id DESC
), stored AS (SELECT as_of_date, vehicle_key, date_key AS stored_key FROM fact_catalog_snapshot)
SELECT as_of_date, vehicle_key, coalesce(stored_key, date_key) AS date_key, {_SNAPSHOT_VALUES},
       {_upsert_action_sql("stored_key", "line_id")}
FROM incoming LEFT JOIN stored USING (as_of_date, vehicle_key)
UNION ALL
SELECT as_of_date, vehicle_key, date_key, {_SNAPSHOT_VALUES}, 'untouched'
FROM fact_catalog_snapshot ANTI JOIN incoming USING (as_of_date, vehicle_key)
"""

VARIANT_SPEC_UPSERT = f"""
SELECT DISTINCT ON (as_of_date, vehicle_key, variant_name) as_of_date, vehicle_key, variant_name,
       battery_kwh, range_km, range_cycle, {estimate()} AS range_km_wltp_est, motor_kw,
       dc_charge_kw, seating, drivetrain, price_npr, v.detail_url
FROM ({clean_variants("staged_variants")}) v JOIN dim_vehicle USING (natural_key)
ORDER BY record_id DESC
"""

_EVENTS_WITH_CURSOR = f"""
events AS ({PRICE_CHANGE_CLEAN}), cursors AS (
    SELECT as_of_date,
           greatest((SELECT max(change_date) FROM fact_price_change),
                    (SELECT max(change_date) FROM events e WHERE e.as_of_date < d.as_of_date))
               AS cursor_date
    FROM (SELECT DISTINCT as_of_date FROM price_change_feed) d
), offered AS (
    SELECT *, coalesce(change_date > cursor_date, true) AS is_accepted,
           natural_event_key NOT IN (SELECT natural_event_key FROM fact_price_change) AS is_new
    FROM events JOIN cursors USING (as_of_date)
)
"""


def _fact_after_insert_sql(condition: str) -> str:
    columns = """natural_event_key, change_date, date_key, vehicle_key, kind_code, brand_name,
        model_name, variant_name, old_price_npr, new_price_npr, pct_change"""
    return f"""
    WITH {_EVENTS_WITH_CURSOR}, inserted AS (
        SELECT DISTINCT ON (natural_event_key) * FROM offered WHERE {condition}
        ORDER BY as_of_date, line_id
    )
    SELECT {columns}, as_of_date AS delivered_on
    FROM inserted LEFT JOIN (SELECT natural_key, vehicle_key FROM dim_vehicle) USING (natural_key)
    UNION ALL SELECT {columns}, NULL FROM fact_price_change
    """


PRICE_CHANGE_INCREMENTAL_LOAD = _fact_after_insert_sql("is_new AND is_accepted")

PRICE_CHANGE_FULL_RELOAD = _fact_after_insert_sql("is_new")

PRICE_CHANGE_CURSOR_LOG = f"""
WITH {_EVENTS_WITH_CURSOR}
SELECT as_of_date, c.cursor_date AS cursor_before, count(line_id) AS offered,
       count(*) FILTER (is_accepted) AS accepted,
       count(DISTINCT natural_event_key) FILTER (is_accepted AND is_new) AS inserted,
       coalesce(max(change_date) FILTER (is_accepted), c.cursor_date) AS cursor_after
FROM cursors c LEFT JOIN offered USING (as_of_date) GROUP BY as_of_date, c.cursor_date
"""

LATE_PRICE_CHANGES = f"""
WITH {_EVENTS_WITH_CURSOR}
SELECT DISTINCT ON (natural_event_key) natural_event_key, change_date, natural_key, variant_name,
       old_price_npr, new_price_npr, as_of_date AS delivered_on, cursor_date,
       (as_of_date - change_date)::int AS days_late
FROM offered
WHERE is_new AND natural_event_key NOT IN (SELECT natural_event_key FROM offered WHERE is_accepted)
ORDER BY as_of_date, line_id
"""

DELISTED_VEHICLES = """
WITH recent AS (SELECT DISTINCT as_of_date FROM fact_catalog_snapshot ORDER BY 1 DESC LIMIT 3)
SELECT DISTINCT ON (vehicle_key) vehicle_key, natural_key, as_of_date AS last_snapshot_date,
       price_mid_npr AS last_price_mid_npr,
       ((SELECT max(as_of_date) FROM recent) - as_of_date)::int AS days_absent
FROM dim_vehicle LEFT JOIN fact_catalog_snapshot USING (vehicle_key)
WHERE is_active AND EXISTS (FROM recent) AND vehicle_key NOT IN (
    SELECT vehicle_key FROM fact_catalog_snapshot JOIN recent USING (as_of_date)
)
ORDER BY as_of_date DESC
"""

RANGE_ESTIMATE_RESTATE = f"""
WITH restated AS (
    SELECT *, {estimate(REVISED_CYCLE_FACTORS)} AS new_estimate,
           {price_per_unit("coalesce(nullif(new_estimate, 0), range_km)")} AS new_price
    FROM fact_catalog_snapshot
)
SELECT snapshot_key, as_of_date, vehicle_key, r.range_km_wltp_est AS old_estimate,
       new_estimate AS range_km_wltp_est, r.npr_per_km AS old_npr_per_km, new_price AS npr_per_km
FROM restated r
WHERE new_estimate IS DISTINCT FROM r.range_km_wltp_est OR new_price IS DISTINCT FROM r.npr_per_km
"""

PRICE_CHANGE_RELINK = """
WITH orphans AS (
    SELECT price_change_key, kind_code || '|' || brand_name || '|' || model_name AS natural_key
    FROM fact_price_change WHERE vehicle_key IS NULL
)
SELECT price_change_key, natural_key,
       CASE WHEN vehicle_key IS NOT NULL THEN 'linked' WHEN natural_key IS NULL THEN 'incomplete'
            ELSE 'unknown' END AS outcome,
       vehicle_key
FROM orphans LEFT JOIN dim_vehicle USING (natural_key)
"""

KEY_CHECKED_LOAD = f"""
WITH catalog AS ({CATALOG_CLEAN}), sound AS (
    FROM catalog ANTI JOIN (FROM ({CATALOG_QUALITY_GATE}) WHERE NOT passed) USING (as_of_date)
), judged AS (
    SELECT as_of_date,
           as_of_date NOT IN (FROM ({STORED_DATES}) UNION SELECT as_of_date FROM sound) AS no_date,
           [kind_code, brand_name] NOT IN (
               SELECT [kind_code, brand_name] FROM (FROM dim_brand UNION ALL BY NAME FROM sound)
           ) AS no_brand,
           natural_key NOT IN (
               SELECT natural_key FROM dim_vehicle UNION SELECT natural_key FROM sound
           ) AS no_vehicle,
           line_id > min(line_id) OVER (PARTITION BY as_of_date, natural_key) OR EXISTS (
               FROM fact_catalog_snapshot s JOIN dim_vehicle v USING (vehicle_key)
               WHERE s.as_of_date = catalog.as_of_date AND v.natural_key = catalog.natural_key
           ) AS repeats
    FROM catalog
), days AS (
    SELECT as_of_date, count(no_date) AS offered, count(*) FILTER (no_date) AS missing_date,
           count(*) FILTER (no_brand) AS missing_brand,
           count(*) FILTER (no_vehicle) AS missing_vehicle,
           count(*) FILTER (repeats AND NOT no_vehicle) AS repeated_keys,
           missing_date + missing_brand + missing_vehicle + repeated_keys = 0 AS accepted
    FROM (SELECT DISTINCT as_of_date FROM tracker_feed) LEFT JOIN judged USING (as_of_date)
    GROUP BY as_of_date
)
SELECT *, (SELECT count(*) FROM fact_catalog_snapshot)
          + (sum(if(accepted, offered, 0)) OVER (ORDER BY as_of_date))::BIGINT AS fact_rows
FROM days
"""
