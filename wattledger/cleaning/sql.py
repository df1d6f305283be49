"""DuckDB reference SQL used to test the cleaning queries."""

from wattledger.functions.sql import (
    extract_number_text,
    estimate,
    number,
    price_per_unit,
    text,
    raw_vehicle_natural_key,
    yyyymmdd,
)

CATALOG_CLEAN = f"""
WITH typed AS (
    SELECT line_id, as_of_date, {yyyymmdd("as_of_date")} AS date_key,
           lower({text("kind")}) AS kind_code, {text("brand")} AS brand_name,
           {text("model")} AS model_name, {raw_vehicle_natural_key()} AS natural_key,
           {number("price_lo")} AS price_lo_npr, {number("price_hi")} AS price_hi_npr,
           coalesce(round((price_lo_npr + price_hi_npr) * 0.5, 2), price_lo_npr, price_hi_npr)
               ::decimal(14,2) AS price_mid_npr,
           {number("battery_kwh", "decimal(10,3)")} AS battery_kwh,
           {number("range_km", "decimal(10,2)")} AS range_km,
           {number("motor_kw", "decimal(10,3)")} AS motor_kw
    FROM tracker_feed
)
SELECT * FROM typed WHERE kind_code IN ('car', 'bike') AND natural_key IS NOT NULL
"""


def clean_variants(source: str) -> str:
    """Build SQL that cleans a relation with the `staged_variants` schema."""
    return f"""
    SELECT * REPLACE (
               {text("detail_url")} AS detail_url, {text("range_cycle")} AS range_cycle,
               {text("body_type")} AS body_type, {text("drivetrain")} AS drivetrain,
               coalesce({text("variant_name")}, 'Model') AS variant_name
           ),
           {raw_vehicle_natural_key()} AS natural_key
    FROM {source}
    """


def enriched_catalog(variants: str) -> str:
    """Build SQL that enriches the cleaned catalog with variant specifications and all measures.

    `variants` must be a relation with the `staged_variants` schema.
    """
    return f"""
    WITH variants AS (
        SELECT *, max(range_km) OVER (PARTITION BY as_of_date, natural_key) AS longest
        FROM ({clean_variants(variants)})
    ), folded AS (
        SELECT as_of_date, natural_key,
               first(detail_url ORDER BY record_id) AS detail_url,
               first(body_type ORDER BY record_id) AS body_type,
               max(battery_kwh) AS battery_kwh, max(range_km) AS range_km,
               coalesce(any_value(range_cycle ORDER BY record_id) FILTER (range_km = longest),
                        any_value(range_cycle ORDER BY record_id)) AS range_cycle,
               any_value(motor_kw ORDER BY record_id) AS motor_kw,
               any_value(dc_charge_kw ORDER BY record_id) AS dc_charge_kw,
               any_value(seating ORDER BY record_id) AS seating
        FROM variants GROUP BY as_of_date, natural_key
    ), enriched AS (
        SELECT c.* REPLACE (
                   coalesce(v.battery_kwh, c.battery_kwh) AS battery_kwh,
                   coalesce(v.range_km, c.range_km) AS range_km,
                   coalesce(v.motor_kw, c.motor_kw) AS motor_kw
               ),
               if(v.natural_key IS NULL, 'csv', 'detail') AS spec_source,
               v.detail_url, v.body_type, v.range_cycle, v.dc_charge_kw, v.seating
        FROM ({CATALOG_CLEAN}) c
        LEFT JOIN folded v ON v.as_of_date = c.as_of_date AND v.natural_key = c.natural_key
    )
    SELECT *, {estimate()} AS range_km_wltp_est,
           {price_per_unit("coalesce(nullif(range_km_wltp_est, 0), range_km)")} AS npr_per_km,
           {price_per_unit("battery_kwh")} AS npr_per_kwh
    FROM enriched
    """


CATALOG_ENRICH = f"""
SELECT line_id, as_of_date, natural_key, spec_source, detail_url, body_type, battery_kwh, range_km,
       range_cycle, motor_kw, dc_charge_kw, seating
FROM ({enriched_catalog("staged_variants")})
"""

CATALOG_VALUE_MEASURES = f"""
SELECT line_id, as_of_date, natural_key, price_mid_npr, battery_kwh, range_km, range_cycle,
       range_km_wltp_est, npr_per_km, npr_per_kwh
FROM ({enriched_catalog("staged_variants")})
"""

PRICE_CHANGE_CLEAN = rf"""
WITH typed AS (
    SELECT DISTINCT line_id, as_of_date,
           try_cast(regexp_extract(change_date, '^\d\d\d\d-\d\d-\d\d') AS date) AS day,
           lower({text("kind")}) AS kind_code, {text("brand")} AS brand_name,
           {text("model")} AS model_name, {text("variant")} AS variant_name,
           {number("old_price")} AS old_price_npr, {number("new_price")} AS new_price_npr,
           {number("pct_change", "decimal(10,4)")} AS pct_change,
           {raw_vehicle_natural_key()} AS natural_key
    FROM price_change_feed
)
SELECT line_id, as_of_date, day AS change_date, {yyyymmdd("day")} AS date_key,
       * EXCLUDE (line_id, as_of_date, day),
       concat(day, '|', kind_code, '|', brand_name, '|', model_name, '|', variant_name, '|',
              nullif(old_price_npr, 0)::double, '|', nullif(new_price_npr, 0)::double)
           AS natural_event_key
FROM typed WHERE year(day) > 0
"""

BRAND_SNAPSHOT_CLEAN = f"""
SELECT line_id, as_of_date, split_part(dataset, '_', 1) AS kind_code,
       {text("brand")} AS brand_name, {text("distributor")} AS distributor,
       coalesce(try_cast(trunc({extract_number_text("model_count")}::double) AS int), 0) AS model_count,
       {number("min_price")} AS min_price, {number("median_price")} AS median_price,
       {number("max_price")} AS max_price
FROM brand_feed
WHERE dataset IN ('car_brand_snapshot', 'bike_brand_snapshot') AND brand_name IS NOT NULL
"""

TAX_BAND_CLEAN = f"""
WITH typed AS (
    SELECT line_id, as_of_date, {text("province")} AS province_name,
           {text("vehicle_type")} AS vehicle_type, {text("band")} AS band,
           {number("annual_tax_npr")} AS annual_tax_npr,
           coalesce(lower({text("verified")}) IN ('true', '1', 'yes'), false) AS verified
    FROM tax_feed
)
SELECT * FROM typed WHERE province_name || vehicle_type || band IS NOT NULL
"""

CURRENT_TAX_BANDS = f"""
SELECT DISTINCT ON (province_name, vehicle_type, band) * EXCLUDE (line_id, as_of_date)
FROM ({TAX_BAND_CLEAN}) ORDER BY as_of_date DESC, line_id DESC
"""
