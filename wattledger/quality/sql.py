"""DuckDB SQL reference implementations of the data quality reports, used in parity tests."""

from wattledger.cleaning.sql import (
    BRAND_SNAPSHOT_CLEAN,
    CATALOG_CLEAN,
    PRICE_CHANGE_CLEAN,
    clean_variants,
)
from wattledger.functions.sql import extract_number_text, number, text, yyyymmdd
from wattledger.quality.cell_types import NUMERIC_COLUMNS

_NEGATIVE_PRICE_PREDICATE = "price_lo_npr < 0 OR price_hi_npr < 0 OR price_mid_npr < 0"
_IMPLAUSIBLE_SPEC_PREDICATE = """NOT (battery_kwh > 0 AND battery_kwh < 500)
    OR NOT (range_km > 0 AND range_km < 2000) OR NOT (motor_kw > 0 AND motor_kw < 2000)"""


def catalog_checks_sql(catalog_query: str, min_rows: int = 50) -> str:
    """Build SQL that runs the seven checks on `catalog_query` for each day in tracker_feed."""
    return f"""
    WITH counts AS (
        SELECT as_of_date,
               [count(line_id),
                count(line_id) FILTER (natural_key || brand_name || model_name IS NULL),
                count(*) FILTER (kind_code NOT IN ('car', 'bike')),
                count(*) FILTER ({_NEGATIVE_PRICE_PREDICATE}),
                count(*) FILTER (price_lo_npr > price_hi_npr),
                count(line_id) - count(DISTINCT natural_key),
                count(*) FILTER ({_IMPLAUSIBLE_SPEC_PREDICATE})] AS by_check
        FROM (SELECT DISTINCT as_of_date FROM tracker_feed)
        LEFT JOIN ({catalog_query}) USING (as_of_date)
        GROUP BY as_of_date
    ), checks AS (
        SELECT as_of_date, check_no, check_name, by_check[check_no] AS observed,
               if(check_no = 1, observed >= {min_rows}, observed = 0) AS passed
        FROM counts, (
            VALUES (1, 'row_count'), (2, 'required_natural_keys'), (3, 'valid_kind'),
                   (4, 'prices_non_negative'), (5, 'price_lo_le_hi'), (6, 'unique_natural_keys'),
                   (7, 'specs_plausible')
        ) names(check_no, check_name)
    )
    SELECT *, NOT passed AND count(*) FILTER (NOT passed)
                  OVER (PARTITION BY as_of_date ORDER BY check_no) = 1 AS blocks_load
    FROM checks
    """


CATALOG_QUALITY_GATE = catalog_checks_sql(CATALOG_CLEAN)

PRICE_CHANGE_QUARANTINE = f"""
SELECT DISTINCT * FROM price_change_feed
WHERE change_date != '' AND line_id NOT IN (SELECT line_id FROM ({PRICE_CHANGE_CLEAN}))
"""

PRICE_CHANGE_QUALITY_GATE = f"""
WITH days AS (SELECT as_of_date FROM price_change_feed UNION SELECT as_of_date FROM tracker_feed)
SELECT as_of_date, 1 AS check_no, 'row_count' AS check_name, count(line_id) AS observed,
       true AS passed
FROM days LEFT JOIN ({PRICE_CHANGE_CLEAN}) USING (as_of_date) GROUP BY as_of_date
UNION ALL
SELECT as_of_date, 2, 'price_change_keys', count(line_id), count(line_id) = 0
FROM days LEFT JOIN ({PRICE_CHANGE_QUARANTINE}) USING (as_of_date) GROUP BY as_of_date
"""

CATALOG_QUARANTINE = f"""
WITH kept AS ({CATALOG_CLEAN})
SELECT line_id, 'invalid_kind' AS reason, as_of_date, true AS dropped FROM tracker_feed
WHERE coalesce(lower({text("kind")}), '') NOT IN ('car', 'bike')
UNION ALL
SELECT line_id, 'blank_brand', as_of_date, true FROM tracker_feed WHERE {text("brand")} IS NULL
UNION ALL
SELECT line_id, 'blank_model', as_of_date, true FROM tracker_feed WHERE {text("model")} IS NULL
UNION ALL
SELECT line_id, 'negative_price', as_of_date, false FROM kept WHERE {_NEGATIVE_PRICE_PREDICATE}
UNION ALL
SELECT line_id, 'price_lo_above_hi', as_of_date, false FROM kept WHERE price_lo_npr > price_hi_npr
UNION ALL
SELECT line_id, 'implausible_spec', as_of_date, false FROM kept WHERE {_IMPLAUSIBLE_SPEC_PREDICATE}
UNION ALL
SELECT line_id, 'repeated_key', as_of_date, false FROM kept
QUALIFY row_number() OVER (PARTITION BY as_of_date, natural_key ORDER BY line_id) > 1
"""

_CLASSIFIED_CELLS = " UNION ALL ".join(
    rf"""
    SELECT '{feed}' AS feed, as_of_date, '{column}' AS column_name,
           CASE WHEN {text(column)} IS NULL THEN 'blank'
                WHEN {extract_number_text(column)} IS NULL THEN 'unreadable'
                WHEN {number(column, data_type)} IS NULL THEN 'too_large'
                WHEN regexp_full_match({text(column)}, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'plain'
                ELSE 'lenient' END AS class
    FROM {feed}"""
    for feed, columns in NUMERIC_COLUMNS.items()
    for column, data_type in columns.items()
)

STAGING_TYPE_CHECK = f"""
SELECT feed, as_of_date, column_name, count(*) FILTER (class = 'blank') AS blank,
       count(*) FILTER (class = 'unreadable') AS unreadable,
       count(*) FILTER (class = 'too_large') AS too_large,
       count(*) FILTER (class = 'plain') AS plain, count(*) FILTER (class = 'lenient') AS lenient
FROM ({_CLASSIFIED_CELLS}) GROUP BY ALL
"""

FACT_KEY_MISSES = f"""
SELECT * FROM (
    SELECT line_id, as_of_date, natural_key,
           natural_key NOT IN (SELECT natural_key FROM dim_vehicle) AS vehicle_missing,
           NOT EXISTS (
               FROM dim_brand b WHERE b.kind_code = c.kind_code AND b.brand_name = c.brand_name
           ) AS brand_missing
    FROM ({CATALOG_CLEAN}) c
) WHERE vehicle_missing OR brand_missing
"""

_INTEGRITY_RULES = {
    "fact_catalog_snapshot": {
        "snapshot_vehicle": "vehicle_key NOT IN (SELECT vehicle_key FROM dim_vehicle)",
        "snapshot_brand": "brand_key NOT IN (SELECT brand_key FROM dim_brand)",
        "snapshot_date_key": f"date_key != {yyyymmdd('as_of_date')}",
        "snapshot_run": """run_id IS NULL
            OR run_id NOT IN (SELECT run_id FROM etl_runs WHERE status = 'success')""",
    },
    "fact_price_change": {
        "event_vehicle": """vehicle_key IS NOT NULL
            AND vehicle_key NOT IN (SELECT vehicle_key FROM dim_vehicle)""",
        "event_date_key": f"date_key != {yyyymmdd('change_date')}",
    },
    "dim_vehicle": {
        "vehicle_kind": "kind_code NOT IN ('car', 'bike')",
        "vehicle_natural_key": "natural_key != concat_ws('|', kind_code, brand_name, model_name)",
        "vehicle_repeated": """vehicle_key NOT IN (
            SELECT min(vehicle_key) FROM dim_vehicle GROUP BY kind_code, brand_name, model_name)""",
    },
    "dim_brand": {"brand_kind": "kind_code NOT IN ('car', 'bike')"},
    "etl_runs": {
        "run_mode": "mode NOT IN ('INCREMENTAL', 'FULL')",
        "run_status": "status NOT IN ('running', 'success', 'failed')",
    },
}

WAREHOUSE_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(*) AS checked, count(*) FILTER (offends) AS violations,
           violations = 0 AS passed
    FROM (SELECT {violation_predicate} AS offends FROM {table})"""
    for table, rules in _INTEGRITY_RULES.items()
    for rule, violation_predicate in rules.items()
)

_UNIQUE_KEYS = {
    "dim_brand": ("brand_key", "kind_code, brand_name"),
    "dim_vehicle": ("vehicle_key", "natural_key"),
    "fact_catalog_snapshot": ("snapshot_key", "as_of_date, vehicle_key"),
    "fact_price_change": ("price_change_key", "natural_event_key"),
    "etl_runs": ("run_id",),
}

WAREHOUSE_UNIQUENESS_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}({key})' AS rule, count(*) AS checked,
           checked - count(DISTINCT ({key})) AS violations, violations = 0 AS passed
    FROM {table}""" for table, keys in _UNIQUE_KEYS.items() for key in keys)

BRAND_SNAPSHOT_RECONCILE = f"""
WITH claimed AS (
    SELECT DISTINCT ON (as_of_date, kind_code, brand_name) as_of_date, kind_code, brand_name,
           model_count::bigint AS claimed_models, min_price AS claimed_min,
           median_price AS claimed_median, max_price AS claimed_max
    FROM ({BRAND_SNAPSHOT_CLEAN}) ORDER BY line_id DESC
), models AS (
    SELECT DISTINCT ON (as_of_date, natural_key) * FROM ({CATALOG_CLEAN}) ORDER BY line_id DESC
), listed AS (
    SELECT as_of_date, kind_code, brand_name, count(*) AS listed_models,
           min(price_lo_npr) AS listed_min,
           median(price_mid_npr::decimal(15,3))::double AS listed_median,
           max(price_hi_npr) AS listed_max
    FROM models GROUP BY ALL
)
SELECT *, CASE WHEN listed_models IS NULL THEN 'snapshot_only'
               WHEN claimed_models IS NULL THEN 'tracker_only'
               WHEN claimed_models != listed_models OR claimed_min IS DISTINCT FROM listed_min
                    OR claimed_max IS DISTINCT FROM listed_max THEN 'differs'
               ELSE 'agrees' END AS verdict
FROM claimed FULL JOIN listed USING (as_of_date, kind_code, brand_name)
"""

SPEC_SOURCE_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT line_id, '{spec}' AS spec, as_of_date, natural_key,
           c.{spec}::decimal(11,3) AS feed_value, min(v.{spec})::decimal(11,3) AS page_min,
           max(v.{spec})::decimal(11,3) AS page_max, count(v.{spec}) AS page_values
    FROM ({CATALOG_CLEAN}) c
    JOIN ({clean_variants("staged_variants")}) v USING (as_of_date, natural_key)
    GROUP BY ALL HAVING bool_and(abs(v.{spec} - c.{spec}) * 20 > abs(c.{spec}))"""
    for spec in ("battery_kwh", "range_km", "motor_kw")
)

PRICE_CHANGE_VS_SNAPSHOT = """
SELECT price_change_key, e.vehicle_key, change_date, new_price_npr, as_of_date AS snapshot_date,
       price_lo_npr, price_hi_npr,
       CASE WHEN as_of_date IS NULL THEN 'no_snapshot'
            WHEN new_price_npr + price_lo_npr + price_hi_npr IS NULL THEN 'no_price'
            WHEN new_price_npr < price_lo_npr THEN 'below_band'
            WHEN new_price_npr > price_hi_npr THEN 'above_band'
            ELSE 'in_band' END AS verdict
FROM fact_price_change e
ASOF LEFT JOIN fact_catalog_snapshot s
    ON s.vehicle_key = e.vehicle_key AND e.change_date >= s.as_of_date
"""
