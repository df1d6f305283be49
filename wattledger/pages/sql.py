"""DuckDB SQL reference implementation of page candidate selection, used by the tests."""

from wattledger.functions.sql import text, raw_vehicle_natural_key


def _slug_sql(column: str) -> str:
    sanitized = rf"regexp_replace(lower({column}), '[^\pL\pN\pZ\t-\r\x85_-]', '', 'g')"
    return rf"trim(regexp_replace({sanitized}, '[\pZ\t-\r\x85_]+', '-', 'g'), '-')"


DETAIL_PAGE_CANDIDATES = f"""
WITH cars AS (
    SELECT line_id, as_of_date, {raw_vehicle_natural_key()} AS natural_key,
           {_slug_sql("brand")} AS brand_slug, {_slug_sql("model")} AS model_slug,
           row_number() OVER (PARTITION BY as_of_date ORDER BY line_id) AS place
    FROM tracker_feed WHERE lower({text("kind")}) = 'car'
)
SELECT line_id, as_of_date, natural_key,
       'https://catalog.example/new-cars/' || brand_slug || '/' || model_slug AS detail_url,
       'car__' || brand_slug || '__' || model_slug AS cache_name, place <= 15 AS in_limited_run
FROM cars WHERE natural_key IS NOT NULL
"""
