"""DuckDB reference SQL that the tests use to verify page fetch results."""

from wattledger.pages.sql import DETAIL_PAGE_CANDIDATES

DETAIL_PAGE_FETCH = f"""
WITH requests AS (
    SELECT *, as_of_date + INTERVAL (6 * run_no) HOUR AS asked_at
    FROM ({DETAIL_PAGE_CANDIDATES}), (VALUES (1), (2), (3)) AS runs(run_no)
), responses AS (
    SELECT DISTINCT ON (url, served_from) * FROM site_responses ORDER BY response_id DESC
), answers AS (
    SELECT requests.*,
           CASE WHEN response_id IS NULL THEN 'HTTP Error 404'
                WHEN http_status IS NULL THEN 'timed out'
                WHEN http_status >= 400 THEN 'HTTP Error ' || http_status END AS refusal,
           CASE WHEN refusal IS NULL THEN sha256(coalesce(body, '')) END AS served
    FROM requests ASOF LEFT JOIN responses ON url = detail_url AND asked_at >= served_from
), with_cache AS (
    SELECT *, CASE WHEN run_no < 3 THEN first_value(served IGNORE NULLS) OVER earlier END AS cached
    FROM answers
    WINDOW earlier AS (
        PARTITION BY as_of_date, cache_name ORDER BY run_no, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT run_no, line_id, as_of_date, detail_url,
       CASE WHEN cached NOT NULL THEN 'cached' WHEN served NOT NULL THEN 'fetched'
            ELSE 'failed' END AS status,
       CASE WHEN cached IS NULL THEN refusal END AS error, coalesce(cached, served) AS page_sha256
FROM with_cache
"""
