"""Page extraction jobs that run on a directory of Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wattledger.functions.markup import visible_text
from wattledger.pages import extraction
from wattledger.pages.candidates import FIRST_RUN_PAGE_LIMIT, page_candidates
from wattledger.pages.json_ld import listed_variants
from wattledger.pages.specs import extract_page_specs
from wattledger.runtime import materialize, repartition_if_needed
from wattledger.sources.tables import read_table

log = logging.getLogger(__name__)


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch attempts that returned HTML."""
    return repartition_if_needed(
        read_table(spark, data_dir, "detail_pages").filter(isnotnull("html"))
    )


def page_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, one text node per line."""
    return fetched_pages(spark, data_dir).select(
        "page_id", visible_text("html").alias("page_text")
    )


def page_level_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's test cycle, body type, motor and DC charging power, seats and drivetrain."""
    return (
        page_visible_text(spark, data_dir)
        .withColumns(extract_page_specs("page_text"))
        .drop("page_text")
    )


def page_jsonld_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract variants from each page's embedded JSON-LD."""
    pages = fetched_pages(spark, data_dir).withColumn(
        "variants", listed_variants("html")
    )
    return extraction.explode_variants(pages).select(
        "page_id", "position", "variant_name", "price_npr", "battery_kwh", "range_km"
    )


def page_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract variants from each page's visible text, ignoring any JSON-LD."""
    parsed_pages = extraction.parse_pages(
        fetched_pages(spark, data_dir), use_json_ld=False
    )
    return extraction.variant_rows(parsed_pages).select(
        "page_id",
        "position",
        "tier",
        "variant_name",
        "battery_kwh",
        "range_km",
        "range_cycle",
    )


def page_variant_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's variants using the best available tier, and log the totals."""
    parsed_pages = materialize(_parse_fetch_attempts(spark, data_dir))
    log.info("%s", extraction.count_extraction(parsed_pages))
    return extraction.variant_rows(parsed_pages)


def detail_page_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed car's page URL and whether it is within the first-run page limit."""
    lines = repartition_if_needed(read_table(spark, data_dir, "tracker_feed"))
    return page_candidates(lines, FIRST_RUN_PAGE_LIMIT).drop(
        "kind_code", "brand_name", "model_name"
    )


def detail_extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's listed cars by fetch outcome and extraction tier."""
    lines = read_table(spark, data_dir, "tracker_feed")
    days = lines.select("as_of_date").distinct()
    candidates = page_candidates(lines)
    return extraction.extraction_status(
        days, candidates, _parse_fetch_attempts(spark, data_dir)
    )


def _parse_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.parse_pages(
        repartition_if_needed(read_table(spark, data_dir, "detail_pages"))
    )
