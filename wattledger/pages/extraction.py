"""Extract variant rows from fetched pages. Pages are parsed on read, before any shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from wattledger.cleaning.variants import VEHICLE_DAY_KEY
from wattledger.functions.keys import natural_key, vehicle_names
from wattledger.functions.markup import visible_text
from wattledger.operators.dedupe import first_per_key
from wattledger.pages.json_ld import listed_variants
from wattledger.pages.specs import (
    extract_page_specs,
    extract_battery_range_variants,
    extract_fallback_variant,
)

# Variant attributes, which are also the fields of the raw JSON copy in staging.
VARIANT_COLUMNS = (
    "as_of_date",
    "kind",
    "brand",
    "model",
    "detail_url",
    "variant_name",
    "battery_kwh",
    "range_km",
    "range_cycle",
    "motor_kw",
    "dc_charge_kw",
    "seating",
    "body_type",
    "drivetrain",
    "price_npr",
)


@dataclass(frozen=True)
class ExtractionCounts:
    """Page and variant counts for an extraction."""

    pages_parsed: int
    pages_failed: int
    variants_found: int


def parse_pages(pages: DataFrame, use_json_ld: bool = True) -> DataFrame:
    """Return one row per fetch, replacing `html` with `tier`, `variants` and specification columns.

    The tier is the first extraction method that yields variants: embedded JSON-LD, battery and
    range pairs in the text, or a single fallback ("shell") row for the model. `tier` and `variants`
    are null for a failed fetch. No step can raise, so a malformed page never fails the job.
    """
    html_columns = {"_text": visible_text("html")}
    tier_columns = {"pairs": "_pairs"}
    if use_json_ld:
        html_columns["_listed"] = listed_variants("html")
        tier_columns = {"jsonld": "_listed", **tier_columns}
    extracted = (
        pages.withColumnRenamed("url", "detail_url")
        .withColumns(html_columns)
        .withColumns(
            {
                "_pairs": extract_battery_range_variants("_text"),
                **extract_page_specs("_text"),
            }
        )
    )

    tier = variants = when(isnull("_text"), None)
    for name, column in tier_columns.items():
        tier = tier.when(size(column) > 0, name)
        variants = variants.when(size(column) > 0, col(column))
    output_columns = {
        "tier": tier.otherwise("shell"),
        "variants": variants.otherwise(array(extract_fallback_variant("_text"))),
    }
    return extracted.withColumns(output_columns).drop(
        "html", "_text", *tier_columns.values()
    )


def explode_variants(pages: DataFrame) -> DataFrame:
    """Explode `variants` into one row per element, with a 1-based `position`."""
    # For an inner explode Spark would infer a filter that parses every page a second time.
    exploded = pages.select(
        "*", posexplode_outer("variants").alias("_index", "_variant")
    )
    return (
        exploded.filter(isnotnull("_index"))
        .select("*", (col("_index") + 1).alias("position"), "_variant.*")
        .drop("variants", "_index", "_variant")
    )


def variant_rows(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per variant, including its page-level specifications."""
    return (
        explode_variants(parsed_pages)
        .withColumn("range_cycle", coalesce("own_cycle", "range_cycle"))
        .select(
            "page_id", "position", *VARIANT_COLUMNS[:5], "tier", *VARIANT_COLUMNS[5:]
        )
    )


def count_extraction(parsed_pages: DataFrame) -> ExtractionCounts:
    """Count parsed pages, failed fetches and extracted variants."""
    counts = parsed_pages.agg(
        count("tier"),
        count_if(isnull("tier")),
        zeroifnull(F.sum(array_size("variants"))),
    )
    return ExtractionCounts(*counts.first())


def select_best_attempts(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch per vehicle and day, or the latest failure if all failed."""
    keyed = parsed_pages.withColumn("natural_key", natural_key(**vehicle_names()))
    return first_per_key(keyed, VEHICLE_DAY_KEY, [isnull("tier"), desc("page_id")])


def extraction_status(
    days: DataFrame, candidates: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Count each day's candidate pages by fetch outcome and extraction tier."""
    cars = candidates.select(*VEHICLE_DAY_KEY).distinct()
    daily_counts = (
        cars.join(select_best_attempts(parsed_pages), VEHICLE_DAY_KEY, "left")
        .groupBy("as_of_date")
        .agg(
            count("*").alias("cars"),
            count_if(isnull("page_id")).alias("not_fetched"),
            (count("page_id") - count("tier")).alias("failed"),
            count("tier").alias("parsed"),
            count_if(col("tier") == "jsonld").alias("jsonld_pages"),
            count_if(col("tier") == "pairs").alias("pair_pages"),
            count_if(col("tier") == "shell").alias("shell_pages"),
            F.sum(array_size("variants")).alias("variants"),
        )
    )
    return days.join(daily_counts, "as_of_date", "left").fillna(0)
