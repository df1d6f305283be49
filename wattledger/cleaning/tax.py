"""Parse the provincial tax feed into typed tax bands."""

from pyspark.sql import DataFrame

from wattledger.functions.numbers import parse_number
from wattledger.functions.text import clean_text, is_true_word, strip
from wattledger.operators.dedupe import last_per_key
from wattledger.settings import RUPEES_TYPE

BAND_KEY = ["province_name", "vehicle_type", "band"]


def clean_tax_lines(feed: DataFrame) -> DataFrame:
    """Parse the tax feed, dropping rows missing a province, vehicle type or band."""
    return feed.select(
        "line_id",
        "as_of_date",
        clean_text("province").alias("province_name"),
        clean_text("vehicle_type").alias("vehicle_type"),
        clean_text("band").alias("band"),
        parse_number("annual_tax_npr", RUPEES_TYPE).alias("annual_tax_npr"),
        is_true_word(strip("verified")).alias("verified"),
    ).dropna(subset=BAND_KEY)


def current_tax_bands(cleaned_feed: DataFrame) -> DataFrame:
    """Return the latest record for each tax band, even if its tax amount is null."""
    latest = last_per_key(cleaned_feed, BAND_KEY, ["as_of_date", "line_id"])
    return latest.select(*BAND_KEY, "annual_tax_npr", "verified")
