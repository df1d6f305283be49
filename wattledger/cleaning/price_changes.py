"""Parse the price-change feed into typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull

from wattledger.functions.dates import date_key, read_date
from wattledger.functions.keys import natural_event_key, natural_key, vehicle_names
from wattledger.functions.numbers import parse_number
from wattledger.functions.text import clean_text, empty_to_null
from wattledger.settings import PERCENT_TYPE, RUPEES_TYPE

LINE_COLUMNS = (
    "line_id",
    "as_of_date",
    "change_date",
    "kind",
    "brand",
    "model",
    "variant",
    "old_price",
    "new_price",
    "pct_change",
)
EVENT_VALUE_COLUMNS = (
    "kind_code",
    "brand_name",
    "model_name",
    "variant_name",
    "old_price_npr",
    "new_price_npr",
    "pct_change",
)


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from the feed.

    Only jobs that count rows need this shuffle; jobs that deduplicate by event can skip it.
    """
    return feed.select(*LINE_COLUMNS).distinct()


def has_missing_date() -> Column:
    """Check whether a raw row's date is null or empty. Such rows are dropped, not quarantined."""
    return isnull(empty_to_null("change_date"))


def has_invalid_date() -> Column:
    """Check whether a raw row's date is present but unparseable, suggesting a broken export."""
    return ~has_missing_date() & isnull(read_date("change_date"))


def clean_price_changes(feed: DataFrame) -> DataFrame:
    """Parse each row with a valid date into a typed event. Duplicate events share an event key."""
    typed = feed.withColumns(
        {
            **vehicle_names(),
            "change_date": read_date("change_date"),
            "variant_name": clean_text("variant"),
            "old_price_npr": parse_number("old_price", RUPEES_TYPE),
            "new_price_npr": parse_number("new_price", RUPEES_TYPE),
            "pct_change": parse_number("pct_change", PERCENT_TYPE),
        }
    )
    return typed.filter(isnotnull("change_date")).select(
        "line_id",
        "as_of_date",
        "change_date",
        date_key("change_date").alias("date_key"),
        *EVENT_VALUE_COLUMNS,
        natural_key().alias("natural_key"),
        natural_event_key().alias("natural_event_key"),
    )
