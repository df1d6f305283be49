"""Parse the price list into typed catalog rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattledger.functions.dates import date_key
from wattledger.functions.keys import natural_key, vehicle_names
from wattledger.functions.measures import mid_price
from wattledger.functions.numbers import parse_number
from wattledger.functions.text import all_non_blank
from wattledger.settings import (
    KINDS,
    DISTANCE_KM_TYPE,
    POWER_KW_TYPE,
    ENERGY_KWH_TYPE,
    RUPEES_TYPE,
)

CATALOG_MEASURE_COLUMNS = (
    "price_lo_npr",
    "price_hi_npr",
    "price_mid_npr",
    "battery_kwh",
    "range_km",
    "motor_kw",
)
CATALOG_COLUMNS = (
    "line_id",
    "as_of_date",
    "date_key",
    "kind_code",
    "brand_name",
    "model_name",
    "natural_key",
    *CATALOG_MEASURE_COLUMNS,
)


def with_catalog_columns(feed: DataFrame) -> DataFrame:
    """Add cleaned names, keys and parsed measures to every price-list row, valid or not."""
    typed = feed.withColumns(
        {
            **vehicle_names(),
            "date_key": date_key("as_of_date"),
            "price_lo_npr": parse_number("price_lo", RUPEES_TYPE),
            "price_hi_npr": parse_number("price_hi", RUPEES_TYPE),
            "battery_kwh": parse_number("battery_kwh", ENERGY_KWH_TYPE),
            "range_km": parse_number("range_km", DISTANCE_KM_TYPE),
            "motor_kw": parse_number("motor_kw", POWER_KW_TYPE),
        }
    )
    return typed.withColumns(
        {
            "natural_key": natural_key(),
            "price_mid_npr": mid_price(col("price_lo_npr"), col("price_hi_npr")),
        }
    )


def is_valid_vehicle() -> Column:
    """Check whether a typed row has a known kind, a brand and a model; null means invalid."""
    return all_non_blank("brand", "model") & col("kind_code").isin(*KINDS)


def clean_catalog(feed: DataFrame) -> DataFrame:
    """Parse the price list, keeping only rows that identify a valid vehicle.

    Duplicates and out-of-range values are retained for the data quality checks.
    """
    return (
        with_catalog_columns(feed).filter(is_valid_vehicle()).select(*CATALOG_COLUMNS)
    )
