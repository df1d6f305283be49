"""Profile how well raw feed values conform to the warehouse's numeric types."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from wattledger.functions.numbers import UNSIGNED_NUMBER, extract_number_text
from wattledger.functions.text import clean_text
from wattledger.settings import (
    DISTANCE_KM_TYPE,
    POWER_KW_TYPE,
    ENERGY_KWH_TYPE,
    PERCENT_TYPE,
    RUPEES_TYPE,
)

NUMERIC_COLUMNS = {
    "tracker_feed": {
        "price_lo": RUPEES_TYPE,
        "price_hi": RUPEES_TYPE,
        "battery_kwh": ENERGY_KWH_TYPE,
        "range_km": DISTANCE_KM_TYPE,
        "motor_kw": POWER_KW_TYPE,
    },
    "price_change_feed": {
        "old_price": RUPEES_TYPE,
        "new_price": RUPEES_TYPE,
        "pct_change": PERCENT_TYPE,
    },
    "brand_feed": {
        "min_price": RUPEES_TYPE,
        "median_price": RUPEES_TYPE,
        "max_price": RUPEES_TYPE,
    },
    "tax_feed": {"annual_tax_npr": RUPEES_TYPE},
}
CELL_CLASSES = ("blank", "unreadable", "too_large", "plain", "lenient")


def cell_type_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the cells in each of `CELL_CLASSES` per feed, day and numeric column.

    A rise in `lenient` or `unreadable` cells is the first sign that the site changed a format.
    """
    cells = reduce(
        DataFrame.unionByName,
        (_classify_cells(name, lines) for name, lines in feeds.items()),
    )
    return cells.groupBy("feed", "as_of_date", "column_name").agg(
        *(count_if(col("cell_class") == name).alias(name) for name in CELL_CLASSES)
    )


def _classify_cells(feed: str, lines: DataFrame) -> DataFrame:
    column_types = NUMERIC_COLUMNS[feed]
    cells = lines.unpivot(
        "as_of_date", list(column_types), "column_name", "cell"
    ).withColumns({"cell": clean_text("cell"), "number": extract_number_text("cell")})
    overflow_checks = [
        when(col("column_name") == name, isnull(col("number").try_cast(data_type)))
        for name, data_type in column_types.items()
    ]
    cell_class = (
        when(isnull("cell"), "blank")
        .when(isnull("number"), "unreadable")
        .when(coalesce(*overflow_checks), "too_large")
        .when(col("cell").rlike(rf"^[+-]?{UNSIGNED_NUMBER}\z"), "plain")
        .otherwise("lenient")
    )
    return cells.select(
        lit(feed).alias("feed"),
        "as_of_date",
        "column_name",
        cell_class.alias("cell_class"),
    )
