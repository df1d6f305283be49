"""Date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    regexp_substr,
    trunc,
    weekday,
    weekofyear,
    year,
)

ISO_DATE_AT_START = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def read_date(cell: Column | str) -> Column:
    """Parse a leading yyyy-mm-dd date, returning null if it is missing or invalid."""
    return regexp_substr(cell, lit(ISO_DATE_AT_START)).try_cast("date")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Weeks are ISO weeks, and Sunday is day 0."""
    return {
        "date_key": date_key(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "week_of_year": weekofyear(date_col),
        "day_of_week": dayofweek(date_col) - 1,
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": weekday(date_col) >= 5,
    }
