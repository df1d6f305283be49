"""Number parsing for dirty string values, and exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    regexp_substr,
    replace,
    substring_index,
    try_divide,
    zeroifnull,
)

from wattledger.settings import RUPEES_PER_LAKH

UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# ASCII and Devanagari digits. Casting to decimal supports both.
_DIGITS = "[0-9०-९]+"


def extract_number_text(cell: Column | str) -> Column:
    """Remove commas and extract the first number as a string, or null if there is none."""
    return regexp_substr(replace(cell, lit(",")), lit(rf"-?{_DIGITS}(?:\.{_DIGITS})?"))


def parse_number(cell: Column | str, data_type: str) -> Column:
    """Parse the first number, rounding half away from zero. Return null if absent or too large."""
    return extract_number_text(cell).try_cast(data_type)


def read_count(cell: Column | str) -> Column:
    """Parse the integer part of the first number. Return 0 if absent or too large."""
    integer_part = substring_index(extract_number_text(cell), ".", 1).try_cast(
        "decimal(10,0)"
    )
    return zeroifnull(integer_part.try_cast("int"))


def to_lakh(rupees: Column) -> Column:
    """Convert rupees to lakh without rounding."""
    return rupees.cast("double") / RUPEES_PER_LAKH


def exact_mean(column: Column | str, data_type: str) -> Column:
    """Average a decimal column, rounding once. `avg` rounds to four extra places first."""
    return try_divide(F.sum(column), count(column)).cast(data_type)


def percentage_of_rows(condition: Column) -> Column:
    """Return the percentage of a group's rows that meet the condition, to one decimal place."""
    match_count = count_if(condition).cast("decimal(19,0)")
    return (match_count * 100 / count("*")).cast("decimal(4,1)")
