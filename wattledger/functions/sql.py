"""DuckDB equivalents of the cleaning rules, used to build reference queries for the tests."""

from collections.abc import Mapping

from wattledger.settings import CYCLE_FACTORS

_SPACE = r"[\t-\r\x{85}\p{Z}]"


def text(expr: str) -> str:
    """Return SQL that trims whitespace and converts blank strings to null."""
    return f"nullif(regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def extract_number_text(expr: str) -> str:
    """Return SQL that extracts the first number as a string."""
    normalised = f"translate(replace({expr}, ',', ''), '०१२३४५६७८९', '0123456789')"
    return rf"nullif(regexp_extract({normalised}, '-?[0-9]+(\.[0-9]+)?'), '')"


def number(expr: str, data_type: str = "decimal(14,2)") -> str:
    """Return SQL that parses the first number, yielding null on overflow."""
    return f"try_cast({extract_number_text(expr)} AS {data_type})"


def raw_vehicle_natural_key() -> str:
    """Return SQL that builds the natural key from the kind, brand and model columns."""
    return f"lower({text('kind')}) || '|' || {text('brand')} || '|' || {text('model')}"


def yyyymmdd(date_expr: str) -> str:
    """Return SQL that converts a date to its integer key."""
    return f"strftime({date_expr}, '%Y%m%d')::int"


def exact_divide(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return SQL for exact division, rounded half away from zero. DuckDB's `/` uses doubles."""
    numerator, denominator = (
        f"(({operand})::decimal(30,4) * 10000)::hugeint"
        for operand in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    signed = f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::decimal(30,0)"
    return (
        f"try_cast({signed} * {10**-scale:.{scale}f} AS decimal({precision},{scale}))"
    )


def estimate(factors: Mapping[str, str] = CYCLE_FACTORS) -> str:
    """Return SQL that estimates the WLTP range from `range_km` and `range_cycle`."""
    cases = " ".join(
        f"WHEN '{cycle}' THEN {factor}" for cycle, factor in factors.items()
    )
    return f"round(range_km::decimal(20,2) * CASE upper(range_cycle) {cases} END, 2)::decimal(10,2)"


def price_per_unit(quantity: str) -> str:
    """Return SQL that divides `price_mid_npr` by the given quantity."""
    return exact_divide("nullif(price_mid_npr, 0)", quantity, 14, 4)
