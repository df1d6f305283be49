"""Extract specifications and variants from a page's visible text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    struct,
    transform,
    upper,
)

from wattledger.functions.numbers import UNSIGNED_NUMBER
from wattledger.functions.text import SPACE, empty_to_null, whole_word_pattern
from wattledger.settings import (
    CYCLES,
    DISTANCE_KM_TYPE,
    POWER_KW_TYPE,
    ENERGY_KWH_TYPE,
    RUPEES_TYPE,
    UNNAMED_VARIANT,
)

# Body type and drivetrain keywords to match in page text.
BODY_TYPES = ("SUV", "Sedan", "Hatchback", "MPV", "Crossover", "Pickup", "Coupe")
DRIVETRAINS = ("AWD", "FWD", "RWD", "4WD")

# Numeric specs appear as a label, a few characters on the same line, the number, and a unit.
_NUMBER_PATTERN = f"({UNSIGNED_NUMBER})"
MOTOR_PATTERN = rf"Motor[^\n]{{0,40}}?{_NUMBER_PATTERN}{SPACE}*kW"
DC_CHARGE_PATTERN = rf"(?:DC(?:{SPACE}+fast)?{SPACE}*charg(?:e|ing)|CCS2?)[^\n]{{0,40}}?{_NUMBER_PATTERN}{SPACE}*kW"
SEATING_PATTERN = r"Seating[^\n]{0,20}?([0-9]+)"
CLAIMED_RANGE_PATTERN = rf"Claimed range[^\n]{{0,40}}?{_NUMBER_PATTERN}"
BATTERY_PATTERN = rf"Battery[^\n]{{0,40}}?{_NUMBER_PATTERN}{SPACE}*kWh"
BATTERY_AND_RANGE_PATTERN = rf"(?<![0-9]){_NUMBER_PATTERN}{SPACE}*kWh[^\n]{{0,80}}?{_NUMBER_PATTERN}{SPACE}*km({'|'.join(CYCLES)})?"

_IGNORE_CASE = "(?iu)"


def extract_page_specs(text: Column | str) -> dict[str, Column]:
    """Extract model-level specifications, with nulls for any that are missing.

    Each uses the first match, except for the test cycle, which uses the most trusted one found.
    """
    cycles = transform(
        _extract_all_matches(text, whole_word_pattern(CYCLES)),
        lambda cycle: upper(cycle),
    )
    return {
        "range_cycle": get(array_intersect(lit(list(CYCLES)), cycles), 0),
        "body_type": _extract_group(text, whole_word_pattern(BODY_TYPES)),
        "motor_kw": _extract_group(text, MOTOR_PATTERN).try_cast(POWER_KW_TYPE),
        "dc_charge_kw": _extract_group(text, DC_CHARGE_PATTERN).try_cast(POWER_KW_TYPE),
        "seating": _extract_group(text, SEATING_PATTERN).try_cast("int"),
        "drivetrain": regexp_substr(text, lit(whole_word_pattern(DRIVETRAINS))),
    }


def extract_battery_range_variants(text: Column | str) -> Column:
    """Extract one numbered variant for each "... kWh ... km" match in the text."""
    return transform(
        _extract_all_matches(text, BATTERY_AND_RANGE_PATTERN),
        lambda pair, index: build_variant_struct(
            name=concat(lit("Variant "), (index + 1).cast("string")),
            battery_kwh=_extract_group(pair, BATTERY_AND_RANGE_PATTERN, 1),
            range_km=_extract_group(pair, BATTERY_AND_RANGE_PATTERN, 2),
            own_cycle=upper(_extract_group(pair, BATTERY_AND_RANGE_PATTERN, 3)),
        ),
    )


def extract_fallback_variant(text: Column | str) -> Column:
    """Build a single fallback variant for the model from any labelled battery and range values."""
    return build_variant_struct(
        name=lit(UNNAMED_VARIANT),
        battery_kwh=_extract_group(text, BATTERY_PATTERN),
        range_km=_extract_group(text, CLAIMED_RANGE_PATTERN),
    )


def build_variant_struct(
    name: Column,
    battery_kwh: Column,
    range_km: Column,
    price_npr: Column | None = None,
    own_cycle: Column | None = None,
) -> Column:
    """Build the variant struct shared by all tiers. Numbers are rounded, or null on overflow."""
    return struct(
        name.alias("variant_name"),
        battery_kwh.try_cast(ENERGY_KWH_TYPE).alias("battery_kwh"),
        range_km.try_cast(DISTANCE_KM_TYPE).alias("range_km"),
        lit(price_npr).try_cast(RUPEES_TYPE).alias("price_npr"),
        lit(own_cycle).cast("string").alias("own_cycle"),
    )


def _extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    return empty_to_null(regexp_extract(text, _IGNORE_CASE + pattern, group))


def _extract_all_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(_IGNORE_CASE + pattern), 0)
