"""Measures derived from prices and specifications, in exact decimal arithmetic."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullifzero, upper, when

from wattledger.settings import (
    CYCLE_FACTORS,
    DISTANCE_KM_TYPE,
    RUPEES_TYPE,
    UNIT_PRICE_TYPE,
)

type CycleFactors = Mapping[str, str | float | Decimal]


def mid_price(low: Column, high: Column) -> Column:
    """Return the mean of the two prices, falling back to whichever is non-null."""
    return coalesce(((low + high) / 2).cast(RUPEES_TYPE), low, high)


def wltp_estimate(factors: CycleFactors = CYCLE_FACTORS) -> Column:
    """Convert `range_km` to a WLTP estimate, or null if `range_cycle` has no conversion factor."""
    cycle = upper("range_cycle")
    cases = [
        when(cycle == name.upper(), Decimal(str(value)))
        for name, value in factors.items()
    ]
    return (col("range_km") * coalesce(*cases, lit(None))).try_cast(DISTANCE_KM_TYPE)


def unit_price(price: Column | str, quantity: Column | str) -> Column:
    """Return the price per unit, or null if either input is null or 0 or the result overflows."""
    # Widening the divisor gives the quotient enough scale that only the final cast rounds it.
    divisor = nullifzero(quantity).cast("decimal(14,3)")
    return (nullifzero(price) / divisor).try_cast(UNIT_PRICE_TYPE)


def price_per_km() -> Column:
    """Return the mid price per km of estimated WLTP range, falling back to the published range."""
    return unit_price(
        "price_mid_npr", coalesce(nullifzero("range_km_wltp_est"), "range_km")
    )


def comparable_range() -> Column:
    """Return the estimated WLTP range, falling back to the published range."""
    return coalesce("range_km_wltp_est", "range_km")


def price_delta() -> Column:
    """Return the new price minus the old price, or null unless both are positive."""
    old_price = col("old_price_npr")
    new_price = col("new_price_npr")
    return when((old_price > 0) & (new_price > 0), new_price - old_price)
