"""Fail-closed data quality checks that each day's delivery must pass before it is loaded."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from wattledger.cleaning.price_changes import has_invalid_date
from wattledger.functions.dates import read_date
from wattledger.settings import KINDS

log = logging.getLogger(__name__)

MIN_CATALOG_ROWS = 50

# A specification must lie strictly between 0 and its limit.
SPEC_LIMITS = {"battery_kwh": 500, "range_km": 2000, "motor_kw": 2000}


class DataQualityError(Exception):
    """A day's delivery failed a check and must not be loaded."""

    def __init__(self, day: date, check_name: str, observed: int):
        super().__init__(
            f"Delivery of {day} refused by {check_name} (observed: {observed})"
        )
        self.day = day
        self.check_name = check_name
        self.observed = observed


def collect_rejections(report: DataFrame) -> dict[date, DataQualityError]:
    """Collect the report (only a few rows per day) and return each rejected day's first error.

    Every check is logged, so that a day's first failure never masks later ones.
    """
    errors: dict[date, DataQualityError] = {}
    for check in sorted(
        report.collect(), key=lambda row: (row.as_of_date, row.check_no)
    ):
        day = check.as_of_date
        name = check.check_name
        observed = check.observed
        log.info(
            "%s %s: %s (%d)",
            day,
            name,
            "passed" if check.passed else "FAILED",
            observed,
        )
        if not check.passed:
            errors.setdefault(day, DataQualityError(day, name, observed))
    for error in errors.values():
        log.warning("%s", error)
    return errors


def has_negative_price() -> Column:
    """Check whether any price in a catalog row is negative."""
    return least("price_lo_npr", "price_hi_npr", "price_mid_npr") < 0


def has_inverted_prices() -> Column:
    """Check whether a catalog row's low price exceeds its high price."""
    return col("price_lo_npr") > col("price_hi_npr")


def has_implausible_spec() -> Column:
    """Check whether any specification in a catalog row is out of range. Nulls are ignored."""
    return greatest(
        *((col(s) <= 0) | (col(s) >= limit) for s, limit in SPEC_LIMITS.items())
    )


def catalog_checks(
    catalog: DataFrame, days: DataFrame, min_rows: int = MIN_CATALOG_ROWS
) -> DataFrame:
    """Evaluate seven checks for each of `days` in a single pass over the catalog.

    `blocks_load` marks each day's first failure.
    """
    violation_conditions = {
        "required_natural_keys": isnull(
            concat("natural_key", "brand_name", "model_name")
        ),
        "valid_kind": isnull("kind_code") | ~col("kind_code").isin(*KINDS),
        "prices_non_negative": has_negative_price(),
        "price_lo_le_hi": has_inverted_prices(),
    }
    vehicle_aggs = {
        "row_count": F.count("*"),
        **{
            name: count_if(condition)
            for name, condition in violation_conditions.items()
        },
        "unique_natural_keys": F.count("*") - 1,
        "specs_plausible": count_if(has_implausible_spec()),
    }
    daily_counts = (
        catalog.groupBy("as_of_date", "natural_key")
        .agg(*(count.alias(name) for name, count in vehicle_aggs.items()))
        .groupBy("as_of_date")
        .agg(*(F.sum(name).alias(name) for name in vehicle_aggs))
    )
    failed_check_no = when(~col("passed"), col("check_no"))
    first_failure = F.min(failed_check_no).over(Window.partitionBy("as_of_date"))
    report = _build_check_report(daily_counts, days, min_rows)
    return report.withColumn("blocks_load", first_failure.eqNullSafe(col("check_no")))


def price_change_checks(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Evaluate two checks for each of `days`. Empty days pass; days with an invalid date fail."""
    flagged_lines = lines.select(
        "as_of_date",
        expr("shiftright(bigint(line_id), 6)").alias("block"),
        expr("shiftleft(1L, int(coalesce(line_id, 0) & 63))").alias("bit"),
        isnotnull(read_date("change_date")).alias("readable"),
        has_invalid_date().alias("unreadable"),
    )
    # Count duplicate lines once. A bitmap packs up to 64 line ids into each shuffled row.
    daily_counts = (
        flagged_lines.groupBy("as_of_date", "block", "readable", "unreadable")
        .agg(bit_count(bit_or("bit")).alias("lines"))
        .groupBy("as_of_date")
        .agg(
            F.sum(when(col("readable"), col("lines"))).alias("row_count"),
            F.sum(when(col("unreadable"), col("lines"))).alias("price_change_keys"),
        )
    )
    return _build_check_report(daily_counts, days, min_rows=0)


def _build_check_report(
    daily_counts: DataFrame, days: DataFrame, min_rows: int
) -> DataFrame:
    """Unpivot the count columns into one row per day and check, numbered in column order."""
    checks = [
        struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            zeroifnull(name).alias("observed"),
        )
        for check_no, name in enumerate(
            daily_counts.drop("as_of_date").columns, start=1
        )
    ]
    observed = col("observed")
    passed = when(col("check_name") == "row_count", observed >= min_rows)
    return (
        days.join(daily_counts, "as_of_date", "left")
        .select("as_of_date", inline(array(*checks)))
        .withColumn("passed", passed.otherwise(observed == 0))
    )
