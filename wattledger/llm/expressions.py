"""Helpers for building complex column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is used repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so a plain fold would be quadratic. This prefix scan takes
    log n steps, doubling the stride each time (Hillis and Steele, 1986).
    """

    def apply_scan_step(values: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            values,
            lambda value, i: combine(value, coalesce(get(values, i - stride), lit(0))),
        )

    def scan(values: Column) -> Column:
        last_step = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), last_step), values, apply_scan_step)

    return let(numbers, scan)
