"""Order-aware aggregates. Unlike `first` and `last`, they can pre-aggregate before the shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, max_by, min_by, when


def first_non_null(column: str, order_by: Column) -> Column:
    """Return the first non-null value of a column in the given order."""
    return min_by(column, when(isnotnull(column), order_by))


def last_non_null(column: str, order_by: Column) -> Column:
    """Return the last non-null value of a column in the given order."""
    return max_by(column, when(isnotnull(column), order_by))
