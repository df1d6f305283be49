"""Deduplication and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key in the given order.

    Spark applies the limit in every task before the shuffle (WindowGroupLimit), so a hot key
    shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the `order` columns."""
    return first_per_key(df, keys, [desc(column) for column in order])


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows overall, with a 1-based `position` column."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
