"""Exact medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull

from wattledger.operators.joins import lookup
from wattledger.operators.ordering import magnitude_bucket


def exact_medians(
    df: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with non-null values, with the median as the double `output_col`.

    Spark's `median` holds a group's distinct values in one task's memory. This uses a histogram to
    find the narrow buckets containing the middle values, and sorts only those buckets.
    """
    counts_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*group, value_col)
        .count()
        .withColumn("_band", magnitude_bucket(col(value_col)))
    )
    group_window = Window.partitionBy(*group)
    median_buckets_df = (
        counts_df.groupBy(*group, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn("_before", _preceding_count(group_window.orderBy("_band")))
        .filter(_contains_median())
        .drop("count")
    )
    bucket_window = Window.partitionBy(*group, "_band").orderBy(value_col)
    return (
        lookup(counts_df, median_buckets_df, [*group, "_band"], "inner")
        .withColumn("_before", col("_before") + _preceding_count(bucket_window))
        .filter(_contains_median())
        .groupBy(*group)
        .agg(avg(value_col).cast("double").alias(output_col))
    )


def _preceding_count(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")


def _contains_median() -> Column:
    """Check whether the `count` rows at offset `_before` include a middle row of `_total` rows."""
    return expr("_total BETWEEN 2 * _before AND 2 * (_before + count)")
