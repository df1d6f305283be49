"""Running aggregates and ranks over groups of any size.

A plain window sorts a whole group in one task. These operators range-partition the rows into
slices, process the slices in parallel, and carry one partial aggregate per slice forward.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    log1p,
    signum,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wattledger.runtime import materialize

SLICE = "_slice"


def magnitude_bucket(value: Column, resolution: int = 256) -> Column:
    """Return a log-scale bucket id that is non-decreasing in `value`, without scanning the data.

    Values in a bucket differ by about one part in `resolution`, so there are at most a few
    thousand buckets, and they are narrow at any magnitude.
    """
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * resolution)


def with_range_slices(
    df: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by `order` into similarly sized slices and add the partition id as `SLICE`.

    Range boundaries are sampled, so the result is materialized to give all readers the same ones.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))


def with_running_aggregate(
    sliced_df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, aggregating `value` over the group's preceding rows (null for the first).

    `agg_func` must be able to merge its own partial results, as sum and max can. `sliced_df` must
    have a `SLICE` column that is non-decreasing along `order` within each group.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    terms_df = sliced_df.withColumns({"_term": value, "_is_row": lit(True)})
    slice_window = (
        Window.partitionBy(*group).orderBy(SLICE).rowsBetween(*preceding_frame)
    )
    prefix_agg_df = (
        terms_df.groupBy(*group, SLICE)
        .agg(agg_func("_term").alias("_term"))
        .withColumns(
            {"_term": agg_func("_term").over(slice_window), "_is_row": lit(False)}
        )
        .filter(isnotnull("_term"))
    )
    row_window = (
        Window.partitionBy(*group, SLICE)
        .orderBy("_is_row", *order)
        .rowsBetween(*preceding_frame)
    )
    return (
        terms_df.unionByName(prefix_agg_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_term").over(row_window))
        .filter("_is_row")
        .drop("_term", "_is_row")
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. `order` must have no ties."""
    sliced_df = with_range_slices(df, [*group, *order])
    running_count_df = with_running_aggregate(
        sliced_df, output_col, F.sum, lit(1), order=order, group=group
    )
    return running_count_df.withColumn(output_col, zeroifnull(output_col) + 1).drop(
        SLICE
    )


def with_previous(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group: Sequence[str],
) -> DataFrame:
    """Add `value_col` lagged by one row per group as `output_col`. `order` must have no ties."""
    sliced_df = with_range_slices(df, [*group, *order])
    sortable_value = struct(*order, col(value_col).alias("_value"))
    lagged_df = with_running_aggregate(
        sliced_df, output_col, F.max, sortable_value, order=order, group=group
    )
    return lagged_df.withColumn(output_col, col(output_col)["_value"]).drop(SLICE)


def with_rank(
    df: DataFrame, output_col: str, sort_key: Column, bucket: Column
) -> DataFrame:
    """Add the rank as `output_col`: 1 plus the number of rows with a lower `sort_key` (a struct).

    `bucket` is a coarser, non-decreasing function of the key. Ties are aggregated before sorting,
    so a heavily skewed value is ranked as a single row.
    """
    keyed_df = df.withColumn("_sort_key", sort_key)
    key_counts_df = keyed_df.groupBy("_sort_key", bucket.alias(SLICE)).count()
    running_count_df = with_running_aggregate(
        key_counts_df, output_col, F.sum, col("count"), order=["_sort_key"]
    )
    ranks_df = running_count_df.select(
        "_sort_key", (zeroifnull(output_col) + 1).alias(output_col)
    )
    return keyed_df.join(ranks_df, "_sort_key", "left").drop("_sort_key")


def with_ascending_rank(df: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Rank by a numeric column in ascending order, with nulls tied for last."""
    value = col(value_col)
    is_null = isnull(value_col)
    return with_rank(
        df, output_col, struct(is_null, value), struct(is_null, magnitude_bucket(value))
    )
