"""Joins that tolerate heavily skewed join keys on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, last, struct


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    large: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, using null-safe equality.

    Adaptive query execution broadcasts `lookup_df` if it is small, and otherwise splits skewed
    partitions across tasks. It can't split a join that reuses an aggregation's shuffle, and most
    lookup tables come from aggregations. Joining on a struct of the keys forces a separate shuffle
    of the lookup table.

    Set `large` for a lookup table that grows with `df`. It is then never broadcast, since Spark
    would estimate its size from compressed files and collect many times that. A hash is used as
    the first join key, because sorting is only fast if the first eight bytes differ.
    """
    if large:
        right_keys = {key: f"_lookup_{key}" for key in keys}
        same_type_keys = [
            key
            for key in keys
            if df.schema[key].dataType == lookup_df.schema[key].dataType
        ]
        conditions = (
            [F.hash(*same_type_keys) == F.hash(*map(right_keys.get, same_type_keys))]
            if same_type_keys
            else []
        )
        conditions += [
            col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
        ]
        right_df = lookup_df.withColumnsRenamed(right_keys).hint("merge")
        return df.join(right_df, conditions, how).drop(*right_keys.values())
    join_key = struct(*keys)
    right_df = lookup_df.withColumn("_lookup", join_key).drop(*keys)
    return (
        df.withColumn("_lookup", join_key)
        .join(right_df, "_lookup", how)
        .drop("_lookup")
    )


def lookup_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    date_col: str,
    history_date_col: str,
    daily: bool = False,
) -> DataFrame:
    """As-of join each row to the latest `history_df` record for its key on or before its date.

    `history_df` has one row per key and date. Only the distinct requested dates are unioned with
    it, so a key's window is bounded by the number of dates rather than its row count. Set `daily`
    if `df` also has one row per key and date: it is then unioned directly, which saves a shuffle.
    """
    value_cols = [column for column in history_df.columns if column != key]
    states_df = history_df.select(
        key, col(history_date_col).alias(date_col), struct(*value_cols).alias("_state")
    )
    requested_df = df if daily else df.select(key, date_col).distinct()
    window = Window.partitionBy(key).orderBy(date_col)
    filled_df = (
        states_df.unionByName(requested_df, allowMissingColumns=True)
        .withColumn("_newest", last("_state", ignorenulls=True).over(window))
        .filter(isnull("_state"))
    )
    if daily:
        return filled_df.select(*df.columns, "_newest.*")
    matched_df = filled_df.filter(isnotnull("_newest")).select(
        key, date_col, "_newest.*"
    )
    return lookup(df, matched_df, [key, date_col])
