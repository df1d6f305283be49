"""Upserts as DataFrame operations."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    keep: Collection[str] = (),
    keep_if_null: Collection[str] = (),
) -> DataFrame:
    """Return the result of upserting `source_df`, which has one row per key, into `target_df`.

    Matched rows take all source values, including nulls. The target value is preserved for `keep`
    columns, for `keep_if_null` columns where the source value is null, and for columns missing from
    `source_df`. Inserted rows have null in those missing columns.
    """
    old_df = target_df.withColumn("_present", lit(True)).alias("old")
    new_df = source_df.withColumn("_present", lit(True)).alias("new")
    in_target = isnotnull("old._present")
    in_source = isnotnull("new._present")
    source_cols = set(source_df.columns)

    def merge_column(name: str) -> Column:
        if name in keys:
            return col(name)
        old_value = col(f"old.{name}")
        if name not in source_cols:
            return old_value
        new_value = col(f"new.{name}")
        if name in keep:
            return when(in_target, old_value).otherwise(new_value)
        if name in keep_if_null:
            return coalesce(new_value, old_value)
        return when(in_source, new_value).otherwise(old_value)

    joined_df = old_df.join(new_df, list(keys), "full")
    return joined_df.select(
        *(merge_column(name).alias(name) for name in target_df.columns)
    )


def find_new_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source_df.join(target_df, list(keys), "left_anti")
