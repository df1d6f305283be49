"""Shared feature engineering: log-scaled specifications and the train/test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, ln, when, zeroifnull

from wattledger.functions.measures import comparable_range

# Features used to measure similarity between vehicle models.
MARKET_FEATURES = ("price_mid_npr", "battery_kwh", "comparable_range")

# One in this many labelled rows is held out for testing.
TEST_SPLIT_INTERVAL = 5


def with_logarithms(models: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are positive and add each natural log as `log_<column>`."""
    log_cols = {f"log_{name}": ln(name) for name in columns}
    with_range_df = models.withColumn("comparable_range", comparable_range())
    return with_range_df.filter(
        " AND ".join(f"{name} > 0" for name in columns)
    ).withColumns(log_cols)


def efficiency_features() -> dict[str, Column]:
    """Return the features for predicting range per kWh: battery size, motor power and price.

    Missing power or price is imputed as 0 with an indicator column, so no rows are dropped.
    """
    features = {"log_battery": ln("battery_kwh")}
    for name in ("motor_kw", "price_mid_npr"):
        features[f"log_{name}"] = zeroifnull(ln(name))
        features[f"lacks_{name}"] = isnull(ln(name)).cast("double")
    return features


def market_points(models: DataFrame) -> DataFrame:
    """Keep rows with positive `MARKET_FEATURES` and add the log-scaled feature vector `point`."""
    feature_vector = array(*(f"log_{name}" for name in MARKET_FEATURES))
    return with_logarithms(models, MARKET_FEATURES).withColumn("point", feature_vector)


def role(is_labelled: Column) -> Column:
    """Assign labelled rows to "train" or "test" by key, and unlabelled rows to "fill"."""
    is_holdout = col("vehicle_key") % TEST_SPLIT_INTERVAL == 0
    return (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("fill")
    )
