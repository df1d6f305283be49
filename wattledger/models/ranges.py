"""Range prediction for vehicle models with no published range.

The target is efficiency, defined as the log of range per kWh. It is estimated by a per-kind
regression on battery size, power and price, plus a per-brand offset. The baseline is the kind's
median range per kWh.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    when,
    zeroifnull,
)

from wattledger.models.features import efficiency_features, role
from wattledger.operators.joins import lookup
from wattledger.operators.medians import exact_medians
from wattledger.operators.regression import fitted_value, fit_least_squares
from wattledger.runtime import materialize, materialize_as_parquet, run_concurrently

KIND = ["kind_code"]
BRAND = ["kind_code", "brand_name"]

# Weight of the baseline when blended with the model, as an equivalent number of training rows.
BASELINE_WEIGHT = 30
# Shrink each brand's offset as if the brand had this many extra rows with zero residual.
BRAND_DAMPING = 2


def predict_ranges(models: DataFrame) -> DataFrame:
    """Return `role`, `predicted_range_km` and `baseline_range_km` for each model with a battery.

    The prediction blends the baseline with the regression, whose weight grows with the kind's
    training row count. The baseline is used alone unless the regression beats it on those rows.
    """
    features = efficiency_features()
    features_df = materialize(
        models.filter("battery_kwh > 0").select(
            "vehicle_key",
            *BRAND,
            role(col("range_km") > 0).alias("role"),
            "range_km",
            "battery_kwh",
            (col("range_km").cast("double") / col("battery_kwh")).alias("km_per_kwh"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    model_range_df, medians_df = run_concurrently(
        features_df.sparkSession,
        [
            lambda: _with_model_range(features_df, list(features)),
            lambda: _median_efficiency(features_df),
        ],
    )
    estimates_df = materialize(_with_baseline(model_range_df, medians_df))
    beats_baseline = _mean_absolute_error("model_range_km") < _mean_absolute_error(
        "baseline_range_km"
    )
    model_weight = when(beats_baseline, count("*") / (count("*") + BASELINE_WEIGHT))
    weights_df = materialize_as_parquet(
        _filter_train_rows(estimates_df).groupBy(*KIND).agg(model_weight.alias("trust"))
    )
    correction = zeroifnull(expr("trust * (model_range_km - baseline_range_km)"))
    predicted_range = (col("baseline_range_km") + correction).alias(
        "predicted_range_km"
    )
    return lookup(estimates_df, weights_df, KIND).select(
        "vehicle_key",
        "kind_code",
        "role",
        "range_km",
        predicted_range,
        "baseline_range_km",
    )


def range_errors(predictions_df: DataFrame) -> DataFrame:
    """Return the mean absolute error of the predictions and baseline on the train and test sets."""
    return (
        predictions_df.filter("role != 'fill'")
        .groupBy("role")
        .agg(
            count("*").alias("models"),
            _mean_absolute_error("predicted_range_km").alias("error_km"),
            _mean_absolute_error("baseline_range_km").alias("baseline_error_km"),
        )
    )


def _with_model_range(df: DataFrame, features: list[str]) -> DataFrame:
    df = df.withColumn("efficiency", ln("km_per_kwh"))
    bounds = F.min("efficiency").alias("low"), F.max("efficiency").alias("high")
    bounds_df = _filter_train_rows(df).groupBy(*KIND).agg(*bounds)
    fits_df = fit_least_squares(
        _filter_train_rows(df), KIND, features, "efficiency"
    ).join(bounds_df, KIND)
    fitted_df = lookup(df, materialize_as_parquet(fits_df), KIND)
    fitted_df = fitted_df.withColumn("fitted", fitted_value(features))
    brand_offset = F.sum(col("efficiency") - col("fitted")) / (
        count("*") + BRAND_DAMPING
    )
    offsets_df = (
        _filter_train_rows(fitted_df)
        .groupBy(*BRAND)
        .agg(brand_offset.alias("deviation"))
    )
    # Clip to the kind's training min and max so outlier specifications can't give extreme values.
    efficiency = least(greatest(col("fitted") + zeroifnull("deviation"), "low"), "high")
    return (
        lookup(fitted_df, offsets_df, BRAND)
        .withColumn("model_range_km", exp(efficiency) * col("battery_kwh"))
        .select(
            "vehicle_key", *KIND, "role", "range_km", "battery_kwh", "model_range_km"
        )
    )


def _median_efficiency(df: DataFrame) -> DataFrame:
    """Return each kind's median range per kWh, plus the overall median under a null `kind_code`."""
    rollup_key = explode(array("kind_code", lit(None)))
    train_df = _filter_train_rows(df).withColumn("kind_code", rollup_key)
    return materialize_as_parquet(exact_medians(train_df, KIND, "km_per_kwh", "median"))


def _with_baseline(estimates_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    overall_median = medians_df.filter(isnull("kind_code")).select("median").scalar()
    baseline = coalesce("median", overall_median) * col("battery_kwh")
    return lookup(estimates_df, medians_df, KIND).withColumn(
        "baseline_range_km", baseline
    )


def _filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter("role = 'train'")


def _mean_absolute_error(prediction_col: str) -> Column:
    return avg(F.abs(col(prediction_col) - col("range_km")))
