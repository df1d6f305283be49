"""Fair price estimation using a hedonic price regression per vehicle kind."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from wattledger.models.features import with_logarithms
from wattledger.operators.joins import lookup
from wattledger.operators.regression import fitted_value, fit_least_squares
from wattledger.runtime import materialize, materialize_as_parquet

SPECS = ("battery_kwh", "motor_kw", "comparable_range")
MIN_MODELS = 10


def estimate_fair_prices(models: DataFrame) -> DataFrame:
    """Return each model's fitted price and actual-to-fitted price ratio (below 1 is underpriced).

    Kinds with fewer than `MIN_MODELS` fully specified models are excluded.
    """
    features = [f"log_{name}" for name in SPECS]
    target = "log_price_mid_npr"
    output_cols = ["vehicle_key", "kind_code", "price_mid_npr"]
    log_scaled_df = with_logarithms(models, [*SPECS, "price_mid_npr"])
    features_df = materialize(log_scaled_df.select(*output_cols, *features, target))
    fits_df = materialize_as_parquet(
        fit_least_squares(features_df, ["kind_code"], features, target)
    )
    fair_price = exp(fitted_value(features))
    price_ratio = col("price_mid_npr") / fair_price
    return (
        lookup(features_df, fits_df, ["kind_code"])
        .filter(col("fit.rows") >= MIN_MODELS)
        .select(
            *output_cols,
            fair_price.alias("fair_price_npr"),
            price_ratio.alias("price_ratio"),
        )
    )
