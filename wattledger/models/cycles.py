"""Predict which test cycle was used for a car's published range.

Brands tend to use a single cycle, and lenient cycles report more range for the same battery.
The classifier combines both signals: the brand's cycle counts form the prior, and the likelihood
comes from a linear discriminant on range per kWh, controlling for battery size, power and price.
The baseline predicts the brand's most frequent cycle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    ln,
    log1p,
    struct,
    upper,
    when,
    zeroifnull,
)

from wattledger.models.features import efficiency_features, role
from wattledger.operators.joins import lookup
from wattledger.operators.regression import fit_least_squares
from wattledger.runtime import materialize
from wattledger.settings import CYCLES

# The likelihood weight rises smoothly from 0 to 1, reaching 0.5 at this many training rows.
HALF_WEIGHT_ROWS = 100
# Assume at least 1% uncertainty in range, however well the model fits the training data.
MIN_VARIANCE = 1e-4
# Model residuals as Student's t so that an outlier range can't override the brand prior.
DEGREES_OF_FREEDOM = 8


def predict_cycles(models: DataFrame) -> DataFrame:
    """Return the `role` and the known, predicted and baseline cycles for each car with a range."""
    cycle = upper("range_cycle")
    features = efficiency_features()
    cars = materialize(
        models.filter("kind_code = 'car' AND range_km > 0").select(
            "vehicle_key",
            "brand_name",
            role(cycle.isin(*CYCLES)).alias("role"),
            when(cycle.isin(*CYCLES), cycle).alias("known_cycle"),
            *(feature.alias(name) for name, feature in features.items()),
            (ln("range_km") - ln("battery_kwh")).alias("efficiency"),
        )
    )
    indicators = {name: (col("known_cycle") == name).cast("double") for name in CYCLES}
    train = cars.filter("role = 'train'").withColumns(indicators)
    shares = train.agg(*(avg(name).alias(name) for name in CYCLES)).first().asDict()
    nonzero_shares = {name: share for name, share in shares.items() if share}
    valid_train = train.filter(isnotnull("efficiency"))
    discriminant = fit_least_squares(
        valid_train, [], [*CYCLES, *features], "efficiency"
    ).first()

    brand_counts = train.groupBy("brand_name").agg(
        *(F.sum(name).alias(name) for name in CYCLES)
    )
    log_posteriors = {
        name: ln(zeroifnull(name) + share)
        + _log_likelihood(discriminant, name, features)
        for name, share in nonzero_shares.items()
    }
    frequencies = {
        name: coalesce(name, lit(share)) for name, share in nonzero_shares.items()
    }
    return lookup(cars, brand_counts, ["brand_name"]).select(
        "vehicle_key",
        "role",
        "known_cycle",
        _argmax(log_posteriors).alias("predicted_cycle"),
        _argmax(frequencies).alias("baseline_cycle"),
    )


def cycle_accuracy(predictions: DataFrame) -> DataFrame:
    """Count correct classifier and baseline predictions for the train and test splits."""
    return (
        predictions.filter("role != 'fill'")
        .groupBy("role")
        .agg(
            count("*").alias("models"),
            expr("count_if(predicted_cycle = known_cycle) AS correct"),
            expr("count_if(baseline_cycle = known_cycle) AS baseline_correct"),
        )
    )


def _log_likelihood(
    discriminant: Row | None, cycle: str, features: Iterable[str]
) -> Column:
    """Return the weighted log-likelihood, up to an additive constant.

    The result is 0 if battery capacity is missing for the car or for all training rows.
    """
    if discriminant is None:
        return lit(0.0)
    fit = discriminant.fit
    cycle_intercept = fit.intercept + fit.slopes[CYCLES.index(cycle)]
    expected = sum(
        col(name) * slope for name, slope in zip(features, fit.slopes[len(CYCLES) :])
    )
    residual = col("efficiency") - expected - cycle_intercept
    scaled_sq_error = residual**2 / (
        (fit.residual_variance + MIN_VARIANCE) * DEGREES_OF_FREEDOM
    )
    weight = fit.rows**2 / (fit.rows**2 + HALF_WEIGHT_ROWS**2)
    return zeroifnull(log1p(scaled_sq_error)) * -weight * (DEGREES_OF_FREEDOM + 1) / 2


def _argmax(scores: dict[str, Column]) -> Column:
    """Return the highest-scoring name, breaking ties alphabetically, or null if there are none."""
    if not scores:
        return lit(None).cast("string")
    candidates = [
        struct((-score).alias("cost"), lit(name).alias("name"))
        for name, score in scores.items()
    ]
    return array_min(array(*candidates))["name"]
