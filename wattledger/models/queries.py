"""Queries that fit models to the latest catalog in a directory of Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics.queries import latest_catalog
from wattledger.models.alternatives import find_closest_alternatives
from wattledger.models.cycles import cycle_accuracy, predict_cycles
from wattledger.models.fair_price import estimate_fair_prices
from wattledger.models.ranges import predict_ranges, range_errors
from wattledger.models.segments import segment_market
from wattledger.runtime import materialize

log = logging.getLogger(__name__)


def similar_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closest alternatives from other brands for each current model."""
    return find_closest_alternatives(latest_catalog(spark, data_dir))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current model's price with the price predicted from its specifications."""
    return estimate_fair_prices(latest_catalog(spark, data_dir))


def range_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the range of each current model with a battery and log the test error."""
    predictions_df = materialize(predict_ranges(latest_catalog(spark, data_dir)))
    log.info(
        "Range model: %s", range_errors(predictions_df).filter("role = 'test'").first()
    )
    return predictions_df.drop("baseline_range_km")


def range_gap_fill_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range model and baseline errors on the train and test sets."""
    return range_errors(predict_ranges(latest_catalog(spark, data_dir)))


def range_cycle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test cycle of each current car with a range and log the holdout accuracy."""
    predictions_df = materialize(predict_cycles(latest_catalog(spark, data_dir)))
    log.info(
        "Cycle classifier: %s",
        cycle_accuracy(predictions_df).filter("role = 'test'").first(),
    )
    return predictions_df.drop("baseline_cycle")


def range_cycle_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycle classifier and baseline accuracy on the train and test sets."""
    return cycle_accuracy(predict_cycles(latest_catalog(spark, data_dir)))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each kind's current models into three segments by price, battery and range."""
    return segment_market(latest_catalog(spark, data_dir))
