"""Nearest-neighbour search for alternatives to each vehicle model."""

from pyspark.sql import DataFrame

from wattledger.models.features import market_points
from wattledger.operators.neighbours import find_cross_family_neighbours


def find_closest_alternatives(models: DataFrame, k: int = 5) -> DataFrame:
    """Find each model's k nearest neighbours by price, battery and range.

    Only models of the same vehicle kind from other brands are considered.
    """
    points = market_points(models).selectExpr(
        "vehicle_key AS id", "kind_code AS group", "brand_name AS family", "point"
    )
    neighbours = find_cross_family_neighbours(points, k)
    return neighbours.toDF("vehicle_key", "position", "similar_vehicle_key", "distance")
