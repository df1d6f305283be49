"""Market segmentation by k-means, with all vehicle kinds processed in the same iterations.

Centroids are initialized from equal-sized price buckets and each iteration reduces the squared
distances, so the segments are never worse than those buckets. Only the cluster summaries, a few
per kind, are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    get,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from wattledger.models.features import MARKET_FEATURES, market_points
from wattledger.operators.joins import lookup
from wattledger.operators.ordering import with_row_number
from wattledger.runtime import create_local_df, materialize, materialize_as_parquet

# Stop when an iteration reassigns at most this fraction of each kind's models.
CONVERGENCE_THRESHOLD = 0.01
# Raise an error after this many iterations rather than return an unconverged result.
MAX_ITERATIONS = 200

# Centroids per kind, indexed by cluster. An empty cluster's centroid is None.
type Centres = dict[str, list[list[float] | None]]


def segment_market(models: DataFrame, num_segments: int = 3) -> DataFrame:
    """Return each model's `segment` (1 is the cheapest) and its `distance` from the centroid."""
    features_df = materialize(
        market_points(models).select(
            "vehicle_key", "kind_code", "price_mid_npr", "point"
        )
    )
    points_df = materialize(
        features_df.groupBy("kind_code", "point").agg(count("*").alias("models"))
    )
    # The previous centroids define cluster membership; the current ones are those clusters' means.
    prev_centroids, centroids = {}, _init_centroids_by_price(features_df, num_segments)
    centroids_are_means = False
    for _ in range(MAX_ITERATIONS):
        clusters = _summarize_clusters(points_df, prev_centroids, centroids)
        if centroids_are_means and all(map(_has_converged, clusters.values())):
            break
        prev_centroids, centroids = centroids, {
            kind: [None] * num_segments for kind in clusters
        }
        reseeded = [
            _update_centroids(centroids[kind], summaries)
            for kind, summaries in clusters.items()
        ]
        centroids_are_means = not any(reseeded)
    else:
        raise RuntimeError(f"The segments didn't settle within {MAX_ITERATIONS} passes")

    centroid = col("centre")
    num_cheaper_centroids = size(F.filter("centres", lambda other: other < centroid))
    return (
        _with_centroids(features_df, prev_centroids, centroids)
        .withColumn("centre", get("centres", _nearest_centroid("seeds")["slot"]))
        .select(
            "vehicle_key",
            "kind_code",
            (num_cheaper_centroids + 1).alias("segment"),
            sqrt(_squared_distance(centroid)).alias("distance"),
        )
    )


def _init_centroids_by_price(features_df: DataFrame, num_segments: int) -> Centres:
    """Initialize centroids as the means of near-equal-sized price buckets, larger buckets first."""
    ranked_df = with_row_number(
        features_df, "place", ["price_mid_npr", "vehicle_key"], ["kind_code"]
    )
    with_count_df = lookup(
        ranked_df,
        materialize_as_parquet(features_df.groupBy("kind_code").count()),
        ["kind_code"],
    )
    bucket_ends = (
        f"{bucket} * (count div {num_segments}) + least({bucket}, count % {num_segments})"
        for bucket in range(1, num_segments + 1)
    )
    bucket_index = expr(" + ".join(f"int(place > {end})" for end in bucket_ends))
    buckets = with_count_df.withColumn("models", lit(1)).groupBy(
        "kind_code", bucket_index.alias("slot")
    )
    centroids: Centres = {}
    for bucket in buckets.agg(_weighted_centroid().alias("mean")).collect():
        centroids.setdefault(bucket.kind_code, [None] * num_segments)[
            bucket.slot
        ] = bucket.mean
    return centroids


def _summarize_clusters(
    points_df: DataFrame, prev_centroids: Centres, centroids: Centres
) -> dict[str, list[Row]]:
    """Assign points to `centroids` and collect cluster statistics, including reassignments."""
    assigned_df = _with_centroids(points_df, prev_centroids, centroids).select(
        "*",
        _nearest_centroid("centres").alias("now"),
        _nearest_centroid("seeds").alias("before"),
    )
    summaries_df = assigned_df.groupBy("kind_code", col("now.slot").alias("slot")).agg(
        _weighted_centroid().alias("mean"),
        count("*").alias("points"),
        F.sum("models").alias("models"),
        F.sum(expr("if(now.slot = before.slot, 0, models)")).alias("moved"),
        array(*(max_by(coord, "now.squared") for coord in _point_coordinates())).alias(
            "farthest"
        ),
    )
    clusters: dict[str, list[Row]] = {}
    for summary in summaries_df.collect():
        clusters.setdefault(summary.kind_code, []).append(summary)
    return clusters


def _has_converged(clusters: list[Row]) -> bool:
    return sum(c.moved for c in clusters) <= CONVERGENCE_THRESHOLD * sum(
        c.models for c in clusters
    )


def _update_centroids(centroids: list[list[float] | None], clusters: list[Row]) -> bool:
    """Set `centroids` to the cluster means in place.

    Return whether an empty cluster was reseeded with the largest cluster's farthest point.
    """
    for cluster in clusters:
        centroids[cluster.slot] = cluster.mean
    largest = max(clusters, key=lambda cluster: (cluster.points, cluster.slot))
    if None not in centroids or largest.points == 1:
        return False
    centroids[centroids.index(None)] = largest.farthest
    return True


def _with_centroids(
    df: DataFrame, prev_centroids: Centres, centroids: Centres
) -> DataFrame:
    records = [
        {
            "kind_code": kind,
            "seeds": prev_centroids.get(kind),
            "centres": kind_centroids,
        }
        for kind, kind_centroids in centroids.items()
    ]
    schema = (
        "kind_code string, seeds array<array<double>>, centres array<array<double>>"
    )
    return df.join(create_local_df(df.sparkSession, records, schema), "kind_code")


def _nearest_centroid(centroids_col: str) -> Column:
    """Return a struct of the nearest centroid's squared distance (`squared`) and index (`slot`)."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_distance = _squared_distance(centroid).alias("squared")
        return when(centroid.isNotNull(), struct(squared_distance, index.alias("slot")))

    return array_min(transform(centroids_col, score_centroid))


def _squared_distance(centroid: Column) -> Column:
    return sum(
        (coord - centroid[index]) ** 2
        for index, coord in enumerate(_point_coordinates())
    )


def _weighted_centroid() -> Column:
    return array(
        *(
            F.sum(coord * col("models")) / F.sum("models")
            for coord in _point_coordinates()
        )
    )


def _point_coordinates() -> list[Column]:
    return [expr(f"point[{index}]") for index in range(len(MARKET_FEATURES))]
