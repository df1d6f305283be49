"""An exact nearest-neighbour join over Voronoi cells (after Lu, Shen, Chen and Ooi, VLDB 2012).

A bounded sample partitions the space into cells with similar point counts, and gives each query
point a search radius guaranteed to contain enough neighbours. The query is then routed only to
cells within that radius. The sample affects performance, never the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from wattledger.operators.boxes import PointBlocks, find_boxes_within_radius
from wattledger.operators.dedupe import first_per_key
from wattledger.operators.joins import lookup
from wattledger.runtime import (
    materialize,
    materialize_as_parquet,
    register_pickle_by_value,
    repartition_if_needed,
)

register_pickle_by_value(__name__)

# Together these cap the sample, which is collected and broadcast, at 320,000 points.
MAX_CELLS = 10_000
SAMPLE_PER_CELL = 32

_QUERY_COLUMNS = ["group", "family", "point"]
_QUERY_SCHEMA = "group string, family bigint, point array<double>"
# Fallback cell for groups too small to appear in the sample.
_SINGLE_CELL_ID = -1


def find_cross_family_neighbours(
    points_df: DataFrame,
    count: int,
    cell_size: int = 1_000,
    points_per_task: int = 100_000,
) -> DataFrame:
    """Find each point's `count` nearest neighbours in the same group but a different family.

    `points_df` has an `id`, a `group`, a `family` and an array `point`. The result has `id`, a
    1-based `position`, `neighbour` and the Euclidean `distance`; ties go to the lower id.
    """
    points_df = materialize(points_df.withColumn("family", xxhash64("family")))
    # Deduplicate identical queries. Among points with equal coordinates, only the first `count` per
    # family can be neighbours, and keeping twice that leaves `count` after excluding any family.
    queries_df = materialize(points_df.select(*_QUERY_COLUMNS).distinct())
    per_family_df = first_per_key(points_df, _QUERY_COLUMNS, ["id"], count)
    candidates_df = materialize(
        first_per_key(per_family_df, ["group", "point"], ["id"], 2 * count)
    )

    sample = _broadcast_sample(candidates_df, cell_size)
    assigned_schema = f"{_QUERY_SCHEMA}, id bigint, cell int"
    assigned_df = materialize(
        repartition_if_needed(candidates_df).mapInPandas(
            partial(_place, sample), assigned_schema
        )
    )
    route = partial(_route_queries, sample, _broadcast_cells(assigned_df), count)
    routed_schema = f"{_QUERY_SCHEMA}, radius double, cell int"
    routed_df = materialize(
        repartition_if_needed(queries_df).mapInPandas(route, routed_schema)
    )

    matches_df = _search_cells(routed_df, assigned_df, count, points_per_task)
    nearest_df = (
        first_per_key(matches_df, _QUERY_COLUMNS, ["distance", "neighbour"], count)
        .groupBy(*_QUERY_COLUMNS)
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
    )
    return (
        lookup(points_df, nearest_df, _QUERY_COLUMNS, "inner")
        .select("id", posexplode("nearest"))
        .selectExpr("id", "pos + 1 AS position", "col.neighbour", "col.distance")
    )


def _broadcast_sample(candidates_df: DataFrame, cell_size: int) -> Broadcast:
    num_candidates = candidates_df.count()
    sample_size = (
        min(math.ceil(num_candidates / cell_size), MAX_CELLS) * SAMPLE_PER_CELL
    )
    hash_bucket = pmod(xxhash64("id"), lit(max(num_candidates, 1)))
    return _broadcast_by_group(
        candidates_df.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
    )


def _broadcast_cells(assigned_df: DataFrame) -> Broadcast:
    """Broadcast each cell's bounding box and its min/max family, to detect single-family cells."""
    bounds_df = (
        assigned_df.where(col("cell") != _SINGLE_CELL_ID)
        .select("group", "cell", "family", posexplode("point"))
        .groupBy("group", "cell", "pos")
        .agg(F.min("col"), F.max("col"), F.min("family"), F.max("family"))
        .toDF("group", "cell", "axis", "low", "high", "first_family", "last_family")
    )
    return _broadcast_by_group(bounds_df)


def _broadcast_by_group(df: DataFrame) -> Broadcast:
    groups = dict(iter(df.toArrow().to_pandas().groupby("group")))
    return df.sparkSession.sparkContext.broadcast(groups)


def _search_cells(
    queries_df: DataFrame, candidates_df: DataFrame, count: int, points_per_task: int
) -> DataFrame:
    """Salt each cell's queries and candidates into buckets, then search every pair of buckets."""
    cell_keys = ["group", "cell"]
    sides = {"seekers": queries_df, "candidates": candidates_df}
    query_buckets_df, candidate_buckets_df = (
        df.groupBy(*cell_keys).agg(ceil(F.count("*") / points_per_task).alias(side))
        for side, df in sides.items()
    )
    bucket_counts_df = materialize_as_parquet(
        query_buckets_df.join(candidate_buckets_df, cell_keys)
    )

    def salt_and_group(side: str, other_side: str) -> GroupedData:
        return (
            lookup(sides[side], bucket_counts_df, cell_keys, "inner")
            .withColumn(side, pmod(xxhash64("family", "point"), side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .groupBy(*cell_keys, *sides)
        )

    cogrouped = salt_and_group("seekers", "candidates").cogroup(
        salt_and_group("candidates", "seekers")
    )
    schema = f"{_QUERY_SCHEMA}, neighbour bigint, distance double"
    return cogrouped.applyInPandas(
        lambda left, right: _search(left, right, count), schema
    )


def _place(
    sample: Broadcast, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Assign each candidate to the cell of its nearest pivot."""

    @cache
    def get_pivot_index(group: str) -> PointBlocks:
        pivots = _coordinates(sample.value[group][::SAMPLE_PER_CELL])
        return PointBlocks(
            pivots, ids=np.arange(len(pivots)), families=np.arange(len(pivots))
        )

    for group, pdf in _iter_groups(batches):
        cells = _SINGLE_CELL_ID
        if group in sample.value:
            sentinel_families = np.full(len(pdf), -1)
            _, pivot_ids = get_pivot_index(group).nearest(
                _coordinates(pdf), sentinel_families, 1
            )
            cells = pivot_ids[:, 0]
        yield pdf.assign(cell=cells)


def _route_queries(
    sample: Broadcast, cells: Broadcast, count: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Route each query to the cells that may contain a cross-family neighbour within its radius.

    The radius is the distance to its `count`-th nearest cross-family point in the sample.
    """

    @cache
    def get_index_and_boxes(group: str) -> tuple[PointBlocks, pd.DataFrame]:
        return _blocks(sample.value[group]), cells.value[group].pivot(
            index="cell", columns="axis"
        )

    for group, pdf in _iter_groups(batches):
        if group not in sample.value:
            yield pdf.assign(radius=np.inf, cell=_SINGLE_CELL_ID)
            continue
        coordinates = _coordinates(pdf)
        families = pdf["family"].to_numpy()
        sample_index, boxes = get_index_and_boxes(group)
        distances, _ = sample_index.nearest(coordinates, families, count)
        pdf = pdf.assign(radius=distances[:, -1])
        min_family = boxes["first_family", 0].to_numpy()
        max_family = boxes["last_family", 0].to_numpy()
        low = boxes["low"].to_numpy()
        high = boxes["high"].to_numpy()
        for row, box in find_boxes_within_radius(
            coordinates, distances[:, -1], low, high
        ):
            has_other_family = (min_family[box] != families[row]) | (
                max_family[box] != families[row]
            )
            yield pdf.iloc[row[has_other_family]].assign(
                cell=boxes.index[box[has_other_family]]
            )


def _search(
    queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame, count: int
) -> pd.DataFrame:
    families = queries_pdf["family"].to_numpy()
    distances, ids = _blocks(candidates_pdf).nearest(
        _coordinates(queries_pdf), families, count
    )
    matches = np.nonzero(
        np.isfinite(distances) & (distances <= queries_pdf[["radius"]].to_numpy())
    )
    return (
        queries_pdf[_QUERY_COLUMNS]
        .iloc[matches[0]]
        .assign(neighbour=ids[matches], distance=distances[matches])
    )


def _iter_groups(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame]]:
    for batch in batches:
        yield from batch.groupby("group")


def _blocks(pdf: pd.DataFrame) -> PointBlocks:
    return PointBlocks(
        _coordinates(pdf), pdf["id"].to_numpy(), pdf["family"].to_numpy()
    )


def _coordinates(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["point"].to_numpy())
