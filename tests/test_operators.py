"""Test the distributed operators against simple single-machine reference implementations."""

import random
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    configured,
    executed_plan,
    create_df,
    collect_sorted,
)
from wattledger.operators import ordering
from wattledger.operators.components import connected_components
from wattledger.operators.dedupe import last_per_key
from wattledger.operators.forest import find_roots
from wattledger.operators.joins import lookup
from wattledger.operators.medians import exact_medians
from wattledger.operators.merge import upsert
from wattledger.operators.neighbours import find_cross_family_neighbours
from wattledger.operators.regression import fitted_value, fit_least_squares


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Force small inputs to span multiple partitions and Arrow batches to test the boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def chance():
    return random.Random(3)


def generate_amounts(rng, count):
    edge_cases = [
        None,
        Decimal(0),
        Decimal("999999999999.99"),
        Decimal("-999999999999.99"),
    ]
    duplicates = [Decimal("42.50")] * 4
    random_amounts = (
        Decimal(rng.randint(-(10**n), 10**n)) / 100 for n in [2, 4, 9] * count
    )
    return [
        rng.choice([*edge_cases, *duplicates, *[next(random_amounts)] * 6])
        for _ in range(count)
    ]


def test_ascending_rank_matches_brute_force(spark, chance):
    values = generate_amounts(chance, 600)
    non_null = [value for value in values if value is not None]
    expected = [
        (v, 1 + sum(v is None or other < v for other in non_null)) for v in values
    ]
    df = create_df(spark, "value decimal(14,2)", *zip(values))
    assert_same_rows(
        ordering.with_ascending_rank(df, "rank", "value").collect(), expected
    )


def test_row_number_and_lag_are_correct_across_slice_boundaries(spark, chance):
    rows = [
        (chance.choice(["hot"] * 5 + ["a", "b", None]), n, f"v{n % 7}")
        for n in range(500)
    ]
    expected, state_by_group = [], {}
    for group, sort_key, value in rows:
        count, previous = state_by_group.get(group, (0, None))
        state_by_group[group] = (count + 1, value)
        expected.append((group, sort_key, value, count + 1, previous))
    df = create_df(spark, "g string, n int, v string", *chance.sample(rows, len(rows)))
    numbered_df = ordering.with_row_number(df, "place", ["n"], ["g"])
    lagged_df = ordering.with_previous(numbered_df, "last", "v", ["n"], ["g"])
    assert_same_rows(lagged_df.collect(), expected)


def test_skewed_group_is_split_into_range_slices(spark):
    df = spark.range(80_000).select(lit("hot").alias("g"), "id")
    sizes_df = (
        ordering.with_range_slices(df, ["g", "id"]).groupBy(ordering.SLICE).count()
    )
    assert max(size for _, size in sizes_df.collect()) < 20_000


def test_medians_are_exact(spark, chance):
    groups = {
        key: generate_amounts(chance, size)
        for key, size in enumerate([1, 2, 3, 4, 5, 50, 501] * 4)
    }
    groups[None], groups[-1] = [Decimal(1), Decimal("1000000.01")], [None]
    rows = [(key, value) for key, values in groups.items() for value in values]
    non_null = {
        key: [v for v in values if v is not None] for key, values in groups.items()
    }
    expected = [
        (key, float(statistics.median(values)))
        for key, values in non_null.items()
        if values
    ]
    df = create_df(spark, "g int, value decimal(14,2)", *rows)
    assert_same_rows(exact_medians(df, ["g"], "value", "median").collect(), expected)


def test_upsert_applies_column_policies_and_is_idempotent(spark):
    target_df = create_df(
        spark, "k int, id int, a int, b int, c int", (1, 7, 1, None, 1), (2, 8, 2, 2, 2)
    )
    source_df = create_df(
        spark, "k int, a int, b int, c int", (1, None, 5, None), (3, 3, 3, 3)
    )
    merged_df = upsert(target_df, source_df, ["k"], keep=["b"], keep_if_null=["c"])
    assert collect_sorted(merged_df) == [
        (1, 7, None, None, 1),
        (2, 8, 2, 2, 2),
        (3, None, 3, 3, 3),
    ]
    assert collect_sorted(
        upsert(merged_df, source_df, ["k"], keep=["b"], keep_if_null=["c"])
    ) == collect_sorted(merged_df)


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "hash(id) AS v"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100kb",
    }
    with configured(spark, settings):
        assert "skew=true" in executed_plan(lookup(df, df.groupBy("k").count(), ["k"]))


def test_last_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id")
    assert "row_number(), 1, Partial" in executed_plan(last_per_key(df, ["k"], ["id"]))


def test_connected_components_handles_chain_star_and_ring_graphs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 1000) for n in range(1000, 1400)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = create_df(
        spark, "node bigint, other bigint", *chain, *star, *ring, (5000, 5000)
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted(components_df.drop("component")) == [
        (0, 301),
        (1000, 400),
        (2000, 3),
    ]


def test_find_roots_handles_deep_and_branching_trees(spark, chance):
    parents = {0: None} | {node: node - 1 for node in range(1, 1500)}
    parents |= {
        node: chance.choice([None, chance.randrange(node)])
        for node in range(1500, 2500)
    }
    expected = {}
    for node, parent in parents.items():
        _, root, depth = expected.get(parent, (None, node, -1))
        expected[node] = (node, root, depth + 1)
    nodes_df = create_df(spark, "node bigint, parent bigint", *parents.items())
    assert_same_rows(find_roots(nodes_df, ["node"]).collect(), expected.values())


def test_neighbours_are_exact_with_duplicate_points_and_skewed_families(spark, chance):
    def sample_point(mean, stddev):
        return [chance.gauss(mean, stddev) for _ in range(3)]

    rows = [
        ("car", f"brand {chance.randrange(9)}", sample_point(0, 1)) for _ in range(500)
    ]
    rows += [("car", "giant", sample_point(5, 0.01)) for _ in range(500)]
    rows += [("car", f"brand {n % 3}", [1.0, 1.0, 1.0]) for n in range(400)]
    rows += [
        ("car", "loner", sample_point(-90, 1)),
        ("tram", "only", sample_point(0, 1)),
    ]
    rows += [("bike", "a" if n else "b", sample_point(0, 1)) for n in range(4)]
    coordinates = np.array([point for *_, point in rows])
    expected = []
    for key, (group, family, point) in enumerate(rows):
        distances = np.linalg.norm(coordinates - point, axis=1).tolist()
        candidates = [
            n for n, (g, f, _) in enumerate(rows) if g == group and f != family
        ]
        nearest = sorted(candidates, key=distances.__getitem__)[:5]
        expected += [
            (key, rank, n, distances[n]) for rank, n in enumerate(nearest, start=1)
        ]
    schema = "id bigint, group string, family string, point array<double>"
    points_df = create_df(spark, schema, *((key, *row) for key, row in enumerate(rows)))
    actual_df = find_cross_family_neighbours(
        points_df, 5, cell_size=100, points_per_task=80
    )
    assert_same_rows(actual_df.collect(), expected)


def test_least_squares_handles_constant_and_collinear_features(spark, chance):
    xs = [chance.random() for _ in range(50)]
    data = np.array(
        [(x, 3 * x + 1, 4.2, chance.random(), x + chance.random()) for x in xs]
    )
    design = np.column_stack([data[:, :4], np.ones(len(data))])
    expected = design @ np.linalg.lstsq(design, data[:, 4], rcond=1e-10)[0]
    df = create_df(
        spark, "a double, b double, c double, d double, y double", *data.tolist()
    )
    df = df.withColumn("g", lit(1))
    features = ["a", "b", "c", "d"]
    coefficients_df = fit_least_squares(df, ["g"], features, "y")
    fitted_df = df.join(coefficients_df, "g").select("a", fitted_value(features))
    assert_same_rows(fitted_df.collect(), zip(xs, expected.tolist()))
