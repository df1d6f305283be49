"""Tests for top-k search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, create_df, collect_sorted
from wattledger.llm import queries, search, sql
from wattledger.llm.mtree import MTree
from wattledger.llm.search import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids.tolist():
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def run_mtree_search(
    vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[MTree, list[tuple]]:
    tree = MTree(np.arange(len(vectors)), vectors, leaf_entries=16)
    ids, scores = tree.search(query_ids, vectors[query_ids], k)
    return tree, [
        (query_ids[i], j + 1, ids[i, j], scores[i, j]) for i, j in np.ndindex(ids.shape)
    ]


@pytest.mark.parametrize(
    "width, limit", [(1, 3), (3, 2), (2, 1000), (64, 100), (3, 10**9), (4, 0)]
)
def test_mtree_is_exact_with_ties_duplicates_and_large_values(width, limit):
    vectors = np.random.default_rng(7).integers(-limit, limit + 1, (900, width))
    vectors[::3] = vectors[0]
    query_ids = np.arange(0, 900, 20)
    assert run_mtree_search(vectors, query_ids, 5)[1] == brute_force_knn(
        vectors, query_ids, 5
    )


def test_pruning_skips_most_inner_products_on_clustered_data():
    rng = np.random.default_rng(8)
    centroids = rng.choice([-100, 100], (40, 16))
    vectors = centroids[rng.integers(40, size=4000)] + rng.integers(-2, 3, (4000, 16))
    query_ids = np.arange(0, 4000, 100)
    tree, neighbours = run_mtree_search(vectors, query_ids, 5)
    assert neighbours == brute_force_knn(vectors, query_ids, 5)
    assert tree.computed_products < 0.15 * len(query_ids) * len(vectors)


def test_search_is_exact_across_multiple_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "NUMBERS_PER_SHARD", 400)
    monkeypatch.setattr(search, "NUMBERS_PER_BLOCK", 50)
    vectors = np.random.default_rng(9).integers(-2, 3, (300, 3))
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist())),
        "shard block score",
    )
    result_df = top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 4)
    assert collect_sorted(result_df) == brute_force_knn(
        vectors, np.arange(0, 300, 10), 4
    )


def test_handles_duplicate_and_malformed_embeddings(spark):
    vectors_df = create_df(
        spark,
        "vec_id long, embedding array<float>",
        *[(0, [1.0, -0.3]), (0, [1.0, -0.3]), (1, [2.0]), (1, [3.0]), (2, [])],
        (3, [1.0, 1.0, 9.0]),
        *[
            (4, None),
            (5, [1.0, None]),
            (6, [float("nan")]),
            (7, [float("inf")]),
            (8, [3e38]),
        ],
        (None, [5.0, 5.0]),
    ).select("vec_id", quantize("embedding", 2).alias("vector"))
    result_df = top_inner_products(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df, 5
    )
    assert collect_sorted(result_df) == [(0, 1, 1, 8), (0, 2, 3, 2), (0, 3, 2, 0)]


def test_handles_empty_tables(spark):
    single_row_df = create_df(spark, VECTORS_SCHEMA, (1, [1]))
    empty_df = create_df(spark, VECTORS_SCHEMA)
    assert (
        top_inner_products(single_row_df, empty_df, 5)
        .union(top_inner_products(empty_df, single_row_df, 5))
        .collect()
        == []
    )


def test_nearest_embeddings_query_matches_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result_df, sample_dir, sql.LARGEST_INNER_PRODUCTS)
