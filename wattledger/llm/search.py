"""Exact top-k search by integer inner product, over M-trees of bounded size."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from wattledger.llm.arrays import run_offsets
from wattledger.llm.mtree import NO_SCORE, MTree
from wattledger.llm.tasks import prepare_session

NUMBERS_PER_SHARD = 1 << 21
NUMBERS_PER_BLOCK = 1 << 21
QUERIES_AT_ONCE = 2048

_MATCHES = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x).

    A component becomes null if its scaled value is null, non-finite or at least 2^31 in magnitude.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2**31, floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to k top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. A query never matches its own id, and ties
    go to the smaller id. Rows are skipped if the id, vector or any component is null, or if the
    norm is at least 2^31, where scores could overflow. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the vector that sorts first.

    Candidates are hash-partitioned by id into shards, and queries into blocks, so identical
    vectors don't cause skew. Each task searches one shard's tree for one block of queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    prepare_session(spark)
    num_blocks = _parts(queries, NUMBERS_PER_BLOCK)
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(_parts(candidates, NUMBERS_PER_SHARD), min_shards)

    def group_by_cell(
        rows: DataFrame, hash_col: str, buckets: int, replica_col: str, replicas: int
    ):
        return (
            rows.filter(isnotnull("vec_id") & isnotnull("vector"))
            .select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
            .withColumn(hash_col, pmod(F.hash("vec_id"), buckets))
            .withColumn(replica_col, explode(sequence(lit(0), lit(replicas - 1))))
            .repartition(num_blocks * num_shards, "shard", "block")
            .groupBy("shard", "block")
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_cell(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_cell(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            partial(_search_cell, k), "query_id long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _parts(rows: DataFrame, values_per_partition: int) -> int:
    num_values = rows.agg(F.sum(array_size("vector") + 1)).first()[0] or 0
    return num_values // values_per_partition + 1


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])) for table in (queries, candidates)
    )
    width = max(length.as_py() or 0 for length in max_lengths)
    (query_ids, query_vectors), (ids, vectors) = _to_vector_matrix(
        queries, width
    ), _to_vector_matrix(candidates, width)
    if not len(ids) or not len(query_ids):
        return _MATCHES.empty_table()
    tree, results = MTree(ids, vectors), []
    for start in range(0, len(query_ids), QUERIES_AT_ONCE):
        batch = slice(start, start + QUERIES_AT_ONCE)
        matches, scores = tree.search(
            query_ids[batch], query_vectors[batch], min(k, len(ids))
        )
        is_match = scores != NO_SCORE
        matched_query_ids = np.repeat(query_ids[batch], is_match.sum(axis=1))
        results.append(
            pa.table([matched_query_ids, matches[is_match], scores[is_match]], _MATCHES)
        )
    return pa.concat_tables(results)


def _to_vector_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and zero-padded vectors of the valid rows, deduplicated by id."""
    list_array = rows["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), width), np.int64)
    vectors[np.arange(width) < lengths[:, None]] = (
        list_array.flatten().fill_null(2**31).to_numpy()
    )
    is_valid = np.linalg.norm(vectors, axis=1) < 2**31
    ids = rows["vec_id"].to_numpy()[is_valid]
    vectors = vectors[is_valid]
    order = np.lexsort((*vectors.T[::-1], ids))
    first_indices = order[run_offsets(ids[order])[:-1]]
    return ids[first_indices], vectors[first_indices]
