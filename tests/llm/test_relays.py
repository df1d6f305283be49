"""Tests for multi-stage block shuffles, used when the shard count exceeds a task's fan-out limit."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_same_rows, collect_sorted
from wattledger.llm import blocks
from wattledger.llm.arrays import mix64
from wattledger.llm.blocks import BLOCKS, pack_blocks, reduce_shards, unpack_blocks
from wattledger.llm.language_model import train_language_model
from wattledger.llm.shingles import build_shingle_sets
from wattledger.llm.tasks import prepare_session


@pytest.mark.parametrize("shards", [1, 1024, 1025, 12_500_000])
def test_block_count_and_overhead_are_bounded_for_any_shard_count(shards):
    keys = mix64(np.arange(500_000))
    packed = pack_blocks(keys, shards, [keys])
    assert len(packed) <= blocks.FAN_OUT and packed.nbytes < 12 * len(keys)
    assert np.array_equal(np.sort(unpack_blocks(pa.table(packed), 1)[0]), np.sort(keys))


def test_routes_records_to_shards_through_two_intermediate_shuffles(spark, monkeypatch):
    def collect_shard(shard: int, shard_blocks: pa.Table) -> pa.RecordBatch:
        [numbers], [hashes, labels] = unpack_blocks(shard_blocks, 1, 0), unpack_blocks(
            shard_blocks, 2, 1
        )
        assert np.array_equal(hashes, mix64(labels))
        list_arrays = (
            pa.array([np.sort(values)], pa.list_(pa.int64()))
            for values in (numbers, labels)
        )
        return pa.record_batch(
            [[shard], *list_arrays], names=["shard", "numbers", "labels"]
        )

    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    monkeypatch.setattr(blocks, "MAX_TASKS", 5)
    prepare_session(spark)
    num_shards = 23
    numbers = np.array([n for n in range(1000) if n % 23 != 7])
    batches = [
        pack_blocks(chunk.astype(np.uint64), num_shards, columns, kind)
        for chunk in np.array_split(numbers, 6)
        for kind, columns in enumerate([[chunk], [mix64(chunk), chunk]])
    ]
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(batches), BLOCKS
    ).repartition(4)
    result_df = reduce_shards(
        blocks_df,
        num_shards,
        collect_shard,
        "shard long, numbers array<long>, labels array<long>",
    )
    expected = [
        numbers[numbers % num_shards == shard].tolist() for shard in range(num_shards)
    ]
    assert sorted(result_df.collect()) == list(
        zip(range(num_shards), expected, expected)
    )


def test_multi_stage_shuffle_preserves_overlaps_and_scores(spark, monkeypatch):
    def compute_results() -> list[list[tuple]]:
        overlap_expr = (
            "aggregate(tokens, 0L, (total, t) -> total + t.weight * t.frequency)"
        )
        shingles_df = build_shingle_sets(docs_df, 5).selectExpr(
            "doc_id", "n_shingles", overlap_expr
        )
        scores_df = docs_df.select(
            "doc_id", train_language_model(docs_df, 2).score("text").alias("of")
        )
        return [
            collect_sorted(shingles_df),
            collect_sorted(scores_df, "doc_id", "of.*"),
        ]

    rng = random.Random(12)
    docs_df = documents(
        spark, EDGE_CASE_TEXTS + [" ".join(words(rng, 60, 4)) for _ in range(30)], 2
    )
    single_stage_results = compute_results()
    for name, value in {
        "TEXT_BYTES_PER_SHARD": 1000,
        "FAN_OUT": 3,
        "MAX_TASKS": 4,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    for actual, expected in zip(compute_results(), single_stage_results):
        assert_same_rows(actual, expected)
