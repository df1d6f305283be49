"""Shuffle billions of small integer records as compressed blocks instead of individual rows.

Each task pre-aggregates where possible and emits each shard's records as one Spark row. Each byte
plane of a column is compressed separately, so small, sorted or constant values take almost no
space. A packed record is about a quarter the size of the equivalent row.

With a million shards, one block per shard would leave a single record in each block. The shuffle
therefore runs in stages with a fan-out of at most `FAN_OUT`: a block targets a span of shards, and
intermediate tasks merge and repartition each span's blocks until every span is a single shard.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from wattledger.llm.arrays import run_offsets

BLOCKS = "shard int, kind long, records long, planes array<array<binary>>"
TEXT_BYTES_PER_SHARD = 8 << 20
FAN_OUT = 1 << 10
# Spark tracks every map/reduce task pair in a shuffle, so cap the task count. Above this limit,
# a task processes multiple shards sequentially.
MAX_TASKS = 1 << 16

_CODEC = pa.Codec("zstd", 1)

type Columns = Sequence[np.ndarray]


def estimate_num_shards(documents_df: DataFrame) -> int:
    """Estimate the shard count for about a million records each, assuming one per `text` word."""
    text_bytes = documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return text_bytes // TEXT_BYTES_PER_SHARD + 1


def partition_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the indices that stably sort hashed keys by shard, and each shard's slice of them."""
    shard_ids = (keys % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    offsets = run_offsets(shard_ids).tolist()
    return order, dict(
        zip(shard_ids[offsets[:-1]].tolist(), map(slice, offsets, offsets[1:]))
    )


def downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))), copy=False)


def pack_blocks(
    keys: np.ndarray, shards: int, columns: Columns, kind: int = 0
) -> pa.RecordBatch:
    """Pack records of non-negative integers into blocks, sharded by their hashed keys.

    The first column is delta-encoded, so it compresses best when the records are sorted by it.
    """
    return _blocks(
        keys % np.uint64(shards),
        shards,
        _shard_spans_per_shuffle(shards)[0],
        columns,
        kind,
    )


def unpack_blocks(blocks: pa.Table, width: int, kind: int = 0) -> list[np.ndarray]:
    """Decode all blocks of the given kind into `width` columns."""
    columns = [[np.zeros(0, np.uint8)] for _ in range(width)]
    for block in blocks.filter(pc.field("kind") == kind).to_pylist():
        deltas, *other_columns = (
            _from_byte_planes(planes, block["records"]) for planes in block["planes"]
        )
        for chunks, chunk in zip(
            columns,
            [downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)), *other_columns],
        ):
            chunks.append(chunk)
    return [np.concatenate(chunks) for chunks in columns]


def reduce_shards(
    blocks_df: DataFrame,
    shards: int,
    reducer: Callable[[int, pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle the blocks and call `reducer` with each shard's id and blocks, even if it is empty."""

    def reduce_shard(key: tuple, shard_blocks: pa.Table) -> pa.Table:
        return pa.table(reducer(key[0].as_py(), shard_blocks))

    num_tasks = min(shards, MAX_TASKS)
    for span, next_span in pairwise(_shard_spans_per_shuffle(shards)):
        # Route by source partition id so that routing is deterministic across task retries.
        blocks_df = (
            blocks_df.withColumn("relay", col("shard") + spark_partition_id() % span)
            .repartitionById(num_tasks, "relay")
            .sortWithinPartitions("shard")
            .mapInArrow(partial(_reroute_blocks, shards, next_span), BLOCKS)
        )
    all_shards_df = blocks_df.sparkSession.range(shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    return (
        blocks_df.unionByName(all_shards_df, allowMissingColumns=True)
        .repartitionById(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(reduce_shard, schema)
    )


def _shard_spans_per_shuffle(shards: int) -> list[int]:
    """Return the number of shards a block spans at each shuffle stage. The last is always 1."""
    num_shuffles = next(n for n in count(1) if FAN_OUT**n >= shards)
    fan_out = min(math.ceil(shards ** (1 / num_shuffles)), FAN_OUT)
    return [fan_out**n for n in reversed(range(num_shuffles))]


def _blocks(
    shard_ids: np.ndarray, shards: int, span: int, columns: Columns, kind: int
) -> pa.RecordBatch:
    """Encode records as one block per span, keyed by the span's first shard.

    An extra trailing column stores each record's shard offset within the span.
    """
    span_ids, shard_offsets = np.divmod(shard_ids, np.uint64(span))
    order, slices = partition_by_shard(span_ids, math.ceil(shards / span))
    first_column = columns[0][order].astype(np.uint64, copy=False)
    deltas = np.diff(first_column, prepend=first_column[:1])
    block_starts = [rows.start for rows in slices.values()]
    deltas[block_starts] = first_column[block_starts]
    other_columns = (
        downcast_unsigned(column)[order] for column in (*columns[1:], shard_offsets)
    )
    column_planes = [
        _to_byte_planes(downcast_unsigned(deltas)),
        *map(_to_byte_planes, other_columns),
    ]
    planes = [
        [
            [_CODEC.compress(plane[rows], asbytes=True) for plane in column]
            for column in column_planes
        ]
        for rows in slices.values()
    ]
    return pa.record_batch(
        {
            "shard": pa.array([span_id * span for span_id in slices], pa.int32()),
            "kind": pa.array([kind] * len(slices), pa.int64()),
            "records": pa.array(
                [rows.stop - rows.start for rows in slices.values()], pa.int64()
            ),
            "planes": pa.array(planes, pa.list_(pa.list_(pa.binary()))),
        }
    )


def _reroute_blocks(
    shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for kind in batch["kind"].unique().to_pylist():
            blocks = pa.table(batch).filter(pc.field("kind") == kind)
            *columns, shard_offsets = unpack_blocks(
                blocks, len(blocks["planes"][0]), kind
            )
            span_starts = np.repeat(
                blocks["shard"].to_numpy(), blocks["records"].to_numpy()
            )
            order = np.argsort(columns[0], kind="stable")
            shard_ids = (span_starts.astype(np.uint64) + shard_offsets)[order]
            yield _blocks(
                shard_ids, shards, span, [column[order] for column in columns], kind
            )


def _to_byte_planes(numbers: np.ndarray) -> list[np.ndarray]:
    bit_width = int(numbers.max(initial=0)).bit_length()
    return [(numbers >> shift).astype(np.uint8) for shift in range(0, bit_width, 8)]


def _from_byte_planes(planes: list[bytes], size: int) -> np.ndarray:
    numbers = np.zeros(
        size, np.min_scalar_type(256 ** len(planes) - 1).newbyteorder("<")
    )
    byte_view = numbers.view(np.uint8).reshape(size, -1)
    for byte_index, plane in enumerate(planes):
        byte_view[:, byte_index] = np.frombuffer(
            _CODEC.decompress(plane, size), np.uint8
        )
    return numbers
