"""Represent documents as compact, globally ordered word shingle sets that preserve overlap counts.

Shingles that occur in exactly the same documents are merged into one token, weighted by their
count. Shingles unique to one document can't contribute to any overlap, so only their count is kept.
This reduces a near duplicate of a long text to a few tokens.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from wattledger.llm.arrays import (
    GOLDEN_GAMMA,
    find_matching_indices,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    sort_with_indices,
)
from wattledger.llm.blocks import (
    BLOCKS,
    pack_blocks,
    reduce_shards,
    estimate_num_shards,
    unpack_blocks,
)
from wattledger.llm.tasks import prepare_session, text_slices, sanitize_text
from wattledger.llm.words import hash_strings, split_words

_SHINGLES, _MEMBERS, _TOKENS = range(3)
_DOCUMENT_TOKENS_SCHEMA = (
    "row long, doc_id long, n_shingles long, frequency long, token long, weight long"
)


def build_shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """Return each row's unique `row` id, `doc_id`, `n_shingles` and shared `tokens`, rarest first.

    The text itself is never shuffled. Within a slice, the rows containing a shingle form a group.
    Each slice emits a shingle only once, with its group id, so common shingles don't become hot
    keys. The first shuffle assigns tokens to groups, and the second joins them to the member rows.
    """
    prepare_session(documents.sparkSession)
    shards = estimate_num_shards(documents)
    # Sort so that row ids and slices are deterministic across task retries.
    indexed_docs = (
        documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row", monotonically_increasing_id())
    )
    shingle_blocks = indexed_docs.mapInArrow(
        partial(_emit_shingle_blocks, size, shards), BLOCKS
    )
    token_blocks = reduce_shards(
        shingle_blocks, shards, partial(_assign_token_ids, shards), BLOCKS
    )
    shared_token = when(col("weight") > 0, struct("frequency", "token", "weight"))
    return (
        reduce_shards(
            token_blocks, shards, _emit_member_tokens, _DOCUMENT_TOKENS_SCHEMA
        )
        .groupBy("row", "doc_id", "n_shingles")
        .agg(sort_array(collect_list(shared_token)).alias("tokens"))
    )


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the text index for each hash."""
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    starts = offsets[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(words) + size * (len(lengths) + 1), np.uint64)
    padded[ranges(starts, lengths)] = hash_strings(words)
    window_hashes = np.zeros(len(padded) - size, np.uint64)
    for position in range(size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[position : position - size]

    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    shingles = mix64(window_hashes[ranges(starts, counts)])
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    text_indices = offsets_to_row_indices(bounds)
    first_idx = run_offsets(shingles, text_indices)[:-1]
    return shingles[first_idx], text_indices[first_idx]


def _emit_shingle_blocks(
    size: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield from _emit_slice_blocks(batch[row_slice], size, shards)


def _emit_slice_blocks(
    batch: pa.RecordBatch, size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    row_ids = batch["row"].to_numpy()
    shingles, text_indices = distinct_shingles(batch["text"], size)
    set_sizes = np.bincount(text_indices, minlength=len(row_ids))
    shingles, order = sort_with_indices(shingles)
    text_indices = text_indices[order]
    posting_offsets = run_offsets(shingles)

    signatures, order = sort_with_indices(
        row_sums(mix64(row_ids)[text_indices], posting_offsets)
    )
    starts = posting_offsets[order]
    doc_counts = np.diff(posting_offsets)[order]
    bounds = run_offsets(signatures)
    groups = mix64(row_ids[:1]) + np.arange(len(bounds) - 1, dtype=np.uint64)
    shingle_cols = [shingles[starts], np.repeat(groups, np.diff(bounds)), doc_counts]
    yield pack_blocks(shingle_cols[0], shards, shingle_cols, _SHINGLES)

    starts = starts[bounds[:-1]]
    doc_counts = doc_counts[bounds[:-1]]
    empty_rows = np.flatnonzero(set_sizes == 0)
    members = np.concatenate([text_indices[ranges(starts, doc_counts)], empty_rows])
    groups = np.concatenate(
        [np.repeat(groups, doc_counts), mix64(~row_ids[empty_rows])]
    )
    doc_ids = batch["doc_id"]
    doc_cols = (
        row_ids,
        doc_ids.fill_null(0).to_numpy().view(np.uint64),
        np.array(doc_ids.is_null()),
        set_sizes,
    )
    yield pack_blocks(
        groups, shards, [groups, *(column[members] for column in doc_cols)], _MEMBERS
    )


def _assign_token_ids(shards: int, _: int, blocks: pa.Table) -> pa.RecordBatch:
    """Derive each shared shingle's token id from its group ids. Member records pass through."""
    shingles, groups, doc_counts = unpack_blocks(blocks, 3, _SHINGLES)
    shingles, order = sort_with_indices(shingles)
    groups = groups[order]
    posting_offsets = run_offsets(shingles)
    frequencies = np.repeat(
        row_sums(doc_counts[order], posting_offsets), np.diff(posting_offsets)
    )
    tokens = np.repeat(
        row_sums(mix64(groups), posting_offsets), np.diff(posting_offsets)
    )
    is_shared = frequencies > 1
    token_cols = _sum_token_weights(
        groups[is_shared],
        tokens[is_shared],
        frequencies[is_shared],
        is_shared[is_shared],
    )
    member_cols = unpack_blocks(blocks, 5, _MEMBERS)
    return pa.concat_batches(
        [
            pack_blocks(token_cols[0], shards, token_cols, _TOKENS),
            pack_blocks(member_cols[0], shards, member_cols, _MEMBERS),
        ]
    )


def _emit_member_tokens(_: int, blocks: pa.Table) -> pa.RecordBatch:
    """Emit a row per member and token, plus a zero-weight row per document so none is dropped."""
    groups, tokens, frequencies, weights = _sum_token_weights(
        *unpack_blocks(blocks, 4, _TOKENS)
    )
    member_groups, row_ids, doc_ids, id_is_null, set_sizes = unpack_blocks(
        blocks, 5, _MEMBERS
    )
    token_idx, members = find_matching_indices(groups, member_groups)
    members = np.concatenate([members, np.unique(row_ids, return_index=True)[1]])

    def gather_and_pad(column: np.ndarray) -> np.ndarray:
        return np.pad(
            column[token_idx].astype(np.int64), (0, len(members) - len(token_idx))
        )

    return pa.record_batch(
        {
            "row": row_ids[members].astype(np.int64),
            "doc_id": pa.array(
                doc_ids[members].astype(np.int64), mask=id_is_null[members] > 0
            ),
            "n_shingles": set_sizes[members].astype(np.int64),
            "frequency": gather_and_pad(frequencies),
            "token": gather_and_pad(tokens),
            "weight": gather_and_pad(weights),
        }
    )


def _sum_token_weights(
    groups: np.ndarray, tokens: np.ndarray, frequencies: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    order = np.lexsort((tokens, groups))
    bounds = run_offsets(groups[order], tokens[order])
    first_idx = order[bounds[:-1]]
    return [
        groups[first_idx],
        tokens[first_idx],
        frequencies[first_idx],
        row_sums(weights[order], bounds),
    ]
