"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Identical sets are deduplicated before the join. With prefix filtering, two sets can only match if
their rarest common token is among the prefix tokens (`anchors`) of both. Each anchor maps to one
bucket (`home`), where all sets with that anchor are compared using a trie. Large buckets are split
into chunks, and each pair of chunks forms a join cell of bounded size. A cell emits link counts and
a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wattledger.llm.arrays import lists_to_buffers, lengths_to_offsets, run_offsets
from wattledger.llm.prefix_tree import PrefixTree
from wattledger.llm.shingles import build_shingle_sets
from wattledger.operators.components import connected_components
from wattledger.operators.joins import lookup
from wattledger.runtime import materialize_as_parquet

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SETS_PER_CHUNK = 1 << 12
TOKENS_PER_CHUNK = 1 << 19

_CELL = ["home", "low_chunk", "high_chunk"]
_ROWS_PER_BATCH = 10_000


class _CellMember(NamedTuple):
    cell: tuple[int, int, int]
    chunk: int
    set_id: int
    n_shingles: int
    copies: int
    anchors: np.ndarray
    tokens: np.ndarray


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each (`doc_id`, `text`) row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    forms a single shingle; one that is null or has no words never matches. Two rows are linked if
    the Jaccard similarity of their 64-bit shingle hashes is at least `min_percent`. `component_id`
    is the smallest id in the connected component, and `n_links` counts directly linked rows.

    Each row is a separate document, so duplicate rows link to each other. Null ids are ignored when
    choosing a component's id.
    """
    sets = materialize_as_parquet(
        _assign_set_ids(build_shingle_sets(documents, shingle_words), min_percent)
    )
    distinct_sets = materialize_as_parquet(
        sets.filter(isnotnull("tokens"))
        .groupBy("set_id", "n_shingles", "tokens")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    forest = materialize_as_parquet(
        _assign_join_cells(distinct_sets, min_percent)
        .repartition(*_CELL)
        .sortWithinPartitions(*_CELL, "chunk", "set_id")
        .mapInArrow(
            partial(_join_cells, min_percent), "node long, other long, links long"
        )
    )
    nodes = (
        distinct_sets.select(col("set_id").alias("node"), "first_id", "copies")
        .join(forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(forest), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_sets = lookup(nodes, component_ids, ["component"]).withColumnRenamed(
        "node", "set_id"
    )
    return lookup(sets.drop("tokens"), labeled_sets, ["set_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are kept or dropped together, and rows with a null id are kept. The result
    is deduplicated on id and text.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, min_percent)
    should_keep = bool_or(expr("doc_id IS NULL OR doc_id = component_id")).alias(
        "stays"
    )
    id_stats = groups.groupBy("doc_id").agg(should_keep, count("*").alias("rows"))
    # Join only the ids with rows to drop, which avoids shuffling the texts when those ids are few.
    affected_ids = materialize_as_parquet(id_stats.filter("rows > 1 OR NOT stays"))
    repeated_ids = materialize_as_parquet(affected_ids.filter("stays"))
    unaffected_docs = documents.join(
        affected_ids, documents["doc_id"].eqNullSafe(affected_ids["doc_id"]), "anti"
    )
    repeated_docs = documents.join(
        repeated_ids, documents["doc_id"].eqNullSafe(repeated_ids["doc_id"]), "semi"
    )
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _assign_set_ids(sets: DataFrame, percent: int) -> DataFrame:
    """Give identical sets the same id, and null the tokens of sets that can't meet the threshold."""
    size = col("n_shingles")
    shared_weight = _shared_weight()
    can_link = (size > 0) & (100 * shared_weight >= percent * size)
    set_id = when(can_link & (shared_weight == size), xxhash64("tokens")).otherwise(
        xxhash64("row")
    )
    return sets.select(
        "doc_id",
        size,
        set_id.alias("set_id"),
        when(can_link, col("tokens")).alias("tokens"),
    )


def _shared_weight() -> Column:
    return aggregate(
        "tokens", lit(0).cast("long"), lambda acc, token: acc + token["weight"]
    )


def _route_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to its buckets (`home`), listing the set's `anchors` in each.

    A token is an anchor if it and the tokens after it could still reach the required overlap. Its
    bucket is the smallest set id within two hops over shared anchors. Near duplicates have many
    anchors but few buckets, so a set is shuffled about once rather than once per anchor.
    """
    anchor_count = aggregate(
        "tokens",
        struct(_shared_weight().alias("rest"), lit(0).alias("count")),
        lambda acc, token: struct(
            (acc["rest"] - token["weight"]).alias("rest"),
            when(100 * acc["rest"] >= percent * col("n_shingles"), acc["count"] + 1)
            .otherwise(acc["count"])
            .alias("count"),
        ),
    )["count"]
    anchor = explode(F.slice("tokens.token", 1, anchor_count)).alias("anchor")
    set_anchors = sets.select("set_id", F.size("tokens").alias("n_tokens"), anchor)
    min_set_ids = (
        set_anchors.groupBy("anchor")
        .agg(F.min("set_id").alias("home"), count("*").alias("members"))
        .filter("members > 1")
    )
    anchor_buckets = (
        lookup(set_anchors, min_set_ids, ["anchor"], "inner")
        .groupBy("set_id")
        .agg(
            F.min("home").alias("home"), explode(collect_list("anchor")).alias("anchor")
        )
        .groupBy("anchor")
        .agg(F.min("home").alias("home"))
    )
    return (
        lookup(set_anchors, anchor_buckets, ["anchor"], "inner")
        .groupBy("set_id", "n_tokens", "home")
        .agg(collect_list("anchor").alias("anchors"))
    )


def _assign_join_cells(sets: DataFrame, percent: int) -> DataFrame:
    assignments = materialize_as_parquet(_route_sets(sets, percent))
    load = greatest(count("*") / SETS_PER_CHUNK, F.sum("n_tokens") / TOKENS_PER_CHUNK)
    chunk_counts = assignments.groupBy("home").agg(
        least(ceil(load), count("*")).alias("chunks")
    )
    return (
        lookup(assignments, chunk_counts, ["home"])
        .join(sets, "set_id")
        .withColumn("chunk", pmod("set_id", "chunks"))
        .withColumn("partner", explode(sequence(lit(0), col("chunks") - 1)))
        .select(
            "home",
            least("chunk", "partner").alias("low_chunk"),
            greatest("chunk", "partner").alias("high_chunk"),
            *("chunk", "set_id", "n_shingles", "copies", "anchors"),
            *("tokens.frequency", "tokens.token", "tokens.weight"),
        )
    )


def _join_cells(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = groupby(_iter_cell_members(batches), key=lambda member: member.cell)
    edges = (
        edge for _, members in cells for edge in _join_cell(list(members), percent)
    )
    for edge_batch in batched(edges, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), names=["node", "other", "links"]
        )


def _iter_cell_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_CellMember]:
    for batch in batches:
        values, offsets = zip(
            *(
                lists_to_buffers(batch[name])
                for name in ("frequency", "token", "weight")
            )
        )
        tokens = np.split(np.stack(values), offsets[0][1:-1], axis=1)
        cells = zip(*(batch[name].to_numpy().tolist() for name in _CELL))
        scalars = (
            batch[name].to_numpy().tolist() for name in _CellMember._fields[1:-2]
        )
        anchors, bounds = lists_to_buffers(batch["anchors"])
        yield from map(
            _CellMember, cells, *scalars, np.split(anchors, bounds[1:-1]), tokens
        )


def _join_cell(
    members: list[_CellMember], percent: int
) -> Iterator[tuple[int, int, int]]:
    """Return (set id, spanning forest root, linked row count) for each linked set in a cell."""
    _, low_chunk, high_chunk = members[0].cell
    ids, sizes, copies = np.array(
        [(m.set_id, m.n_shingles, m.copies) for m in members]
    ).T
    probe_side = range(sum(member.chunk == low_chunk for member in members))
    build_side = range(
        sum(member.chunk != high_chunk for member in members), len(members)
    )
    sets, weights, is_anchor = _encode_cell_tokens(members)

    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    tree = PrefixTree(sets, sizes, weights, build_side)
    for member, neighbors in tree.links(probe_side, is_anchor, percent):
        link_counts[member] += copies[neighbors].sum()
        link_counts[neighbors] += copies[member]
        merge_mask = np.zeros(len(members), bool)
        merge_mask[roots[neighbors]] = merge_mask[roots[member]] = True
        # Use the lowest set as the root, so the star contracts to a component in a single step.
        roots[merge_mask[roots]] = merge_mask.argmax()
    linked_idx = np.flatnonzero(link_counts)
    return zip(
        ids[linked_idx].tolist(),
        ids[roots[linked_idx]].tolist(),
        link_counts[linked_idx].tolist(),
    )


def _encode_cell_tokens(
    members: list[_CellMember],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the sets as dense token ranks in global order, the token weights and an anchor mask.

    Tokens that occur in only one of the cell's sets are dropped from the encoded sets.
    """
    frequencies, tokens, weights = np.concatenate(
        [member.tokens for member in members], axis=1
    )
    order = np.lexsort((tokens, frequencies))
    bounds = run_offsets(tokens[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    is_shared = (np.diff(bounds) > 1)[ranks]
    offsets = lengths_to_offsets(is_shared)[
        lengths_to_offsets([member.tokens.shape[1] for member in members])
    ]
    sets = np.split(ranks[is_shared], offsets[1:-1])
    first_idx = order[bounds[:-1]]
    anchors = np.concatenate([member.anchors for member in members])
    return sets, weights[first_idx], np.isin(tokens[first_idx], anchors)
