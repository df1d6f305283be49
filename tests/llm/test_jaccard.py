"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import create_df, records, collect_sorted
from wattledger.llm import blocks, jaccard, queries
from wattledger.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from wattledger.llm.prefix_tree import PrefixTree


def brute_force_groups(texts: list[str | None]) -> list[tuple[int, int, int, int]]:
    def extract_shingles(text):
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = [extract_shingles(text) for text in texts]
    groups, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted((groups[i], groups[j]))
            groups = [min_id if group == max_id else group for group in groups]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), groups, link_counts)
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate edited copies, a chain, pairs at and below the threshold, and a shared passage."""
    rng = random.Random(5)
    base, chain, passage, boundary = (
        words(rng, count) for count in (110, 200, 30, 104)
    )
    texts = [chain[offset : offset + 100] for offset in range(0, 100, 8)]
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        ["again"] * 9,
        ["again"] * 30,
        ["again"] * 4,
    ]
    texts += [passage + words(rng, rng.randrange(12)) for _ in range(25)]
    for _ in range(70):
        edited = list(base)
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(len(edited))] = rng.choice(["x", "Y", "y"])
        texts.append(edited)
    long_doc = words(rng, 60_000)
    return [" ".join(text) for text in (*texts, long_doc, long_doc[:50_000])]


@settings(max_examples=200, deadline=None)
@given(
    members=st.lists(
        st.tuples(st.sets(st.integers(0, 7)), st.integers(0, 2)), min_size=1
    ),
    weights=st.lists(st.integers(1, 9), min_size=8, max_size=8),
    is_anchor=st.lists(st.booleans(), min_size=8, max_size=8).map(np.array),
    percent=st.sampled_from([30, 80, 100]),
)
def test_prefix_tree_finds_similar_pairs_whose_first_common_token_is_an_anchor(
    members, weights, is_anchor, percent
):
    weights, token_sets = np.array(weights), [tokens for tokens, _ in members]
    sizes = np.array(
        [weights[list(tokens)].sum() + n_unshared for tokens, n_unshared in members]
    )
    expected = set()
    for i, j in combinations(range(len(token_sets)), 2):
        overlap = weights[list(token_sets[i] & token_sets[j])].sum()
        is_similar = 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap)
        if overlap and is_similar and is_anchor[min(token_sets[i] & token_sets[j])]:
            expected.add((i, j))
    sorted_sets = [np.array(sorted(tokens), int) for tokens in token_sets]
    set_ids = range(len(token_sets))
    links = PrefixTree(sorted_sets, sizes, weights, set_ids).links(
        set_ids, is_anchor, percent
    )
    assert sorted((i, j) for j, neighbors in links for i in neighbors) == sorted(
        expected
    )


@pytest.mark.parametrize("sets_per_chunk, shard_bytes", [(4096, 8 << 20), (7, 100_000)])
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, sets_per_chunk, shard_bytes
):
    monkeypatch.setattr(jaccard, "SETS_PER_CHUNK", sets_per_chunk)
    monkeypatch.setattr(blocks, "TEXT_BYTES_PER_SHARD", shard_bytes)
    texts = [*EDGE_CASE_TEXTS, "ONE", "école", "École", *make_near_duplicate_texts()]
    docs = with_conflicting_columns(
        documents(spark, texts), "row tokens set_id component_id shard"
    )
    assert collect_sorted(find_near_duplicate_groups(docs)) == brute_force_groups(texts)


def test_edge_case_ids_and_duplicate_rows(spark):
    docs = [
        (-5, "a b"),
        (7, "A B"),
        (None, "a  b"),
        (None, "alone"),
        (9, "twice"),
        (9, "twice"),
    ]
    docs = create_df(spark, "doc_id long, text string", *docs)
    assert collect_sorted(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "n_links"
    ) == collect_sorted(
        create_df(
            spark,
            "doc_id long, component_id long, n_links long",
            *[
                (-5, -5, 2),
                (7, -5, 2),
                (None, -5, 2),
                (None, None, 0),
                (9, 9, 1),
                (9, 9, 1),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs, "component_id")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id"]
    assert collect_sorted(deduplicated_df, "text") == [
        ("a  b",),
        ("a b",),
        ("alone",),
        ("twice",),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = [
        row["text"] for row in records(small_dir, "FROM documents ORDER BY doc_id")
    ]
    result = queries.jaccard_components(spark, small_dir)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_sorted(result) == brute_force_groups(texts)
