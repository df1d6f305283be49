"""Test decontamination against a full edit distance matrix. Benchmark items are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import create_df, records, collect_sorted
from wattledger.llm import decontamination, queries
from wattledger.llm.decontamination import (
    drop_contaminated,
    fewest_edits,
    find_contamination,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which of the seven rivers doesn't reach the sea, and why is that?"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert fewest_edits(pattern, text) == reference_edit_distance(pattern, text)


def test_finds_all_matches_within_edit_threshold_across_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", 400)
    rng = random.Random(10)
    items = [words(rng, length, 8) for length in (3, 5, 9, 10, 24, 70)]
    texts = []
    for item in items * 25:
        edited = list(item)
        for _ in range(rng.randrange(len(item) // 2 + 1)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), 8)
        prefix, suffix = (words(rng, rng.choice([0, length]), 8) for length in (40, 9))
        texts.append(prefix + edited + suffix)
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text)) <= len(item) // 5
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    assert (
        collect_sorted(
            find_contamination(documents(spark, map(" ".join, texts)), benchmark_df)
        )
        == expected
    )


def test_edge_case_rows_and_spelling_variants(spark):
    contaminated_texts = [
        "“WHICH of the seven\nrivers doesn’t reach the sea—and why is that”",
        "filler " * 300_000 + QUESTION.replace("seven", "7"),
        "問題:七つの川のうち海に届かないのはどれ。",
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, "七つの川のうち海に"),
    ]
    items = with_conflicting_columns(
        create_df(spark, ITEMS_SCHEMA, *items), "doc_id edits"
    )
    docs = with_conflicting_columns(
        documents(spark, contaminated_texts + EDGE_CASE_TEXTS), "item_id edits"
    )
    assert collect_sorted(find_contamination(docs.union(docs), items)) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, None, 0),
    ]
    clean_df = drop_contaminated(docs, items)
    assert collect_sorted(clean_df) == [
        (i, text, "clash", "clash") for i, text in enumerate(EDGE_CASE_TEXTS, 3)
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, [QUESTION]), create_df(spark, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, (1, QUESTION))
        ).collect()
        == []
    )


def test_query_flags_exact_matches_without_false_positives(spark, sample_dir):
    items = {
        row["item_id"]: row["text"] for row in records(sample_dir, "FROM benchmark")
    }
    texts = {
        row["doc_id"]: row["text"] for row in records(sample_dir, "FROM documents")
    }
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(result) == len(texts) and any(row.contaminated for row in result)
    for row in result:
        assert {i for i, item in items.items() if item in texts[row.doc_id]} <= set(
            row.item_ids
        )
        for item in (items[i].split() for i in row.item_ids):
            assert (
                reference_edit_distance(item, texts[row.doc_id].split())
                <= len(item) // 3
            )
