"""Tests for the quality classifier, including its accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import create_df, records, collect_sorted
from wattledger.llm import queries
from wattledger.llm.quality import (
    Features,
    fit,
    sample_labelled_documents,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_softmax_of_mean_embeddings(spark):
    texts = [*EDGE_CASE_TEXTS, "many short words " * 100_000, "x" * 300_000]
    filled_texts = pa.array([text or "" for text in texts])
    model = fit(filled_texts, np.arange(len(texts)) % 2, 300)
    features = Features(filled_texts)
    expected = []
    for buckets, counts in map(features.bag, range(len(texts))):
        hidden = counts @ model.embeddings[buckets].astype(float) / max(counts.sum(), 1)
        exp_logits = np.exp(model.weights @ hidden + model.biases)
        expected.append(exp_logits[1] / exp_logits.sum())
    scored = collect_sorted(
        documents(spark, texts).select("doc_id", model.folded().score("text"))
    )
    assert [score for _, score in scored] == pytest.approx(expected, abs=1e-4)


def test_unseen_words_are_scored_by_subword_features():
    texts = [
        "walking talking",
        "singing along",
        "buy$$$ now$$$",
        "win$$$ big$$$",
        "ha ha ha ha ha",
    ]
    bucket_weights = (
        fit(pa.array(texts), np.array([1, 1, 0, 0, 0]), 500).folded().leanings
    )
    unseen_features = Features(
        pa.array(["jumping running", "cheap$$$ pills$$$", "qz qz qz qz"])
    )
    assert np.sign(unseen_features.means(bucket_weights)).tolist() == [1, -1, -1]


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    def collect_sample(max_rows, max_bytes):
        sample_df = sample_labelled_documents(
            docs_df.union(docs_df), labels, max_rows, max_bytes
        )
        return collect_sorted(sample_df, "text", "quality")

    texts = [None, "good", "both", "none", "odd", "fine"]
    docs_df = with_conflicting_columns(documents(spark, texts), "quality draw")
    labels = [
        (0, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (None, 1),
        (9, 1),
    ]
    labels = with_conflicting_columns(
        create_df(spark, LABELS_SCHEMA, *labels), "text bytes"
    )
    assert collect_sample(9, 99) == [("", 0), ("fine", 1), ("good", 1)]
    assert len(collect_sample(2, 99)) == 2
    assert sum(len(text) for text, _ in collect_sample(9, 7)) == 4


def test_handles_empty_tables(spark):
    model = train_quality_model(documents(spark, []), create_df(spark, LABELS_SCHEMA))
    assert collect_sorted(
        documents(spark, ["text", None]).select(model.score("text"))
    ) == [(0.5,), (0.5,)]
    assert documents(spark, []).select(model.score("text")).collect() == []


def test_query_is_accurate_on_held_out_rows(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in records(sample_dir, "FROM labels")
    }
    result = queries.quality_scores(spark, sample_dir).collect()
    for doc_id, held_out, score, predicted in result:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
