"""Test the n-gram model against a recursive, dictionary-based Kneser-Ney reference."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, records
from wattledger.llm import blocks, queries
from wattledger.llm.arrays import mix64
from wattledger.llm.hash_tables import HashTable
from wattledger.llm.language_model import train_language_model


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in self.tokens(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self.estimate(Counter(c.values())) for n, c in self.counts.items()
        }
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def tokens(text):
        return [*re.findall(rb"\S+", (text or "").encode().lower()), "end"]

    def grams(self, text):
        padded_tokens = ["begin"] * (self.order - 1) + self.tokens(text)
        return zip(*(padded_tokens[i:] for i in range(self.order)))

    @staticmethod
    def estimate(n):
        def compute_discount(c):
            value = (
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                if n[1] and n[c]
                else 0
            )
            return value if 0 < value < c else c / 2

        return [compute_discount(c) for c in range(4)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / self.totals[
            ngram[:-1]
        ]

    def figures(self, text):
        counts = [self.words[token] for token in self.tokens(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def generate_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def score_texts(spark, model, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", model.score("text").alias("of")
    )
    return scored_df.select("doc_id", "of.*").collect()


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(generate_sentences(1, 100), 3)
    for history in [
        ("begin", "begin"),
        (b"w1", b"w1"),
        (b"new", b"w2"),
        (b"new", b"new"),
    ]:
        outcomes = [*reference.words, b"new"]
        assert sum(
            reference.probability((*history, word)) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "TEXT_BYTES_PER_SHARD", 100_000)
    training_texts = [*EDGE_CASE_TEXTS, *generate_sentences(1, 200), "la " * 70_000]
    texts = training_texts + generate_sentences(2, 50) + ["never seen before"]
    training_df = with_conflicting_columns(
        documents(spark, training_texts), "shard kind score"
    )
    reference = ReferenceLanguageModel(training_texts, order)
    assert_same_rows(
        score_texts(spark, train_language_model(training_df, order), texts),
        [(i, *reference.figures(text)) for i, text in enumerate(texts)],
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert_same_rows(
        score_texts(spark, model, ["two words"]), [(0, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(spark, model, []) == []


def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(tmp_path):
    table = HashTable(tmp_path.as_uri(), shards=3, width=2)
    keys = np.sort(mix64(np.arange(50_000)))
    missing_keys = mix64(np.arange(50_000, 90_000))
    values = np.stack([np.arange(50_000) % 7 + 1, np.arange(50_000) << 24])
    for shard in range(3):
        table.write(shard, keys[keys % 3 == shard], values[:, keys % 3 == shard])
    assert (table.lookup(keys[::-1]) == values[:, ::-1]).all()
    assert not table.lookup(missing_keys).any()


def test_query_matches_reference_model(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in records(small_dir, "FROM documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceLanguageModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], 3
    )
    result = queries.language_model_scores(spark, small_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        n_tokens, n_known, *scores = reference.figures(text)
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                n_tokens,
                n_known,
                reference.words.total(),
                *scores,
            )
        )
    assert_same_rows(result, expected)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
