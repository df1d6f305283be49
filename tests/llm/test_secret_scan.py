"""Tests for secret detection and masking. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted
from wattledger.llm import queries
from wattledger.llm.randomness import (
    ENCODINGS,
    battery,
    benjamini_hochberg_threshold,
    infer_encoding,
)
from wattledger.llm.secret_scan import find_secrets, mask_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP7FOR3TESTS"
FAKE_HEX_SECRET = "9f3b07c1e8a45d62b0f7193ac5e48d26"
FAKE_API_KEY = "q7Zk2LmX9vRb4TnYc8WpH3sJd6GfA1uE"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "(?-i:AKIA[A-Z0-9]+)", 0, 20),
    ("hex", "(?-i:[0-9a-f]+)", 0, 24),
]


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII | re.IGNORECASE)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_expression(spark, texts, expression) -> list:
    docs_df = with_conflicting_columns(
        documents(spark, texts), "secrets start end kind x"
    )
    return [
        value
        for _, value in sorted(
            map(tuple, docs_df.select("doc_id", expression).collect())
        )
    ]


def test_known_patterns_match_reference_regex_scan(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apiKey",
        "=",
        ":",
        " ",
        '"',
        "'",
        "🙂",
        "é",
        "\n",
    ]
    parts += [
        "abc",
        "abcdef",
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
        "toKen=abcdef",
        "token=token",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    detected = evaluate_expression(spark, texts, find_secrets("text"))
    assert [[s[:3] for s in spans if s.kind != "random"] for spans in detected] == [
        find_expected_spans(text) for text in texts
    ]


def test_detects_and_masks_many_secrets_in_long_text(spark):
    text = "é some words, password=hunter22 " * 20_000 + "f" * 300_000
    secrets = find_secrets("text")
    spans_and_masked = struct(secrets, mask_secrets(col("text"), secrets))
    [(spans, masked)] = evaluate_expression(spark, [text], spans_and_masked)
    assert [span[:3] for span in spans] == find_expected_spans(text)
    assert masked == "é some words, password=[SECRET] " * 20_000 + "[SECRET]"


def test_detects_random_keys_in_every_encoding(spark):
    rng = random.Random(4)
    keys = [
        (name, "".join(rng.choices(alphabet, k=length)))
        for name, _, alphabet in ENCODINGS
        for length in (24, 32, 40, 64) * 15
    ]
    detected = evaluate_expression(
        spark, [f"see {key}." for _, key in keys], find_secrets("text")
    )
    hits = Counter(
        name
        for (name, key), spans in zip(keys, detected)
        if ("random", 4, 4 + len(key), 4) in spans
    )
    for name, total in Counter(name for name, _ in keys).items():
        assert hits[name] >= 0.88 * total, name


def test_long_non_secret_strings_are_not_flagged(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "internationalization",
        "COUNTERREVOLUTIONARIES",
        "AbstractSingletonProxyFactoryBean",
        "usr/local/share/applications/defaults",
        "maximum_number_of_retries_2",
        "a-long-title-of-a-blog-post-2024",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1z" * 12,
        "0" * 22,
        "-" * 60,
        "mixes+both/kinds_of-signs",
    ]
    assert evaluate_expression(spark, texts, find_secrets("text")) == [[]] * len(texts)


def test_p_values_match_reference_formulas(spark):
    def normal_tail(z):
        return math.erfc(z / math.sqrt(2)) / 2

    def chi_squared_p_value(observed, expected):
        dof = len(observed) - 1
        statistic = sum((o - e) ** 2 / e for o, e in zip(observed, expected))
        variance = 2 / (9 * dof)
        return normal_tail(
            ((statistic / dof) ** (1 / 3) - 1 + variance) / variance**0.5
        )

    token = FAKE_HEX_SECRET + "00112"
    n = len(token)
    values = np.array([int(symbol, 16) for symbol in token])
    centred = values - values.mean()
    correlation = centred @ np.roll(centred, 1) / (centred @ centred)
    expected = [
        chi_squared_p_value(np.bincount(values), [n / 16] * 16),
        chi_squared_p_value(np.bincount(values > 9), [n * 10 / 16, n * 6 / 16]),
        2 * normal_tail(abs(2 * np.diff(values > 7).sum() - (n - 1)) / (n - 1) ** 0.5),
        2 * normal_tail(abs(correlation + 1 / n) * n**0.5),
    ]
    text_col = col("text")
    [actual] = evaluate_expression(
        spark, [token], battery(text_col, infer_encoding(text_col)["alphabet"])
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_benjamini_hochberg_threshold_uses_step_up_procedure(spark):
    cases = [[0.03, 0.9, 0.02, 0.035], [0.03, 0.9], [0.04]]
    thresholds_df = spark.range(1).select(
        *(benjamini_hochberg_threshold(lit(p), 0.05) for p in cases)
    )
    assert tuple(thresholds_df.first()) == (0.035, -1.0, 0.04)


def test_masks_secrets_and_preserves_other_text(spark):
    cases = {
        f'🙂 api_key = "{FAKE_HEX_SECRET}"﻿ and {FAKE_ACCESS_KEY}': '🙂 api_key = "[SECRET]"﻿ and [SECRET]',
        f"{FAKE_API_KEY} opens": "[SECRET] opens",
        f"token=x.{FAKE_HEX_SECRET}.y.{FAKE_HEX_SECRET}.z end": "token=[SECRET] end",
        "token=short": "token=short",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    masked = evaluate_expression(
        spark, list(cases), mask_secrets(col("text"), find_secrets("text"))
    )
    assert masked == list(cases.values())


def test_handles_empty_table(spark):
    assert evaluate_expression(spark, [], find_secrets("text")) == []


def test_secret_spans_query_matches_reference_without_python_workers(spark, sample_dir):
    expected = []
    for row in records(sample_dir, "FROM documents ORDER BY 1"):
        spans = find_expected_spans(row["text"])
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (row["doc_id"], counts["assign"], counts["access"], counts["hex"], digest)
        )
    result_df = queries.secret_spans(spark, sample_dir)
    assert (
        collect_sorted(
            result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
    assert not uses_python_workers(result_df)
