"""Tests for token encoding, decoding and counting against the SentencePiece library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import executed_plan, create_df, records, collect_sorted
from wattledger.llm import encoding, queries, token_counts
from wattledger.llm.encoding import Decoder, Encoder, decode, encode, round_trip
from wattledger.llm.pieces import Vocabulary
from wattledger.llm.token_counts import TokenCounter, count_tokens

TEXTS_STRATEGY = st.lists(
    st.text() | st.text(" ▁aeinrst=-*\n", max_size=80), max_size=6
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(Vocabulary.parse(model))


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(Vocabulary.parse(model))


@pytest.fixture(scope="module")
def counter(model):
    return TokenCounter(Vocabulary.parse(model))


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_and_counts_match_sentencepiece(library, encoder, counter, texts):
    expected = [library.encode(text) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


def test_handles_concatenated_pieces_and_tied_merge_ranks(library, encoder, counter):
    rng = random.Random(1)
    pieces = [library.id_to_piece(i) for i in range(259, len(library))]
    texts = pieces + ["".join(rng.choices(pieces, k=3)) for _ in range(10_000)]
    texts += [
        prefix + char * n + "x"
        for prefix in ("", "a")
        for char in " =.a"
        for n in range(70)
    ]
    expected = library.encode(texts, num_threads=1)
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))


@pytest.mark.parametrize("one_by_one", [0, 1000])
def test_batched_and_per_word_encoding_match_sentencepiece(
    library, encoder, monkeypatch, one_by_one
):
    monkeypatch.setattr(encoding, "LONGEST_WORDS", one_by_one)
    texts = [text[:end] for text in EDGE_CASE_TEXTS[1:] for end in range(len(text) + 1)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_counter_expands_windows_on_mismatch(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW", 4)
    texts = ["internationalisationofthecommunication" * 3, " " * 100 + "x", "=" * 77]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(library.encode(t)) for t in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 28705]), max_size=8)
    )
)
def test_decoding_matches_sentencepiece(library, decoder, rows):
    decoded = decoder.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in rows]


def test_handles_edge_case_and_long_texts(spark, model, library):
    dna_sequence = "".join(random.Random(2).choices("ACGT", k=5_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_001,
        " " * 50_003,
        dna_sequence,
        "many short words " * 300_000,
    ]
    result_df = with_conflicting_columns(
        documents(spark, texts), "ids n_tokens"
    ).select(
        "doc_id",
        encode("text", model),
        decode(encode("text", model), model),
        count_tokens("text", model),
    )
    expected = [library.encode(text or "") for text in texts]
    assert sorted(map(tuple, result_df.collect())) == [
        (i, ids, library.decode(ids) if ids else "", len(ids))
        for i, ids in enumerate(expected)
    ]


def test_round_trip_handles_edge_case_and_long_texts(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "many short words " * 100_000, "after the long one"]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids decoded")
    expected = [library.encode(text or "") for text in texts]
    assert sorted(docs_df.select("doc_id", round_trip("text", model)).collect()) == [
        (i, (ids, library.decode(ids) if ids else "")) for i, ids in enumerate(expected)
    ]
    assert documents(spark, []).select(round_trip("text", model)).collect() == []


def test_round_trip_encodes_each_text_once(spark, small_dir):
    assert (
        executed_plan(queries.piece_round_trip(spark, small_dir)).count("by_slices(")
        == 1
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark, model):
    ids_df = create_df(
        spark, "n int, ids array<long>", (0, None), (1, [None]), (2, [-1, 1 << 40])
    )
    assert collect_sorted(ids_df.select("n", decode("ids", model))) == [
        (0, ""),
        (1, " ⁇ "),
        (2, " ⁇  ⁇ "),
    ]


def test_handles_empty_table(spark, model):
    columns = decode(encode("text", model), model), count_tokens("text", model)
    assert documents(spark, []).select(*columns).collect() == []


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="no BPE model"):
        Vocabulary.parse(b"")


def test_token_queries_match_sentencepiece(spark, small_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {
        row["doc_id"]: row["text"]
        for row in records(small_dir, "FROM documents ORDER BY 1")
    }
    encoded = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    round_trip_df = queries.piece_round_trip(spark, small_dir)
    counts_df = queries.token_counts(spark, small_dir)
    assert round_trip_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]
    assert collect_sorted(round_trip_df) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert collect_sorted(counts_df) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in encoded.items()
    ]
