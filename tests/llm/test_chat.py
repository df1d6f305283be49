"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random
from collections import Counter

from tests.llm.corpus import uses_python_workers, with_conflicting_columns
from tests.support import assert_matches_sql, create_df, collect_sorted
from wattledger.llm import queries, sql
from wattledger.llm.chat import ChatTemplate, format_chats

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(before_role="", after_role=":", after_text=";")


def test_keeps_only_maximal_conversations_regardless_of_chunking(spark):
    rng = random.Random(6)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(turns, k=rng.randrange(1, 6))) for _ in range(150)]
    chats += [(turns[1],) * length for length in (40, 41, 41)]
    log_rows = [
        (conv_id, turn_number, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_number, turn in zip(sorted(rng.sample(range(-9, 50), len(chat))), chat)
    ]
    proper_prefixes = {chat[:end] for chat in chats for end in range(len(chat))}
    expected = {
        (chats.index(chat), n_copies): "".join(f"{role}:{text};" for role, text in chat)
        for chat, n_copies in Counter(chats).items()
        if chat not in proper_prefixes
    }

    result = format_chats(
        create_df(spark, CHAT_LOG_SCHEMA, *log_rows), PLAIN_TEMPLATE, turns_per_part=4
    )
    rendered = {}
    for conv_id, _, turns, n_copies, text in collect_sorted(result.drop("loss_spans")):
        assert turns < 8
        rendered[conv_id, n_copies] = rendered.get((conv_id, n_copies), "") + text
    assert rendered == expected


def test_edge_case_rows_and_loss_spans(spark):
    long_text = "é" * 500_000
    log_df = create_df(
        spark,
        CHAT_LOG_SCHEMA,
        (1, None, "assistant", "last 🙂"),
        (1, 0, None, None),
        (1, 1, "user", "twice"),
        (1, 1, "user", "twice"),
        (1, 1, "assistant", ""),
        (2, 5, "unknown", ""),
        (3, 0, "assistant", long_text),
        (None, 0, "user", "stray"),
    )
    result = format_chats(
        with_conflicting_columns(log_df, "part slice digest position turns"),
        PLAIN_TEMPLATE,
    )
    first, second = result.orderBy("conv_id").collect()
    assert first[:5] == (
        1,
        0,
        4,
        1,
        "unknown:;assistant:;user:twice;assistant:last 🙂;",
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        ";",
        "last 🙂;",
    ]
    assert second == (3, 0, 1, 1, f"assistant:{long_text};", [(10, 500_011)])


def test_empty_table(spark):
    assert format_chats(create_df(spark, CHAT_LOG_SCHEMA)).collect() == []


def test_query_matches_sql_without_python_workers(spark, sample_dir):
    result = queries.chat_transcripts(spark, sample_dir)
    assert_matches_sql(result.drop("loss_spans"), sample_dir, sql.MAXIMAL_CONVERSATIONS)
    assert not uses_python_workers(result)
