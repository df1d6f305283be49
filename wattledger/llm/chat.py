"""Convert chat logs to training text using only built-in Spark functions.

When a client sends the full history with every request, each chat is logged many times, one
exchange longer each time. These snapshots are deduplicated using rolling hashes of their turns,
so only conversations that are not a prefix of a longer one are rendered.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    isnotnull,
    length,
    lit,
    max_by,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wattledger.llm.expressions import running
from wattledger.runtime import materialize_as_parquet

TURNS_PER_PART = 1024

_SLICE_KEY = ["conv_id", "slice"]
_HASH_COLUMNS = ["first_hash", "second_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in a log (`conv_id`, `turn`, `role`, `text`).

    Conversations that are a prefix of a longer one are dropped. Only the relative order of turn
    numbers matters. Among identical conversations, the smallest `conv_id` is kept and `n_copies`
    holds their count. `loss_spans` covers each `learned_role` message and its closing delimiter,
    as code point offsets into `text`. To keep rows small enough for one task, conversations longer
    than about `turns_per_part` turns are split without truncation into rows numbered by `part`.

    Duplicate rows and rows with a null `conv_id` are dropped. Null text becomes an empty string
    and a null role becomes "unknown". Null turn numbers sort last, and ties are broken by role
    and then by the MD5 of the text.
    """
    turns_df = log_df.filter(isnotnull("conv_id")).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns_df = turns_df.withColumns(
        {"slice": floor(col("turn") / turns_per_part), "digest": unhex(md5("text"))}
    )
    prefixes_df = materialize_as_parquet(
        _with_prefix_hashes(turns_df.drop("text").distinct())
    )
    parts_df = prefixes_df.groupBy(*_SLICE_KEY).agg(
        floor(F.min("position") / turns_per_part).cast("int").alias("part")
    )
    maximal_parts_df = (
        parts_df.select("conv_id", "part")
        .distinct()
        .join(_find_maximal_conversations(prefixes_df), "conv_id")
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "digest", "text")))
    grouped_df = (
        turns_df.join(
            materialize_as_parquet(parts_df.filter("part > 0")), _SLICE_KEY, "left"
        )
        .fillna({"part": 0})
        .join(maximal_parts_df, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_copies")
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "turns", F.filter("turns", lambda t, i: ~t.eqNullSafe(get("turns", i - 1)))
        )
    )
    return grouped_df.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        *_render_chat_columns(template),
    )


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute each turn's position and exclusive (`before`) and inclusive (`through`) prefix hashes.

    A prefix hash is the sum of its turn hashes, each of which includes the turn's position.
    """
    indexed_df = _with_exclusive_prefix_sums(turns_df, {"position": lit(1)})
    turn_hashes = {
        name: xxhash64(lit(name), "position", "role", "digest").cast("decimal(28,0)")
        for name in _HASH_COLUMNS
    }
    return _with_exclusive_prefix_sums(indexed_df, turn_hashes).select(
        *_SLICE_KEY,
        "position",
        struct(*_HASH_COLUMNS).alias("before"),
        struct(
            *((col(name) + turn_hashes[name]).alias(name) for name in _HASH_COLUMNS)
        ).alias("through"),
    )


def _with_exclusive_prefix_sums(
    turns_df: DataFrame, values: dict[str, Column]
) -> DataFrame:
    """Add the sum of each value over the preceding turns of the conversation.

    Sums are computed per slice and offset by the totals of earlier slices, so no window has to
    sort more than one slice of turns.
    """
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    slice_window = preceding_rows.partitionBy("conv_id").orderBy("slice")
    turn_window = preceding_rows.partitionBy(*_SLICE_KEY).orderBy(
        "turn", "role", "digest"
    )
    totals_df = turns_df.groupBy(*_SLICE_KEY).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets_df = totals_df.withColumns(
        {name: F.sum(name).over(slice_window) for name in values}
    )
    local_sums = {
        name: F.sum(value).over(turn_window) for name, value in values.items()
    }
    return turns_df.join(offsets_df, _SLICE_KEY).withColumns(
        {name: zeroifnull(name) + zeroifnull(local_sums[name]) for name in values}
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return one conversation per distinct history that is not a prefix of a longer one."""
    full_histories_df = prefixes_df.groupBy("conv_id").agg(
        max_by("through", "position").alias("history")
    )
    proper_prefixes_df = (
        prefixes_df.filter("position > 0")
        .select(col("before").alias("history"))
        .distinct()
    )
    return (
        full_histories_df.groupBy("history")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes_df, "history", "anti")
        .drop("history")
    )


def _render_chat_columns(template: ChatTemplate) -> list[Column]:
    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.before_role), turn["role"], lit(template.after_role)
        )
        return concat(header, render_body(turn))

    def build_loss_span(turn: Column, end: Column) -> Column:
        span = struct(
            (end - length(render_body(turn))).alias("start"), end.alias("end")
        )
        return when(turn["role"] == template.learned_role, span)

    end_offsets = running(
        transform("turns", lambda turn: length(render_turn(turn))), operator.add
    )
    return [
        array_join(transform("turns", render_turn), "").alias("text"),
        array_compact(zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    ]
