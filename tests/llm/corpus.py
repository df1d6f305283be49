"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces,\ta TAB\r\nand more ",
    "▁marked ▁▁ spaces▁",
    "<s> special </s> <unk> <0x41>",
    "İstanbul ÉCOLE Straße nbsp line \x1c\x85 é",
    "漢字かな 🙂🧪 \U0010ffff \x00 ﻿�",
    "🧪starts with bytes",
    "same text twice in the table",
    "same text twice in the table",
]


def documents(spark, texts, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", *enumerate(texts)).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate `count` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
