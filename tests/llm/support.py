"""Helpers and small corpora for the text operator tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.runtime import create_small_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\N{NO-BREAK SPACE}code 中文 🙂 İΣ e\N{COMBINING ACUTE ACCENT} \x00 a\x1cb\x85c",
    "x" * 3000,
    "again " * 300,
    "it's  they'LL\n\n 1234 <|endoftext|> a<|startoftext|>b !!! ",
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_frame(spark, rows, "doc_id long, text string")


def with_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in column_names})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(4)}"
    return words


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df)))
