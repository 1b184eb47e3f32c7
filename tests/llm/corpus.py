"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.execution import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "ONE",
    "É é\N{NO-BREAK SPACE}x\x1fy \x00",
    "a\vb\fc\r\nd",
    "x" * 5_000,
    "漢字 🙂 " * 30,
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER_CASE))


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


class TextGenerator:
    """Generate random text from a synthetic vocabulary."""

    def __init__(self, seed: int, vocabulary: int = 2_000):
        self.draw = random.Random(seed)
        lengths = (self.draw.randint(3, 12) for _ in range(vocabulary))
        self.vocabulary = [
            "".join(self.draw.choices("bdfghkmnpruvwz", k=length)) for length in lengths
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.draw.choices(self.vocabulary, k=num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(num_edits):
            pos = self.draw.randrange(len(words))
            words[pos : pos + self.draw.randint(0, 1)] = self.text(
                self.draw.randint(0, 1)
            ).split()
        return " ".join(words)


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
