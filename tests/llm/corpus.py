"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.tables import local_table

_SYLLABLES = "ba ke li mo nu ra se ti vo wu xa ye zi do fu ga hé jö".split()
_FUNCTION_WORDS = "the of and to in".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc doc_key version size rank count copies signals kept keep n_lines n_dropped kept_text"
    " fingerprint leader component_id data lone start end matches origin weight target tree node"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic ten-word sentences. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return local_table(spark, rows, "doc_id long, text string").repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and long texts, a duplicate row, a duplicate ID, and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text(9004, 30_000)),
        (9005, generate_text(9005, 80)),
        (9005, generate_text(9005, 80)),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9007, 70)),
        (None, generate_text(9005, 80)),
        (None, None),
        (-(2**62), "\x00 \U0001f600 中文 İ"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
