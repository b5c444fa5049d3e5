"""Helpers for building small test DataFrames. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.runtime import create_small_df

SYLLABLES = "ba be di do fa gé ka lu mo ne ño ra si tü ve zo".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal ``extra`` column for each name, to test collisions with an operator's own column names."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def prose(seed: int, n_words: int) -> str:
    """Generate one line of random sentences. Texts from different seeds share no long word n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


# Null, empty, blank, very long and repetitive texts, non-Latin scripts, duplicate rows, and null and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (
        5,
        "It's  two\u00a0words,\u2003isn't it?\n\n  Yes:\t42 <|endoftext|> \x00\x1c\x85 end \n",
    ),
    (6, "Ünïcödé ΣΊΣΥΦΟΣ 日本語のテキスト。 🙂🙂 Привет мир \u2581 \ufffd"),
    (7, prose(7, 60_000)),
    (8, "ab" * 3000),
    (9, "word " * 4000),
    (10, prose(10, 80)),
    (10, prose(10, 80)),
    (10, prose(11, 80)),
    (None, prose(12, 70)),
    (None, prose(13, 70)),
    (None, None),
    (-(2**63), prose(12, 70)),
    (2**63 - 1, "\n".join(prose(seed, 30) for seed in (20, 21, 20, 22))),
]
