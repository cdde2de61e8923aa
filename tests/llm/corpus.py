"""Test data and helpers for the corpus tests. All languages, words and documents are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierforge.session import create_local_df

SYLLABLES = {
    "aa": "ta ri mo ne ka lu so vi de pa".split(),
    "bb": "sch ung ei ber ü ach tz ge pf ne".split(),
    "cc": "é eau oi que ç ier ta aux ment on".split(),
    "dd": "ción ñ rr ado ll es ja ue so í".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00\x00 \x00",
    "12 34 !!",
    "a\u00a0b\u2003c\x1cd \U0001f600",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns. Each holds its own name as its value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS])


def clashing_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


CLASHING_COLUMNS = "row id doc variant size count cut repeats label node weight template outcome cell decoded a.b".split()
