"""Small test corpora. All words, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ea", "st"],
    "bb": ["sch", "ung", "ei", "ü", "keit", "er", "tz"],
    "cc": ["eau", "é", "oi", "que", "on", "ç", "eux"],
    "dd": ["ско", "на", "ть", "ов", "ж", "ли", "ра"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "a",
    "  two  spaces \n",
    "It's <|endoftext|> ΟΔΟΣ İ e\u0301 \u0301x\u00a0y\u2003z\x1c\x00.",
    "\U0001f3e0\U0001f9ea 家は静か 1234567890",
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = ("row", "digest", "spans", "keys", "draw", "found", "start", "a.b")


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **columns: list,
) -> DataFrame:
    """Create a multi-partition DataFrame of documents with string ``columns`` and clashing ones."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(column, pa.string()) for name, column in columns.items()},
        **{
            name: pa.array([name] * len(texts), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def assert_extra_columns_unchanged(rows: Iterable, *excluded_columns: str) -> None:
    names = [name for name in CLASHING_COLUMNS if name not in excluded_columns]
    assert all(row[name] == name for row in rows for name in names)
