"""Test document generators. All words, dialogues and malformed texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi ta ren su po ne".split(),
    "bb": "zür sch ung keit ber gäs wo ich".split(),
    "cc": "жи ло ва ст ре ну ко ми".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two THREE four",
    "one  two\nthree\tfour",
    "1234 5678 !!!",
    "ÉCOLE école İstanbul ß 𝒳 😀 e\u0301",
    "no\xa0break\u2003space\x1cseparator\x85line",
    "nul\0byte and \x7f \x7f delete",
    "<|endoftext|> it's   spaced  ",
    "x" * 70_000,
    "again " * 30_000,
]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "score size row found rank shard label domain epoch length learn lang_pred _salt _draw".split()


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame with each text's index as its id, plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(create_df(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'other' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)
