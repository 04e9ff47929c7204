"""Document table conventions and helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, lit, regexp_extract_all

from holdfast.llm.spread import spill_and_clean_shuffle
from holdfast.operators.dedupe import first_per_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, with null as empty. Using bytes lets tasks tolerate invalid UTF-8."""
    return expr("binary(coalesce(string(text), '')) AS text")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by ``doc_id``.

    Keeps the row with the lexicographically greatest text. The ids are checked for duplicates first, to
    avoid shuffling the texts when there are none.
    """
    valid_df = documents.where("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    rows = valid_df.selectExpr("doc_id", "text", "struct(*) AS row")
    return first_per_key(rows, ["doc_id"], "text DESC, string(row)").select("row.*")


def select_documents_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the matching documents with all their columns, once per occurrence in ``ids``.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the texts. Above that limit, the
    texts are shuffled once.
    """
    ids = spill_and_clean_shuffle(ids.select("doc_id"))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return deduplicate_by_id(documents).join(ids, "doc_id").to(documents.schema)
