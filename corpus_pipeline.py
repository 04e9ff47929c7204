"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. Its result is written
to Parquet and read back, so an executor failure only reruns tasks of the current stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import settings
from holdfast.llm.corpus import read_table
from holdfast.llm.language import fit_language_model, filter_by_language_confidence
from holdfast.llm.mixing import mix_documents
from holdfast.llm.packing import build_packing_manifest
from holdfast.llm.quality import fit_quality_model, filter_by_grade
from holdfast.llm.similarity import drop_near_duplicates
from holdfast.llm.spread import spill_and_clean_shuffle
from holdfast.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or have low language confidence; fill in a missing ``lang``.

    The model is trained on documents with a language label. If there are none, all documents are dropped.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are blank or likely low-quality or toxic. If no document is rated, all are kept."""
    model = fit_quality_model(
        docs, settings.labels_to_ratings(read_table(spark, sf_dir, "labels"))
    )
    return filter_by_grade(docs, model, settings.CLEAN)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target mixture weights. A document used in several epochs appears once per epoch."""
    return mix_documents(docs, settings.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including repeated rows, a position in a training sequence."""
    return build_packing_manifest(
        docs, settings.tokenizer_path(), settings.END_OF_DOCUMENT
    )


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
