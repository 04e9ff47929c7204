"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from holdfast.llm import settings
from holdfast.llm.chat import render_perspectives
from holdfast.llm.corpus import deduplicate_by_id, read_table, text_bytes
from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.llm.mixing import select_mixture
from holdfast.llm.packing import build_packing_manifest
from holdfast.llm.quality import fit_quality_model, grade_documents, is_selected
from holdfast.llm.scoring import context_tree_scores, unigram_scores
from holdfast.llm.search import PivotIndex, quantise
from holdfast.llm.sharding import assign_shards, link_exact_duplicates
from holdfast.llm.similarity import JaccardJoin
from holdfast.session import spill


def _in_fold(fold: int, num_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds} = {fold}")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), settings.VECTOR_SCALE).alias("vector")
    )
    query_vectors = vectors.where(f"vec_id % {settings.QUERY_STRIDE} = 0")
    return PivotIndex.of(vectors).search(
        query_vectors, settings.NEIGHBOURS, exclude_own_id=True
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating exact duplicates."""
    texts = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    records = texts.select("doc_id", text_bytes()).selectExpr(
        "doc_id",
        f"length(text) + {settings.RECORD_OVERHEAD}L AS size",
        "crc32(text) AS text_crc32",
        "unhex(md5(text)) AS digest",
    )
    records = spill(records)
    assignments = assign_shards(
        records, link_exact_duplicates(records, "digest"), settings.SHARDS
    )
    return assignments.join(
        records.select("doc_id", "text_crc32"), "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the documents for each epoch to match the target domain and language proportions."""
    return select_mixture(read_table(spark, data_dir, "documents"), settings.MIXTURE)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each piece of each tokenised document."""
    documents = read_table(spark, data_dir, "documents")
    return build_packing_manifest(
        documents, settings.tokenizer_path(tokenizer_dir), settings.END_OF_DOCUMENT
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, the probability that it is clean, and a ``keep`` flag."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, settings.labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(documents, model, settings.CLEAN).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        is_selected(col("tail_probability")).alias("keep"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the context-tree (``score``) and unigram (``base_score``) models.

    One seventh of the documents are ``held_out`` from training.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    base_scores = unigram_scores(documents, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    ctw_scores = context_tree_scores(documents, ~held_out).withColumnRenamed(
        "log10_probability", "score"
    )
    return base_scores.join(ctw_scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *base_scores.columns[1:],
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 75% on five-word shingles."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).components()
