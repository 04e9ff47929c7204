"""Tests for each stage of the corpus pipeline."""

import random
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm.corpus import read_table
from holdfast.session import spill
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_random_words,
)

COPY, NEAR_COPY, FIRST_ODD = 5000, 5001, 6000


@pytest.fixture(scope="module")
def labels(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()


@pytest.fixture(scope="module")
def clean(labels) -> set[int]:
    return {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}


def write_corpus(output_dir, sample_dir, rows) -> str:
    table = pa.Table.from_pylist(
        rows, pq.read_schema(f"{sample_dir}/documents.parquet")
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["other"] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(
    spark, sample_dir, corpus, clean, tmp_path_factory
) -> dict[str, list[dict]]:
    """Return each stage's output for the sample corpus plus exact duplicates, a near duplicate and edge cases."""
    original = max(
        (corpus[doc_id] for doc_id in clean),
        key=lambda row: len(set(row["text"].split())),
    )
    near_duplicate_text = " ".join(
        replace_random_words(random.Random(1), original["text"].split(), 3)
    )
    rows = [
        *corpus.values(),
        original,
        original | {"doc_id": None},
        original | {"doc_id": COPY, "lang": None},
    ]
    rows.append(
        original | {"doc_id": NEAR_COPY, "text": near_duplicate_text, "source": None}
    )
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, FIRST_ODD)
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), sample_dir, rows)

    docs_df = read_table(spark, data_dir, "documents")
    rows_by_stage = {"input": docs_df.toArrow().to_pylist()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = spill(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.toArrow().to_pylist()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_preserve_document_text_and_columns(outputs):
    texts = {row["doc_id"]: row["text"] for row in outputs["input"]}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert [*outputs[name][0]] == [*outputs["input"][0]]
        assert all(
            row["text"] == texts[row["doc_id"]] and row["score"] == "other"
            for row in outputs[name]
        )


def test_filters_drop_invalid_documents_and_retain_clean_ones(outputs, labels, clean):
    assert not ids(outputs["language"]).keys() & {
        FIRST_ODD,
        FIRST_ODD + 1,
        FIRST_ODD + 6,
    }
    assert all(row["lang"] for row in outputs["language"])
    retained_ids = ids(outputs["quality"]).keys() & {row["doc_id"] for row in labels}
    assert (
        len(retained_ids & clean) > 0.98 * len(clean) and len(retained_ids - clean) <= 2
    )


def test_removes_injected_duplicates(outputs):
    assert {COPY, NEAR_COPY, None} <= ids(outputs["quality"]).keys()
    assert not {COPY, NEAR_COPY, None} & ids(outputs["near_duplicates"]).keys()
    assert len({row["text"] for row in outputs["near_duplicates"]}) == len(
        outputs["near_duplicates"]
    )


def test_packs_every_sample_in_the_mixture(outputs):
    sample_counts = ids(outputs["mixing"])
    assert (
        sample_counts.keys() < ids(outputs["near_duplicates"]).keys()
        and max(sample_counts.values()) > 1
    )
    assert ids(row for row in outputs["packing"] if row["piece"] == 0) == sample_counts


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, sample_dir, [])).collect()
        == []
    )
