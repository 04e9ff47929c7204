"""Tests for the ordinal quality classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import settings
from holdfast.llm.corpus import read_table
from holdfast.llm.quality import (
    fit_quality_model,
    grade_documents,
    filter_by_grade,
    minimise_lbfgs,
    token_counts,
)
from holdfast.llm.queries import quality_grades
from holdfast.llm.samples import SampleLimits, fit_on_sample
from tests.comparison import index_by_key
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
)

RATING_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int32()})


def generate_rated_texts(count: int, seed: int) -> tuple[list[str], list[int]]:
    """Generate texts graded 1 to 5, where lower grades contain more spam tokens."""
    rng = random.Random(seed)
    grades = [i % 5 + 1 for i in range(count)]
    return [
        " ".join(generate_words(rng, 80) + ["BUY!!"] * 2 * (5 - grade) ** 2)
        for grade in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_rated_texts(300, seed=1)
    edge_case_ratings = [(None, 1), (999, 1), (3, None), (0, 5)]
    return fit_quality_model(
        documents(spark, texts),
        create_df(spark, [*enumerate(grades), *edge_case_ratings], RATING_SCHEMA),
    )


def test_expected_grade_and_tail_probability_are_accurate_on_unseen_texts(spark, model):
    texts, grades = generate_rated_texts(200, seed=2)
    predictions = index_by_key(
        grade_documents(documents(spark, texts), model, min_grade=4), "doc_id"
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean(
            [
                abs(predictions[doc_id]["expected_grade"] - grade)
                for doc_id, grade in enumerate(grades)
            ]
        )
        < 0.15
    )
    assert (
        np.mean(
            [
                (predictions[doc_id]["tail_probability"] > 0.5) == (grade >= 4)
                for doc_id, grade in enumerate(grades)
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("marked_grade", [0, 1])
def test_two_marker_words_determine_grade_of_long_text(spark, marked_grade):
    rng = random.Random(4)
    marker_words = ["quibble", "wombat", "fjord", "glyph", "vexed"]
    marker_flags = [doc_id % 8 == 0 for doc_id in range(800)]
    texts = [
        " ".join(generate_words(rng, 200) + rng.choices(marker_words, k=2 * is_marked))
        for is_marked in marker_flags
    ]
    grades = [
        marked_grade if is_marked else 1 - marked_grade for is_marked in marker_flags
    ]
    docs_df = documents(spark, texts)
    model = fit_quality_model(
        docs_df, create_df(spark, enumerate(grades[:400]), RATING_SCHEMA)
    )
    retained_ids = {
        row.doc_id
        for row in filter_by_grade(
            docs_df.where("doc_id >= 400"), model, min_grade=1
        ).collect()
    }
    assert retained_ids == {doc_id for doc_id in range(400, 800) if grades[doc_id]}


def test_grade_is_independent_of_other_documents_in_batch(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    predictions = index_by_key(grade_documents(docs_df, model, min_grade=2), "doc_id")
    grades = [predictions[doc_id]["expected_grade"] for doc_id in sorted(predictions)]
    assert grades == pytest.approx(grades[::-1]) and grades[:3] == [1, 1, 1]
    filtered_df = filter_by_grade(docs_df, model, min_grade=2)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id
        for doc_id in predictions
        if predictions[doc_id]["tail_probability"] >= 0.5
    }
    assert filter_by_grade(documents(spark, []), model, min_grade=2).collect() == []


@pytest.mark.parametrize("ratings, expected", [([], (None, None)), ([(0, 3)], (3, 1))])
def test_fewer_than_two_grades_give_null_or_constant_predictions(
    spark, ratings, expected
):
    docs_df = documents(spark, ["some text"])
    model = fit_quality_model(docs_df, create_df(spark, ratings, RATING_SCHEMA))
    assert grade_documents(docs_df, model, 2).select(
        "expected_grade", "tail_probability"
    ).collect() == [expected]
    assert filter_by_grade(docs_df, model, 2).count() == 1


def test_sampling_respects_limits_and_preserves_minority_class(spark):
    docs_df = documents(spark, generate_rated_texts(400, seed=3)[0])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 8) AS label")

    def summarise_sample(sample):
        feature_count = sum(len(block.counts) for block in sample.blocks)
        return {
            "labels": sample.labels,
            "sizes": sample.class_sizes,
            "features": feature_count,
        }

    row_limited = fit_on_sample(
        docs_df, labels_df, token_counts, SampleLimits(rows=40), summarise_sample
    )
    assert len(row_limited["labels"]) <= 40 and row_limited["labels"].sum() == 8
    assert row_limited["sizes"].tolist() == [392, 8]
    feature_limited = fit_on_sample(
        docs_df, labels_df, token_counts, SampleLimits(features=2000), summarise_sample
    )
    assert 1500 < feature_limited["features"] <= 2000


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    curvature = np.geomspace(1, 1000, 6)
    solution = minimise_lbfgs(
        lambda x: (curvature @ (x - 3) ** 2 + 1e-6, 2 * curvature * (x - 3)),
        np.zeros(6),
        100,
    )
    assert solution == pytest.approx(3, abs=1e-3)


def test_grades_are_accurate_on_held_out_sample_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    ratings_df = settings.labels_to_ratings(read_table(spark, sample_dir, "labels"))
    graded_df = grade_documents(
        docs_df,
        fit_quality_model(docs_df, ratings_df.where("doc_id % 4 > 0")),
        settings.CLEAN,
    )
    held_out = graded_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([round(row.expected_grade) == row.grade for row in held_out]) > 0.9


def test_quality_grades_keeps_documents_labelled_clean(spark, sample_dir, corpus):
    predictions = index_by_key(quality_grades(spark, sample_dir), "doc_id")
    assert predictions.keys() == corpus.keys()
    labels = read_table(spark, sample_dir, "labels").collect()
    assert (
        np.mean(
            [
                predictions[row.doc_id]["keep"] == (row.quality > row.toxic)
                for row in labels
            ]
        )
        > 0.98
    )
