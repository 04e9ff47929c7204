"""Tests for language identification on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.language import (
    Ftrl,
    fit_language_model,
    fit_temperature,
    identify_languages,
    filter_by_language_confidence,
    ngram_counts,
)
from holdfast.llm.queries import document_languages
from tests.comparison import index_by_key, get_query_plan
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)


def generate_labelled_texts(num_texts: int, num_words: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices([*SYLLABLES], [8, 1, 1], k=num_texts)
    return [
        (doc_id, " ".join(generate_words(rng, num_words, lang)), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, "aa"),
        (901, "unlabelled", None),
        (None, "ka lo", "aa"),
        (902, "123", "bb"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(
                spark, generate_labelled_texts(300, 40, seed=1) * 2 + edge_case_rows
            )
        )
    )


def test_identifies_short_unseen_texts(spark, model):
    predictions_df = identify_languages(
        create_df(spark, generate_labelled_texts(200, 4, seed=2)), model
    )
    assert get_query_plan(predictions_df).count("ArrowEvalPython") == 1
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    input_df = documents(spark, [*EDGE_CASE_TEXTS, "ЖИЛО ВАСТ"])
    predictions = index_by_key(identify_languages(input_df, model), "doc_id")
    for row in predictions.values():
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] in SYLLABLES) == (row["score"] > 0) == has_letter
    filtered_df = filter_by_language_confidence(input_df, model)
    assert (
        filtered_df.columns == input_df.columns
        and get_query_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    expected = {
        doc_id: (row["lang_pred"], "other")
        for doc_id, row in predictions.items()
        if row["score"] >= 0.5
    }
    assert {
        row.doc_id: (row.lang, row.score) for row in filtered_df.collect()
    } == expected
    assert expected[len(EDGE_CASE_TEXTS)][0] == "cc"


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), untrained_model).collect() == []


def test_ngrams_do_not_cross_text_boundaries():
    # The last text is deliberately not valid UTF-8.
    texts = [b"ab, c", b"", b"?", b"AB  C!", b"x", b"\xff\xfeab c"]
    buckets, _ = ngram_counts(pa.array(texts))
    unbatched = [ngram_counts(pa.array([text]))[0].values.tolist() for text in texts]
    assert [row.tolist() for row in buckets] == unbatched and unbatched[0] == unbatched[
        3
    ] == unbatched[5]


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=400)
    examples = [
        (
            np.array([label, *rng.choice(range(2, 200), 5, False)]),
            np.full(6, 0.4),
            label,
        )
        for label in labels
    ]
    weights = Ftrl(l1=0.3).fit(examples, (200, 2))
    assert (
        weights[:2].argmax(axis=1).tolist() == [0, 1]
        and np.count_nonzero(weights[2:]) < 20
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 1.5, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir, corpus):
    predictions = index_by_key(document_languages(spark, sample_dir), "doc_id")
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in corpus
    }
    held_out = [row for row in predictions.values() if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == corpus[row["doc_id"]]["lang"] for row in held_out]
    )
    assert accuracy > 0.97 and np.mean(
        [row["score"] for row in held_out]
    ) == pytest.approx(accuracy, abs=0.05)
