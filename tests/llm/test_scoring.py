"""Tests for the context tree and unigram language models against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from holdfast.llm.queries import document_likelihoods
from holdfast.llm.scoring import context_tree_scores, unigram_scores
from tests.comparison import index_by_key
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    tokenize_words,
)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\xff" * depth + b" ".join(tokenize_words(text)) + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def compute_weighted_probability(observations, depth, level=0):
    """Return the context tree weighting probability of (context, bit) pairs, using sequential KT estimates."""
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return estimate
    return (
        estimate
        + math.prod(
            compute_weighted_probability(child, depth, level + 1)
            for child in children.values()
        )
    ) / 2


def reference_log10_probability(text, training_texts, depth):
    trees = defaultdict(list)
    for training_text in training_texts:
        for prefix, context, bit in iter_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    ratios = (
        compute_weighted_probability([*trees[prefix], (context, bit)], depth)
        / compute_weighted_probability(trees[prefix], depth)
        for prefix, context, bit in iter_bit_contexts(text, depth)
    )
    return sum(map(math.log10, ratios))


def reference_unigram_scores(texts, is_training):
    tokens_by_id = {
        doc_id: [*tokenize_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id
        if is_training(doc_id)
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    for doc_id, tokens in sorted(tokens_by_id.items()):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 0), (4, 30), (6, 10_000)])
def test_context_tree_scores_match_reference_for_any_broadcast_limit(
    spark, depth, broadcast_keys
):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 4)) for _ in range(4)] + [
        "Zür  ka\nLO",
        None,
        "kalo 😀",
        "",
        "kaka kaka",
    ]
    scores_df = context_tree_scores(
        documents(spark, texts), col("doc_id") < 6, depth, broadcast_keys
    )
    for doc_id, row in index_by_key(scores_df, "doc_id").items():
        assert row["n_bytes"] == len(b" ".join(tokenize_words(texts[doc_id]))) + 1
        assert row["bits_per_byte"] * row["n_bytes"] == pytest.approx(
            -row["log10_probability"] / math.log10(2)
        )
        if doc_id > 3:
            assert row["log10_probability"] == pytest.approx(
                reference_log10_probability(texts[doc_id], texts[:6], depth)
            )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = create_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    )
    scores = index_by_key(context_tree_scores(docs_df, lit(None)), "doc_id")
    assert [
        scores[doc_id]["bits_per_byte"] for doc_id in sorted(scores)
    ] == pytest.approx([8] * len(EDGE_CASE_TEXTS))


def test_unigram_scores_match_reference_on_edge_cases(spark, cluster_plans):
    scores_df = unigram_scores(
        documents(spark, EDGE_CASE_TEXTS), expr("doc_id % 2 = 0"), broadcast_keys=3
    )
    assert sorted(scores_df.collect()) == [
        *reference_unigram_scores(
            dict(enumerate(EDGE_CASE_TEXTS)), lambda doc_id: doc_id % 2 == 0
        )
    ]


def test_empty_input_returns_no_scores(spark):
    for score_fn in (context_tree_scores, unigram_scores):
        assert score_fn(documents(spark, []), lit(True)).collect() == []


def test_sample_corpus_scores_match_reference_and_held_out_text_compresses(
    spark, sample_dir, corpus
):
    def is_training(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 7 != 2

    rows = sorted(document_likelihoods(spark, sample_dir).collect())
    expected = reference_unigram_scores(
        {doc_id: row["text"] for doc_id, row in corpus.items()}, is_training
    )
    assert [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    ] == [*expected]
    assert all(
        row.held_out != is_training(row.doc_id) and row.score < 0 for row in rows
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
