"""Tests comparing MinHash estimates with exact Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.llm.fingerprints import MinHash
from tests.comparison import get_query_plan
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    shingles_of,
)

PAIR_SCHEMA = pa.schema(
    {"number": pa.int64(), "left": pa.string(), "right": pa.string()}
)


def estimate_similarities(spark, pairs, minhash=MinHash()) -> list[float]:
    pairs_df = create_df(
        spark, [(index, *pair) for index, pair in enumerate(pairs)], PAIR_SCHEMA
    )
    fingerprints_df = pairs_df.withColumns(
        {side: minhash.fingerprint(col(side)) for side in ("left", "right")}
    )
    similarities_df = fingerprints_df.select(
        "number", minhash.similarity(col("left"), col("right"))
    )
    return [estimate for _, estimate in sorted(similarities_df.collect())]


@pytest.mark.parametrize(
    "words, minhash", [(600, MinHash()), (12, MinHash()), (60, MinHash(256, 1))]
)
def test_estimates_are_unbiased_for_dense_and_sparse_bins(spark, words, minhash):
    rng, pairs = random.Random(words), []
    for _ in range(120):
        tokens = generate_words(rng, words)
        prefix_length = rng.randint(2 * words // 3, words)
        pairs.append(
            (
                " ".join(tokens),
                " ".join(
                    tokens[:prefix_length] + generate_words(rng, words - prefix_length)
                ),
            )
        )
    shingle_sets = [[*map(shingles_of, pair)] for pair in pairs]
    errors = np.subtract(
        estimate_similarities(spark, pairs, minhash),
        [len(a & b) / len(a | b) for a, b in shingle_sets],
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.08


def test_corrects_for_random_low_bit_collisions(spark):
    rng = random.Random(1)
    estimates = estimate_similarities(
        spark, [[" ".join(generate_words(rng, 200)) for _ in "ab"] for _ in range(60)]
    )
    assert min(estimates) == 0 and np.mean(estimates) < 0.02


def test_edge_case_texts_match_when_normalized_tokens_are_equal(spark):
    equivalent_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " \n"),
        ("One two", "one\n\tTWO "),
    ]
    assert estimate_similarities(spark, equivalent_pairs) == [1.0] * len(
        equivalent_pairs
    )
    assert (
        max(
            estimate_similarities(
                spark, [(None, "word"), ("one two", "two one"), ("ab c", "a bc")]
            )
        )
        < 0.15
    )


def test_fingerprints_are_compact_and_need_no_shuffle_or_python_udf(spark):
    texts_df = spark.range(3).selectExpr("repeat('word ', int(id)) AS text")
    fingerprints_df = texts_df.select(MinHash(64, 2).fingerprint(col("text")))
    assert [
        len(bytes.fromhex(fingerprint)) for (fingerprint,) in fingerprints_df.collect()
    ] == [16] * 3
    assert "Exchange" not in get_query_plan(
        fingerprints_df
    ) and "Python" not in get_query_plan(fingerprints_df)
    assert (
        documents(spark, []).select(MinHash().fingerprint(col("text"))).collect() == []
    )


def test_rejects_sizes_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
