"""Score documents with count-based language models trained on the corpus itself.

Both models train on the rows where ``learn_from`` is true (null is treated as false) and score all rows.
To train on one corpus and score another, pass their union. Texts are split into words and ASCII-lowercased.
A null or blank text contains only the end-of-text marker. Rows with a null ``doc_id`` are dropped and the
rest are deduplicated by ``doc_id``. Other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData

from holdfast.llm.arrays import RaggedArray, hash_words
from holdfast.llm.context_tree import (
    WeightedPrediction,
    NodeCounts,
    grams_of,
    weight_levels,
)
from holdfast.llm.corpus import deduplicate_by_id
from holdfast.llm.counts import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from holdfast.session import spill

# Nodes at this depth or deeper are weighted per subtree on the executors. The levels above have at most
# 257 * 255 nodes, regardless of corpus size.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_GROUP = 50_000
END_OF_TEXT = 0


def context_tree_scores(
    documents: DataFrame,
    learn_from: Column,
    depth: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each text by context-tree weighting, using the preceding ``depth`` bytes as context.

    Returns ``doc_id``, ``n_bytes`` (length of the words joined by single spaces, plus one for the end
    marker), ``log10_probability`` and ``bits_per_byte``. The model is frozen after training, so a score
    does not depend on the other scored rows. With no training data, every byte costs eight bits.

    The model is a table with one row per distinct n-gram and is never collected to the driver. Each task
    holds whole subtrees, each with at most ``256 ** (depth - 1)`` n-grams however frequent its context is.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    texts = _with_training_flag(documents, learn_from)
    extract_keys = partial(grams_of, depth=depth)
    ngrams = count_keys(texts, extract_keys)
    num_groups = max(1, math.ceil(ngrams.count() / GRAMS_PER_GROUP))
    root_expr = f"shiftright(key, {8 * (depth - SUBTREE_DEPTH + 1)})"
    subtrees = ngrams.selectExpr(
        "*", f"pmod(xxhash64({root_expr}), {num_groups}) AS part"
    ).groupBy("part")
    code_lengths = spill(
        _compute_code_lengths(subtrees, depth, _weight_top_levels(subtrees, depth))
    )
    return sum_over_keys(
        texts, extract_keys, code_lengths, ["bits"], broadcast_keys
    ).selectExpr(
        "doc_id",
        "n_keys AS n_bytes",
        "-bits * log10(2) AS log10_probability",
        "bits / n_keys AS bits_per_byte",
    )


def unigram_scores(
    documents: DataFrame, learn_from: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score each text with a baseline unigram model using add-one smoothing.

    Tokens are 64-bit word hashes and the end-of-text marker. Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` and ``log10_probability``.
    """
    texts = _with_training_flag(documents, learn_from)
    counts = count_keys(texts, _tokenise)
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(learned), 0)", "count_if(learned > 0)"
    ).first()
    model = counts.selectExpr(
        "key",
        "occurrences",
        "double(learned > 0) AS known",
        f"log10((learned + 1) / {train_tokens + vocab_size + 1}) AS log10_probability",
    )
    sums = sum_over_keys(
        texts, _tokenise, model, ["known", "log10_probability"], broadcast_keys
    )
    return sums.selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "log10_probability",
    )


def _with_training_flag(documents: DataFrame, learn_from: Column) -> DataFrame:
    return deduplicate_by_id(
        documents.select("doc_id", "text", learn_from.eqNullSafe(True).alias("learn"))
    )


def _tokenise(texts: pa.Array) -> RaggedArray:
    word_hashes = hash_words(texts)
    tokens = np.insert(
        word_hashes.values.view(np.int64), word_hashes.offsets[1:], END_OF_TEXT
    )
    return RaggedArray.of_lengths(tokens, word_hashes.lengths + 1)


def _weight_subtrees(
    ngrams: pa.Table, depth: int, bit: int
) -> tuple[WeightedPrediction, NodeCounts]:
    node_counts = NodeCounts.of_bit(
        ngrams["key"].to_numpy(), ngrams["learned"].to_numpy(), bit
    )
    return weight_levels(node_counts, depth - SUBTREE_DEPTH + 1)


def _weight_top_levels(subtrees: GroupedData, depth: int) -> WeightedPrediction:
    """Compute the top levels' adjustment to each subtree's prediction, indexed by its parent node's key."""

    def summarise_subtrees(ngrams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(vars(_weight_subtrees(ngrams, depth, bit)[1])) for bit in range(8)
        )

    roots = subtrees.applyInArrow(
        summarise_subtrees, "keys long, zeros double, ones double, log_below double"
    )
    sums = roots.groupBy("keys").sum("zeros", "ones", "log_below").toArrow()
    node_counts = NodeCounts(*(column.to_numpy() for column in sums.columns))
    prediction, _ = weight_levels(node_counts, SUBTREE_DEPTH)
    intercepts, subtree_weights = np.zeros((2, 256**SUBTREE_DEPTH))
    intercepts[node_counts.keys], subtree_weights[node_counts.keys] = (
        prediction.fixed,
        prediction.passed,
    )
    return WeightedPrediction(intercepts, subtree_weights)


def _compute_code_lengths(
    subtrees: GroupedData, depth: int, top: WeightedPrediction
) -> DataFrame:
    """Compute the code length, in ``bits``, of each n-gram's predicted byte given its context."""

    def compute_bits(ngrams: pa.Table) -> pa.Table:
        keys = ngrams["key"].to_numpy()
        truncated_keys = keys >> 8 * (depth - SUBTREE_DEPTH + 2) << 8 | keys & 255
        bits = np.zeros(len(keys))
        for bit in range(8):
            parent_keys = NodeCounts.of_bit(
                truncated_keys, ngrams["learned"].to_numpy(), bit
            ).keys
            prob_one = (
                top.fixed[parent_keys]
                + top.passed[parent_keys]
                * _weight_subtrees(ngrams, depth, bit)[0].fixed
            )
            bits -= np.log2(np.where(keys >> bit & 1, prob_one, 1 - prob_one))
        return pa.table(
            {"key": keys, "occurrences": ngrams["occurrences"], "bits": bits}
        )

    return subtrees.applyInArrow(
        compute_bits, "key long, occurrences long, bits double"
    )
