"""Tests for parity with the reference tokenizer, packing plan bounds and packing round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from holdfast.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    build_packing_manifest,
    pack_pieces,
)
from holdfast.llm.patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_sequences,
)
from holdfast.llm.queries import packed_sequences
from holdfast.llm.settings import tokenizer_path
from holdfast.llm.tokens import ByteBpe
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab'sSt1 \n\t\r\x7f\xa0\x85é漢😀!.",
    "  ",
    "'ll",
    "<|endoftext|>",
    "\x7f \x7f",
]
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_path())


@deterministic_settings
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_tokenizer(vocabulary, ids_of, texts):
    assert [
        ids.tolist() for ids in vocabulary.encode(pa.array(texts, pa.binary()))
    ] == [*map(ids_of, texts)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteBpe.from_file(tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"))


@deterministic_settings
@given(strategies.integers(1, 70), strategies.data())
def test_plan_covers_length_histogram_exactly(capacity, data):
    histogram = data.draw(
        strategies.dictionaries(
            strategies.integers(1, capacity), strategies.integers(1, 10**9)
        )
    )
    planned_counts = Counter()
    for layout in plan_sequences(histogram, capacity, resolution=16):
        assert (
            layout.repeats > 0
            and 0 < sum(length * count for length, count in layout.runs) <= capacity
        )
        for length, count in layout.runs:
            planned_counts[length] += count * layout.repeats
    assert planned_counts == histogram


def test_fit_repeats_finds_least_squares_optimum():
    patterns = enumerate_full_patterns(24, 3)
    demand = np.random.default_rng(1).integers(0, 500, 24)
    repeats = fit_repeats(patterns, demand)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=24) for pattern in patterns]
    )
    neg_gradient = pattern_matrix @ (
        np.arange(24) * (demand - repeats @ pattern_matrix)
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = {40: 600, 30: 1200}
    assert sum(layout.repeats for layout in plan_sequences(histogram, 100)) == 600
    assert (
        sum(layout.repeats for layout in best_fit_decreasing([], histogram, 100)) == 700
    )


def test_packs_sample_corpus_efficiently_and_contiguously(
    spark, sample_dir, corpus, ids_of
):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in sorted(packed_sequences(spark, sample_dir).collect()):
        by_document[row.doc_id].append(
            (row.piece, row.start, row.length, row.ids_crc32)
        )
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc_id, document in corpus.items():
        ids = np.array([*ids_of(document["text"]), 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        pieces = enumerate(zip(starts, np.split(ids, starts[1:])))
        assert by_document[doc_id] == [
            (n, start, len(part), zlib.crc32(part)) for n, (start, part) in pieces
        ]
    total_tokens = 0
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets] == [0, *np.cumsum(lengths[:-1])] and sum(lengths) <= 2048
        total_tokens += sum(lengths)
    assert len(by_sequence) <= 1.005 * math.ceil(total_tokens / 2048)


def test_edge_case_and_duplicate_rows_round_trip(spark, ids_of, cluster_plans):
    rng = random.Random(1)
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [" ".join(generate_words(rng, rng.randint(1, 60))) for _ in range(60)]
        )
    ]
    rows += [rows[4], rows[4], (None, "no id")]
    pieces_df = tokenise_and_split(
        with_conflicting_columns(create_df(spark, rows)),
        tokenizer_path(),
        0,
        capacity=64,
    )
    actual, expected = Counter(), Counter()
    for sequence in assemble_sequences(
        pack_pieces(with_conflicting_columns(pieces_df), capacity=64)
    ).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        assert len(sequence.ids) <= 4 * 64
        actual.update(
            (doc_id, *part.tolist()) for doc_id, part in zip(sequence.doc_ids, parts)
        )
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        expected.update(
            (doc_id, *ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        )
    assert actual == expected


def test_empty_input_produces_no_sequences(spark):
    assert (
        build_packing_manifest(documents(spark, []), tokenizer_path(), 0).collect()
        == []
    )
