"""Tests that token budgets match hand-computed values and that sampling fills them exactly."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest

from holdfast.llm.mixing import (
    MixtureConfig,
    allocate_leaf_budgets,
    mix_documents,
    select_mixture,
)
from holdfast.llm.queries import training_mixture
from holdfast.llm.settings import MIXTURE
from tests.llm.made_up_texts import create_df, with_conflicting_columns, tokenize_words

LEAF_SCHEMA = pa.schema(
    {
        "domain": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "tokens": pa.int64(),
    }
)
SOURCE_TOKEN_COUNTS = [
    ("web", "en", "big", 10_000),
    ("web", "en", "tiny", 20),
    ("web", "de", "forum", 10_000),
    ("books", "en", "novels", 300),
    ("books", "de", "poems", 10),
    ("spam", "en", "ads", 10_000),
]
WEIGHTS = {"domain": {"web": 3, "books": 1, "spam": 0}, "lang": {"en": 2}}


@pytest.mark.parametrize(
    "tokens, expected",
    [
        # Each shortfall is reallocated to a sibling, so the domain proportions are preserved.
        (1200, {"big": 560, "tiny": 40, "forum": 300, "novels": 280, "poems": 20}),
        # Books cannot fill its 1,000-token budget; the remaining 380 are split across web by its weights.
        (4000, {"big": 2213, "tiny": 40, "forum": 1127, "novels": 600, "poems": 20}),
        (
            10**9,
            {"big": 20_000, "tiny": 40, "forum": 20_000, "novels": 600, "poems": 20},
        ),
    ],
)
def test_reallocates_shortfalls_to_siblings_before_ancestors(spark, tokens, expected):
    budgets_df = allocate_leaf_budgets(
        create_df(spark, SOURCE_TOKEN_COUNTS, LEAF_SCHEMA),
        MixtureConfig(WEIGHTS, tokens=tokens, max_epochs=2),
    )
    assert dict(budgets_df.select("source", "budget").collect()) == expected | {
        "ads": 0
    }


def test_each_leaf_samples_full_epochs_then_a_seeded_partial_epoch(
    spark, cluster_plans
):
    rng = random.Random(1)
    rows = [
        (n, "word " * rng.randint(1, 40), "en", "hot" if n % 10 else "rare")
        for n in range(300)
    ]
    config = MixtureConfig(tokens=3000, max_epochs=5)
    samples = select_mixture(create_df(spark, rows), config).collect()

    for source in ("hot", "rare"):
        source_samples = [row for row in samples if row.source == source]
        assert sum(row.budgeted_tokens for row in source_samples) == 1500
        assert sum(row.budgeted_tokens < row.n_tokens for row in source_samples) <= 1
        epoch_counts = Counter(row.epoch for row in source_samples)
        assert all(
            epoch_counts[epoch] == sum(row[3] == source for row in rows)
            for epoch in range(max(epoch_counts))
        )
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    assert max(row.epoch for row in samples) >= 2

    assert sorted(
        select_mixture(create_df(spark, rows[::-1]).coalesce(1), config).collect()
    ) == sorted(samples)
    assert sorted(
        select_mixture(create_df(spark, rows), replace(config, seed=7)).collect()
    ) != sorted(samples)


def test_sample_corpus_mixture_matches_target_proportions(spark, sample_dir, corpus):
    tokens_by_domain = defaultdict(int)
    for row in training_mixture(spark, sample_dir).collect():
        assert (
            row.n_tokens == len(tokenize_words(corpus[row.doc_id]["text"]))
            and row.epoch < MIXTURE.max_epochs
        )
        tokens_by_domain[row.domain] += row.budgeted_tokens
    total_tokens = sum(len(tokenize_words(row["text"])) for row in corpus.values())
    assert sum(tokens_by_domain.values()) == total_tokens
    assert tokens_by_domain == pytest.approx(
        {
            domain: total_tokens * weight / 100
            for domain, weight in MIXTURE.weights["domain"].items()
        },
        abs=1,
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_mixing_preserves_columns_of_edge_case_rows(
    spark, monkeypatch, cluster_plans, broadcast_ids
):
    monkeypatch.setattr("holdfast.llm.corpus.MAX_BROADCAST_IDS", broadcast_ids)
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (2, None, "en", "s"),
        (3, " ", "en", "s"),
        (None, "c"),
    ]
    input_df = with_conflicting_columns(create_df(spark, rows))
    mixed_df = mix_documents(input_df, MixtureConfig(tokens=6))
    assert (
        mixed_df.columns == input_df.columns
        and mixed_df.collect() == input_df.where("doc_id = 1").take(1) * 3
    )
    assert mix_documents(create_df(spark, []), MIXTURE).collect() == []


def test_rejects_invalid_mixture_configs():
    for settings in (
        {"weights": {"topic": {}}},
        {"weights": {"lang": {"en": -1}}},
        {"tokens": -1},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**settings)
