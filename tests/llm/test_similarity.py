"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import shingles, similarity
from holdfast.llm.arrays import RaggedArray
from holdfast.llm.queries import near_duplicate_groups
from holdfast.llm.signature_tree import SimilaritySearch
from holdfast.llm.similarity import JaccardJoin, drop_near_duplicates
from holdfast.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, index_by_key, run_sql
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    create_df,
    generate_words,
    shingles_of,
)


def build_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus of exact duplicates and near duplicates on both sides of the similarity threshold.

    Also includes a chain of overlapping texts and texts that share only one passage.
    """
    rng = random.Random(1)
    base_words = generate_words(rng, 150)
    chain_words = generate_words(rng, 400)
    shared_passage = generate_words(rng, 80)
    texts = [base_words] * 20 + [
        replace_random_words(rng, base_words, rng.randint(1, 7)) for _ in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [
        shared_passage + generate_words(rng, rng.randint(3, 40)) for _ in range(60)
    ]
    texts += [[rng.choice("ab") for _ in range(rng.randint(1, 30))] for _ in range(80)]
    texts += [generate_words(rng, 60) for _ in range(20)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b): len(x & y)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= percent * len(x | y)
    }


def brute_force_components(sets, percent):
    labels = list(range(len(sets)))
    for a, b in brute_force_similar_pairs(sets, percent):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "width, percent, tree_load", [(5, 75, 700), (3, 50, similarity.TREE_LOAD)]
)
def test_links_and_components_match_brute_force(
    spark, cluster_plans, monkeypatch, width, percent, tree_load
):
    monkeypatch.setattr(similarity, "TREE_LOAD", tree_load)
    monkeypatch.setattr(similarity, "GUESTS_PER_HOST", 4)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 200)
    texts = build_near_duplicate_corpus()
    shingle_sets = [shingles_of(text, width) for text in texts]
    join = JaccardJoin.of(documents(spark, texts), width, percent)

    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    expected = zip(
        range(len(shingle_sets)),
        map(len, shingle_sets),
        brute_force_components(shingle_sets, percent),
        class_ids,
    )
    assert sorted(join.components().collect()) == list(expected)

    links = index_by_key(join.links(), "a", "b")
    expected_links = {
        pair: n
        for pair, n in brute_force_similar_pairs(shingle_sets, percent).items()
        if {*pair} <= {*class_ids}
    }
    assert {pair: row["intersection"] for pair, row in links.items()} == expected_links
    assert all(
        row["jaccard"] == row["intersection"] / len(shingle_sets[a] | shingle_sets[b])
        for (a, b), row in links.items()
    )


def test_links_are_counted_between_documents_not_equivalence_classes(spark):
    words = [f"w{i}" for i in range(130)]
    first, middle, last = (
        " ".join(words[start : start + 104]) for start in (0, 13, 26)
    )
    counts_df = JaccardJoin.of(
        documents(spark, [first, first, first, middle, last, None, None])
    ).link_counts()
    assert [row.n_links for row in sorted(counts_df.collect())] == [3, 3, 3, 4, 1, 0, 0]


def test_deduplication_keeps_one_full_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:79], words[-78:])
    )
    rows = [
        (5, full_text, "aa", "s"),
        (5, full_text, "aa", "s"),
        (7, at_threshold),
        (9, below_threshold),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [*rows, (1, None), (2, None), (3, "first"), (3, "second")])
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, "second", None, None),
        (5, full_text, "aa", "s"),
        (9, below_threshold, None, None),
    ]


def test_near_duplicate_groups_match_sql_definition(spark, sample_dir):
    expected = run_sql(
        load_sql_definition("near_duplicate_groups"), sample_dir, ["documents"]
    )
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(documents(spark, [])).components().collect() == []


def build_traversal(sets, *tree_sizes) -> SimilaritySearch:
    sizes = np.array([*map(len, sets)])
    return SimilaritySearch(
        RaggedArray.of_lengths(
            np.concatenate([[*elements] for elements in sets]), sizes
        ),
        sizes,
        tree_sizes,
        75,
    )


def test_two_tree_traversal_returns_only_cross_tree_links():
    rng = random.Random(2)
    sets = [frozenset(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    actual = {
        (a, b): n
        for batch in build_traversal(sets, 20, 130).links()
        for a, b, n in zip(*batch)
    }
    assert actual == {
        (a, b): n
        for (a, b), n in brute_force_similar_pairs(sets, 75).items()
        if a < 20 <= b
    }


def test_dissimilar_sets_are_pruned_early():
    sets = [frozenset(range(100 * (i // 2), 100 * (i // 2) + 40)) for i in range(1000)]
    search = build_traversal(sets, 1000)
    assert search.components().tolist() == [i // 2 * 2 for i in range(1000)]
    assert search.compared < 0.02 * 1000 * 999 / 2


def test_near_duplicates_are_clustered_without_comparing_all_pairs():
    sets = [frozenset(range(200)) - {i % 200, i * 7 % 199} for i in range(1000)]
    search = build_traversal(sets, 1000)
    assert not search.components().any()
    assert search.compared < 0.1 * 1000 * 999 / 2
