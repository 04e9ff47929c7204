"""Tests that sharding produces balanced shards, contiguous slots and few cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Row

from holdfast.llm.queries import document_shards
from holdfast.llm.sharding import assign_shards, approve_moves
from tests.comparison import index_by_key
from tests.llm.made_up_texts import create_df, with_conflicting_columns

SIZE_SCHEMA = pa.schema({"doc_id": pa.int64(), "size": pa.int64()})
LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def run_shard_assignment(spark, sizes, links, num_shards, **options) -> dict[int, dict]:
    sizes_df = with_conflicting_columns(create_df(spark, sizes, SIZE_SCHEMA))
    return index_by_key(
        assign_shards(
            sizes_df, create_df(spark, links, LINK_SCHEMA), num_shards, **options
        ),
        "doc_id",
    )


def get_shard_sizes(assignments: dict[int, dict]) -> list[int]:
    """Return the total size of each shard after asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in assignments.values():
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == [*range(len(rows))]
        for rows in rows_by_shard.values()
    )
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in sorted(rows_by_shard)
    ]


def test_document_shards_balance_bytes_and_colocate_duplicates(
    spark, sample_dir, corpus
):
    assignments = index_by_key(document_shards(spark, sample_dir), "doc_id")
    shards_by_text = defaultdict(set)
    assert assignments.keys() == corpus.keys()
    for doc_id, row in assignments.items():
        text = corpus[doc_id]["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 8,
            zlib.crc32(text),
            "bytes",
        )
        shards_by_text[text].add(row["shard"])
    shard_sizes = get_shard_sizes(assignments)
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) <= 2 * sum(
        shard_sizes
    ) / len(assignments)
    assert len(shards_by_text) < len(assignments) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_communities_are_colocated_even_when_all_shards_are_full(spark):
    rng = random.Random(1)
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(5)
    ]
    assignments = run_shard_assignment(
        spark, [(node, 1) for node in range(400)], links, 4, slack=0.05, max_passes=5
    )
    assert max(get_shard_sizes(assignments)) <= 105
    assert sum(
        assignments[a]["shard"] != assignments[b]["shard"] for a, b in links
    ) < 0.2 * len(links)


def test_oversized_component_fills_one_shard_and_remains_split(spark, cluster_plans):
    assignments = run_shard_assignment(
        spark, [(node, 5) for node in range(600)], [(0, node) for node in range(200)], 6
    )
    assert get_shard_sizes(assignments) == [500] * 6
    assert (
        max(Counter(assignments[node]["shard"] for node in range(200)).values()) >= 98
    )


def test_handles_duplicate_invalid_and_empty_input(spark):
    sizes = [(1, 4), (1, 4), (1, 2), (2, None), (3, -5), (None, 9), (4, 4)]
    assignments = run_shard_assignment(
        spark, sizes, [(1, 1), (1, None), (1, 99), (2, 3), (3, 2), (2, 3)], 2
    )
    assert {doc_id: row["size"] for doc_id, row in assignments.items()} == {
        1: 4,
        2: 0,
        3: 0,
        4: 4,
    }
    assert (
        get_shard_sizes(assignments) == [4, 4]
        and assignments[2]["shard"] == assignments[3]["shard"]
    )
    assert run_shard_assignment(spark, [], [], 3) == {}


def test_full_shards_allow_swaps_but_reject_moves_over_capacity():
    forward_move, reverse_move = (
        Row(shard=a, target=b, size=10, gain=3) for a, b in ((0, 1), (1, 0))
    )
    excess_move = Row(shard=2, target=1, size=10, gain=1)
    loads = [50, 50, 50]
    assert (
        sorted(approve_moves([forward_move, reverse_move, excess_move], loads, 50))
        == [forward_move, reverse_move]
        and loads == [50] * 3
    )
