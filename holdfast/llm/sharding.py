"""Partition documents into size-balanced shards that co-locate linked documents.

This is balanced label propagation (Ugander and Backstrom, 2013). Linked documents start in random shards
of equal size. Each pass proposes moving every linked document to the shard with most of its neighbours,
and approves moves subject to that shard's capacity. Unlinked documents can go in any shard, so they are
assigned last to balance the load.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col

from holdfast.functions.expressions import (
    explode_rows,
    with_columns,
    literals,
    aliased_columns,
)
from holdfast.llm.spread import create_local_table, with_exclusive_cumsum
from holdfast.operators.joins import salted_join
from holdfast.session import get_shuffle_partitions, spill
from holdfast.settings import SEED

# Moves are approved in groups keyed by source shard, target shard, gain class and hash bucket. Only the
# group totals, at most MAX_MOVE_GROUPS rows, are collected to the driver.
MOVE_GROUP_KEYS = ("shard", "target", "gain_class", "lot")
GAIN_CLASSES = 4
MAX_MOVE_GROUPS = 1 << 18
MAX_SHARDS = 256
# Propagation stops when the total gain of two consecutive passes is at most this fraction of the links.
TOLERANCE = 0.001

LINKED, LARGE, SMALL = range(3)


def link_exact_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Link each ``doc_id`` to the smallest id with the same ``column`` value; nulls never match."""
    non_null = df.selectExpr("doc_id", f"{column} AS value").dropna()
    duplicates = (
        non_null.groupBy("value")
        .agg(*aliased_columns(first="min(doc_id)", copies="count(*)"))
        .where("copies > 1")
    )
    joined = salted_join(non_null, duplicates, ["value"], "doc_id")
    return joined.where("doc_id <> first").selectExpr("first AS a", "doc_id AS b")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    max_passes: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Assign each ``doc_id``, weighted by ``size``, a ``shard`` and a contiguous 0-based ``slot`` in it.

    ``links`` are undirected pairs of ids ``a`` and ``b``. No move takes a shard above the mean size times
    ``1 + slack``, so a group too large for one shard stays split. The result does not depend on the
    partitioning of the input, and ties go to the lower shard id.

    A null or negative size counts as 0. Rows with a null id are dropped, and the rest are deduplicated by
    id, keeping the maximum size. Duplicate links count once; self-links and links to null or unknown ids
    have no effect. Other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    sizes = documents.where("doc_id IS NOT NULL").groupBy("doc_id")
    sizes = sizes.agg(*aliased_columns(size="greatest(bigint(max(size)), 0)"))
    edges = spill(_symmetrise_edges(links))
    # Collect the neighbours' salts so that the join for a high-degree document is spread across tasks.
    neighbour_salts = edges.groupBy(col("neighbour").alias("doc_id")).agg(
        *aliased_columns(salts="collect_set(salt)")
    )
    nodes = spill(sizes.join(neighbour_salts, "doc_id", "left"))
    total_size, mean_size = nodes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(avg(size), 0)"
    ).first()
    nodes = with_columns(
        nodes,
        tier=f"if(salts IS NOT NULL, {LINKED}, if(size > {mean_size}D, {LARGE}, {SMALL}))",
    )
    nodes = spill(
        with_exclusive_cumsum(nodes, "before", "size", ["tier"], f"{seed}, doc_id")
    )
    tier_sizes = defaultdict(int, nodes.groupBy("tier").sum("size").collect())

    linked = _split_by_size(
        nodes.where(f"tier = {LINKED}"), tier_sizes[LINKED], [1.0] * num_shards
    )
    assigned = _propagate_labels(
        linked,
        edges,
        num_shards,
        total_size / num_shards * (1 + slack),
        max_passes,
        seed,
    )
    # Assign small documents last, so that final shard sizes differ by at most a small document's size.
    for tier, remaining_size in (
        (LARGE, tier_sizes[LARGE] + tier_sizes[SMALL]),
        (SMALL, tier_sizes[SMALL]),
    ):
        quotas = _compute_shard_quotas(_loads(assigned, num_shards), remaining_size)
        assigned = assigned.unionByName(
            _split_by_size(nodes.where(f"tier = {tier}"), tier_sizes[tier], quotas)
        )
    return with_exclusive_cumsum(
        assigned.drop("salts"), "slot", "1L", ["shard"], f"doc_id, {seed}"
    )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    directions = [{"doc_id": "a", "neighbour": "b"}, {"doc_id": "b", "neighbour": "a"}]
    edges = links.where("a <> b").selectExpr(explode_rows(directions)).distinct()
    return with_columns(
        edges, salt=f"pmod(hash(doc_id), {get_shuffle_partitions(links.sparkSession)})"
    )


def _split_by_size(
    nodes: DataFrame, total_size: int, weights: Sequence[float]
) -> DataFrame:
    """Range-partition documents by cumulative size into shards proportional to ``weights``."""
    scale = total_size / (sum(weights) or 1)
    bounds = [scale * cum_weight for cum_weight in accumulate(weights)][:-1] + [
        float("inf")
    ]
    shard_expr = (
        f"size(filter(array({literals(bounds)}), bound -> bound <= before + size / 2))"
    )
    return nodes.selectExpr("doc_id", "size", "salts", f"{shard_expr} AS shard")


def _loads(assigned: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(assigned.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _compute_shard_quotas(loads: Sequence[int], remaining_size: int) -> list[float]:
    """Allocate ``remaining_size`` by water-filling: raise the least loaded shards to an equal load."""
    target_load = min(
        (remaining_size + cum_load) / count
        for count, cum_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(0.0, target_load - load) for load in loads]


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_passes: int,
    seed: int,
) -> DataFrame:
    spark = nodes.sparkSession
    num_buckets = MAX_MOVE_GROUPS // (num_shards * num_shards * GAIN_CLASSES)
    gain_threshold = TOLERANCE * edges.count() / 2
    loads, gains = _loads(nodes, num_shards), []
    for iteration in range(max_passes):
        proposals = with_columns(
            nodes.join(
                _propose_moves(nodes, edges, towards_smaller_ids=iteration % 2 == 0),
                "doc_id",
                "left",
            ),
            gain_class=f"least(int(log2(gain)), {GAIN_CLASSES - 1})",
            lot=f"pmod(hash({seed}, {iteration}, doc_id), {num_buckets})",
        )
        proposals = spill(proposals)
        move_groups = (
            proposals.where("gain > 0")
            .groupBy(*MOVE_GROUP_KEYS)
            .agg(*aliased_columns(size="sum(size)", gain="sum(gain)"))
        )
        approved = approve_moves(move_groups.collect(), loads, capacity)
        moves = with_columns(
            create_local_table(
                spark,
                [group[: len(MOVE_GROUP_KEYS)] for group in approved],
                MOVE_GROUP_KEYS,
            ),
            granted="true",
        )
        nodes = proposals.join(
            broadcast(moves), list(MOVE_GROUP_KEYS), "left"
        ).selectExpr(
            "doc_id",
            "size",
            "salts",
            "if(granted AND gain > 0, target, shard) AS shard",
        )
        gains.append(sum(group.gain for group in approved))
        if len(gains) > 1 and sum(gains[-2:]) <= gain_threshold:
            break
    return nodes


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, towards_smaller_ids: bool
) -> DataFrame:
    """Return each document's best ``target`` shard and the net ``gain`` in co-located neighbours.

    Only shards containing a neighbour with a smaller id (or a larger id, on alternate passes) qualify.
    Otherwise two linked documents would swap shards indefinitely.
    """
    neighbour_shards = nodes.selectExpr(
        "doc_id AS neighbour", "shard", "explode(salts) AS salt"
    )
    is_eligible = "neighbour < doc_id" if towards_smaller_ids else "neighbour > doc_id"
    votes = edges.join(neighbour_shards, ["neighbour", "salt"])
    votes = votes.selectExpr(
        "doc_id", "shard", "1 AS votes", f"{is_eligible} AS draws", "false AS home"
    )
    current_shards = nodes.selectExpr(
        "doc_id", "shard", "0 AS votes", "false AS draws", "true AS home"
    )
    vote_counts = votes.unionByName(current_shards).groupBy("doc_id", "shard")
    vote_counts = vote_counts.agg(
        *aliased_columns(
            votes="sum(votes)", draws="bool_or(draws)", home="bool_or(home)"
        )
    )
    return vote_counts.groupBy("doc_id").agg(
        *aliased_columns(
            target=f"max_by(shard, votes * {MAX_SHARDS} - shard) FILTER (WHERE draws)",
            gain="max(votes) FILTER (WHERE draws) - max(votes) FILTER (WHERE home)",
        )
    )


def approve_moves(
    move_groups: Sequence[Row], loads: list[int], capacity: float
) -> list[Row]:
    """Return the approved move groups and update ``loads`` in place.

    All moves are approved initially, so that full shards can swap documents. Each overloaded shard then
    rejects the incoming groups with the lowest gain per unit size, which may overload their source shards.
    """
    limits = [max(capacity, load) for load in loads]
    incoming = defaultdict(list)
    for group in sorted(
        move_groups, key=lambda group: (group.size / group.gain, group)
    ):
        incoming[group.target].append(group)
        loads[group.target] += group.size
        loads[group.shard] -= group.size
    unchecked = list(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        while loads[shard] > limits[shard]:
            group = incoming[shard].pop()
            loads[shard] -= group.size
            loads[group.shard] += group.size
            unchecked.append(group.shard)
    return [group for groups in incoming.values() for group in groups]
