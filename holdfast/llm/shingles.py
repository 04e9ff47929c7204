"""Sets of word shingles, and the part of each set that other documents hold too.

Shingles are told apart by 64-bit hashes. Most occur in one document only and can add to no overlap, so
one pass over all of them finds the shared ones, and the search for similar sets carries nothing else.
Postings cross the shuffle as packed arrays, about nine bytes each, and not as a row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import RaggedArray, splitmix64, split_batches, hash_words
from holdfast.llm.counts import collect_most_frequent
from holdfast.llm.spread import worker_idle_timeout, spill_and_clean_shuffle
from holdfast.session import spill

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
BATCH_BYTES = 4 << 20
POSTINGS_PER_SHARD = 1_500_000
# A shingle that so many documents of one batch hold is counted, to find the hot ones.
FREQUENT_SHINGLE_THRESHOLD = 3
MAX_HOT_SHINGLES = 1 << 20

SHINGLE_STATS_SCHEMA = "doc_id long, size long, digest binary, draw long, notable array<long>, repeats array<long>"
POSTINGS_SCHEMA = "shard long, doc_id binary, shingle binary"


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Each text's distinct shingles of ``width`` words, sorted; fewer words make one, none make none."""
    found = hash_words(texts)
    place = np.arange(len(found.values)) - found.spread(found.offsets[:-1])
    hashes = found.values.copy()
    for back in range(1, width):
        factor = pow(HASH_MULTIPLIER, back, 1 << 64)
        hashes[back:] += found.values[:-back] * factor * (place[back:] >= back)
    ends_shingle = place >= found.spread(np.minimum(found.lengths, width) - 1)
    return (
        RaggedArray(splitmix64(hashes).view(np.int64), found.offsets)
        .where(ends_shingle)
        .counted()[0]
    )


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Each ``doc_id`` with the ``size`` and a 128-bit ``digest`` of its set, and a hash ``draw`` of the id.

    The first row of each batch also lists the batch's ``notable`` shingles and their ``repeats``.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            shingles, repeats = np.unique(sets.values, return_counts=True)
            notable = repeats >= FREQUENT_SHINGLE_THRESHOLD
            on_first_row = np.append(0, np.full(len(sets), notable.sum()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.lengths,
                    "digest": [xxhash.xxh3_128_digest(members) for members in sets],
                    "draw": _hash_ids(batch["doc_id"].to_numpy()),
                    "notable": RaggedArray(shingles[notable], on_first_row).to_lists(),
                    "repeats": RaggedArray(repeats[notable], on_first_row).to_lists(),
                }
            )

    return spill(texts.mapInArrow(describe, SHINGLE_STATS_SCHEMA))


def find_shared_shingles(
    texts: DataFrame, census: DataFrame, wanted: DataFrame, width: int, percent: int
) -> DataFrame:
    """The ``wanted`` rows of the census whose sets are held by others to at least ``percent``.

    Returns ``doc_id``, ``size`` and ``shared``: the shingles that others hold too, rarest first. A hot
    shingle is known to be shared, so its postings are dealt by document and never meet in one task.
    """
    context = texts.sparkSession.sparkContext
    postings = census.selectExpr("coalesce(sum(size), 0)").first()[0]
    shards = max(context.defaultParallelism, math.ceil(postings / POSTINGS_PER_SHARD))
    hot = context.broadcast(_collect_hot_shingles(census))

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            ids = batch["doc_id"].to_numpy()
            is_hot = hot.value.index.get_indexer(sets.values) >= 0
            shard = np.where(is_hot, sets.spread(_hash_ids(ids)), sets.values) % shards
            yield _pack(shard, doc_id=sets.spread(ids), shingle=sets.values)

    def count_holders(cells: pa.Table) -> pa.Table:
        ids, shingles = _unpack(cells, "doc_id", "shingle")
        numbers, distinct = pd.factorize(shingles)
        # Any order serves as long as it is one order, so a hot shingle keeps its count from the census.
        counted = hot.value.reindex(distinct, fill_value=0).to_numpy()
        holders = np.where(counted > 0, counted, np.bincount(numbers))[numbers]
        ids, shingles, holders = (
            column[holders > 1] for column in (ids, shingles, holders)
        )
        return pa.table(
            _pack(
                _hash_ids(ids) % shards, doc_id=ids, shingle=shingles, holders=holders
            )
        )

    def gather(cells: pa.Table, owners: pa.Table) -> pa.Table:
        ids, shingles, holders = _unpack(cells, "doc_id", "shingle", "holders")
        owner = pd.Index(owners["doc_id"].to_numpy()).get_indexer(ids)
        shared = np.bincount(owner[owner >= 0], minlength=len(owners))
        can_link = 100 * shared >= percent * owners["size"].to_numpy()
        kept = np.flatnonzero(np.append(can_link, False)[owner])
        kept = kept[np.lexsort((shingles[kept], holders[kept], owner[kept]))]
        lists = RaggedArray.of_lengths(shingles[kept], shared[can_link]).to_lists()
        return (
            owners.select(["doc_id", "size"])
            .filter(can_link)
            .append_column("shared", lists)
        )

    by_shingle = texts.mapInArrow(post, POSTINGS_SCHEMA).groupBy("shard")
    by_owner = by_shingle.applyInArrow(
        count_holders, f"{POSTINGS_SCHEMA}, holders binary"
    ).groupBy("shard")
    owners = wanted.selectExpr(
        f"pmod(draw, {shards}) AS shard", "doc_id", "size"
    ).groupBy("shard")
    sets = by_owner.cogroup(owners).applyInArrow(
        gather, "doc_id long, size long, shared array<long>"
    )
    with worker_idle_timeout(texts.sparkSession):
        sets = spill_and_clean_shuffle(sets)
    hot.unpersist()
    return sets


def _collect_hot_shingles(census: DataFrame) -> pd.Series:
    repeats = census.selectExpr("inline(arrays_zip(notable, repeats))")
    counts = spill(
        repeats.groupBy("notable").agg(F.sum("repeats").alias("occurrences"))
    )
    hot = collect_most_frequent(counts, MAX_HOT_SHINGLES)
    return pd.Series(hot["occurrences"].to_numpy(), hot["notable"].to_numpy())


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return splitmix64(ids.view(np.uint64)).view(np.int64)


def _pack(shard: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per shard, with its part of each 64-bit column as bytes.

    Values are stored as differences, all lowest bytes first. Ids and counts then are mostly runs of zeros,
    which the shuffle compresses to next to nothing however many shards there are.
    """
    numbers, shards = pd.factorize(shard)
    # Narrow integers are sorted in linear time.
    order = np.argsort(numbers.astype(np.min_scalar_type(len(shards))), kind="stable")
    sizes, packed = np.bincount(numbers), {}
    for name, values in columns.items():
        steps = (
            np.diff(cell, prepend=0)
            for cell in RaggedArray.of_lengths(values[order], sizes)
        )
        packed[name] = pa.array(
            [cell.view(np.uint8).reshape(-1, 8).T.tobytes() for cell in steps],
            pa.binary(),
        )
    return pa.record_batch({"shard": shards, **packed})


def _unpack(cells: pa.Table, *names: str) -> list[np.ndarray]:
    def values(cell: bytes) -> np.ndarray:
        return (
            np.frombuffer(cell, np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view(np.int64)
            .cumsum()
        )

    return [
        np.concatenate([np.zeros(0, np.int64), *map(values, cells[name].to_pylist())])
        for name in names
    ]
