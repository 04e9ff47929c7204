"""Count 64-bit keys extracted from a corpus, and sum lookup table values per document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from holdfast.llm.arrays import RaggedArray, split_batches
from holdfast.llm.corpus import text_bytes
from holdfast.llm.spread import spill_and_clean_shuffle
from holdfast.session import spill

# Extracts the signed 64-bit keys of each text in a UTF-8 column.
KeyExtractor = Callable[[pa.Array], RaggedArray]

# Number of partial counts a task buffers before merging and flushing them.
MAX_BUFFERED_COUNTS = 2_000_000
MAX_BROADCAST_KEYS = 1 << 20


def count_keys(documents: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` across all rows (``occurrences``) and in rows flagged ``learn`` (``learned``)."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        codes, keys = pd.factorize(table["key"].to_numpy())
        sums = {
            name: np.bincount(codes, table[name], len(keys))
            for name in ("occurrences", "learned")
        }
        return pa.record_batch(
            {
                "key": keys,
                **{name: total.astype(np.int64) for name, total in sums.items()},
            }
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            doc_keys = extract_keys(batch["text"])
            codes, keys = pd.factorize(doc_keys.values)
            train_codes = codes[
                doc_keys.spread(batch["learn"].to_numpy(zero_copy_only=False))
            ]
            counts = [
                np.bincount(subset, minlength=len(keys))
                for subset in (codes, train_codes)
            ]
            buffer.append(
                pa.record_batch([keys, *counts], ["key", "occurrences", "learned"])
            )
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    texts = documents.select(text_bytes(), "learn")
    partial_counts = texts.mapInArrow(
        count_partition, "key long, occurrences long, learned long"
    )
    totals = [F.sum(name).alias(name) for name in ("occurrences", "learned")]
    return spill_and_clean_shuffle(partial_counts.groupBy("key").agg(*totals))


def collect_most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the most ``occurrences``, using a histogram to avoid a sort."""
    bucket = expr("floor(8 * log2(occurrences))")
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, side="right"
    )
    return df.where(
        bucket.isin([bucket_id for bucket_id, _ in histogram[:cutoff]])
    ).toArrow()


def sum_over_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    columns: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Count the keys (``n_keys``) of each ``doc_id`` and sum the lookup table's ``columns`` over them.

    ``lookup_df`` must contain every ``key`` in the documents with its ``occurrences``. Up to
    ``max_broadcast_keys`` of the most frequent keys are broadcast for a map-side lookup. Only the rest
    are joined, which keeps the join small and free of hot keys. The limit does not affect the sums.
    """
    hot_keys = collect_most_frequent(
        lookup_df.select("key", "occurrences", *columns), max_broadcast_keys
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(
        hot_keys.drop_columns("occurrences")
    )

    def sum_hot_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_table.value["key"].to_numpy())
        # Missing keys get position -1, which selects the appended zero.
        values = {name: np.append(broadcast_table.value[name], 0.0) for name in columns}
        for batch in split_batches(batches):
            keys = extract_keys(batch["text"])
            positions = index.get_indexer(keys.values)
            sums = {name: keys.row_sums(values[name][positions]) for name in columns}
            rare_keys = keys.where(positions < 0).to_lists()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_keys": keys.lengths,
                    "rare": rare_keys,
                    **sums,
                }
            )

    schema = ", ".join(
        [
            "doc_id long, n_keys long, rare array<long>",
            *(f"{c} double" for c in columns),
        ]
    )
    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    partial_sums = spill(texts.mapInArrow(sum_hot_keys, schema))
    broadcast_table.unpersist()
    rare_df = partial_sums.selectExpr("doc_id", "explode(rare) AS key").join(
        lookup_df, "key"
    )
    combined_df = partial_sums.drop("rare").unionByName(
        rare_df.selectExpr("doc_id", "0L AS n_keys", *columns)
    )
    return combined_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_keys", *columns))
    )
