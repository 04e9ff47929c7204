"""Pack tokenised documents into few training sequences, splitting only those that are too long.

``tokenise_and_split`` tokenises, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` concatenates the token ids. Only the length histogram is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, crc32, expr

from holdfast.functions.expressions import aliased_columns
from holdfast.llm.arrays import RaggedArray, split_batches
from holdfast.llm.corpus import text_bytes
from holdfast.llm.patterns import SequenceLayout, plan_sequences
from holdfast.llm.spread import create_local_table, with_exclusive_cumsum
from holdfast.llm.tokens import ByteBpe
from holdfast.session import spill

SEQUENCE_LENGTH = 2048
# BPE merges run once per distinct word in a batch, so larger batches save work but use more memory.
BATCH_BYTES = 4 << 20
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
)


def tokenise_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first piece can be shorter than ``capacity``.

    A null text is treated as empty and yields only ``eos_id``. Rows with a null id are kept, as are
    duplicates, because a mixture repeats documents on purpose. Other columns are ignored. The tokenizer
    file is read on the driver.
    """
    tokenizer = ByteBpe.from_file(tokenizer_path)

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            tokens = tokenizer.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id)
            doc_lengths = tokens.lengths + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(tokens)), piece_counts)
            piece_index = (
                np.arange(len(doc_index))
                - (np.cumsum(piece_counts) - piece_counts)[doc_index]
            )
            ends = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": RaggedArray.of_lengths(
                        ids.astype("<u4", copy=False), ends - starts
                    ).to_bytes(),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    return texts.mapInArrow(
        tokenise_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are assigned
    in a deterministic pseudorandom order, so the result does not depend on the partitioning. Duplicate rows
    each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced and all others are
    preserved. Empty input returns an empty result.
    """
    pieces = spill(pieces.drop("sequence_id", "offset"))
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = create_local_table(
        pieces.sparkSession,
        [*_iter_slots(plan_sequences(histogram, capacity))],
        SLOT_COLUMNS,
    )
    rows = pieces.selectExpr("length", "struct(*) AS row")
    ranked = with_exclusive_cumsum(
        rows, "rank", "1L", ["length"], "row.doc_id, row.piece"
    )
    assigned = ranked.join(broadcast(slots), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def build_packing_manifest(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the packed pieces of ``documents``, with token ids replaced by the checksum ``ids_crc32``."""
    pieces = tokenise_and_split(documents, tokenizer_path, eos_id, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    aggregations = aliased_columns(
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(*aggregations)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _iter_slots(layouts: Iterable[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield ``SLOT_COLUMNS`` rows that map rank ranges of each piece length to sequences and offsets."""
    ranks, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, count in layout.runs:
            yield length, ranks[length], ranks[
                length
            ] + count * layout.repeats, sequence_id, offset, count
            ranks[length] += count * layout.repeats
            offset += count * length
        sequence_id += layout.repeats
