"""Fitting a classifier on the hashed features of a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.expressions import with_columns, literals
from holdfast.llm.arrays import RaggedArray, split_batches
from holdfast.llm.corpus import text_bytes
from holdfast.llm.spread import create_local_table
from holdfast.operators.dedupe import first_per_key
from holdfast.session import spill
from holdfast.settings import SEED

# Turns a column of UTF-8 texts into each one's distinct feature buckets and their counts.
FeatureExtractor = Callable[[pa.Array], tuple[RaggedArray, np.ndarray]]
# The parameters of a fitted model, by name.
ModelParameters = dict[str, np.ndarray]

MAX_CLASSES = 256
# Learners work through a sample in blocks of so many documents, which keeps their work arrays small.
BLOCK_ROWS = 256


@dataclass(frozen=True)
class SampleLimits:
    """A sample has at most ``rows`` whole documents, with at most ``features`` non-zero features in all."""

    rows: int = 20_000
    features: int = 4_000_000


@dataclass(frozen=True)
class SampleBlock:
    """Some documents of a sample. ``labels`` are positions in its classes."""

    labels: np.ndarray
    buckets: RaggedArray
    counts: np.ndarray


@dataclass(frozen=True)
class Sample:
    """Documents in a random order, with the sorted ``classes`` and how many labelled rows each has in all."""

    classes: list
    class_sizes: np.ndarray
    blocks: list[SampleBlock]

    @property
    def labels(self) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, np.int64), *(block.labels for block in self.blocks)]
        )


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    features_of: FeatureExtractor,
    bound: SampleLimits,
    fit: Callable[[Sample], ModelParameters],
) -> ModelParameters:
    """Run ``fit`` in a task, on a sample of the documents that ``labels`` (``doc_id``, ``label``) names.

    Every class gives about as many rows as any other, or all that it has. They are chosen by a hash of
    the id, and only their ids are broadcast, so the corpus is not shuffled. Null labels are ignored, and
    a document with several counts with the least.
    """
    labels = labels.select("doc_id", "label").dropna()
    sizes = dict(
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = BytesIO()
        np.savez_compressed(
            archive,
            **fit(
                Sample([*sizes], np.array([*sizes.values()]), _build_blocks(batches))
            ),
        )
        yield pa.record_batch({"archive": [archive.getvalue()]})

    rows = _extract_features(documents, _choose(labels, sizes, bound.rows), features_of)
    weights = (
        rows.selectExpr("place", "size(buckets) AS features").toArrow().sort_by("place")
    )
    within = weights["place"].to_numpy()[
        np.cumsum(weights["features"].to_numpy()) <= bound.features
    ]
    if len(within):
        sample = (
            rows.where(f"place <= {within[-1]}")
            .coalesce(1)
            .sortWithinPartitions("place")
        )
        result = sample.mapInArrow(fitted, "archive binary").toArrow()
    else:
        result = next(fitted([]))
    return dict(np.load(BytesIO(result["archive"][0].as_py())))


def _choose(labels: DataFrame, sizes: dict, limit: int) -> DataFrame:
    """The rows that come first in a random order of their class: ``doc_id``, class number and ``place``."""
    first = []
    if sizes:
        numbered = with_columns(
            labels, label=f"int(array_position(array({literals(sizes)}), label)) - 1"
        )
        uniform = f"(xxhash64({SEED}, doc_id) / pow(2, 64) + 0.5)"
        ranked = with_columns(
            numbered, rank=f"{uniform} * array({literals(sizes.values())})[label]"
        )
        first = (
            ranked.where(f"rank <= {limit}")
            .orderBy("rank", "doc_id", "label")
            .limit(limit)
            .collect()
        )
    chosen = [(row.doc_id, row.label, place) for place, row in enumerate(first)]
    return create_local_table(labels.sparkSession, chosen, ("doc_id", "label", "place"))


def _extract_features(
    documents: DataFrame, chosen: DataFrame, features_of: FeatureExtractor
) -> DataFrame:
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            buckets, counts = features_of(batch["text"])
            for name, values in (("buckets", buckets.values), ("counts", counts)):
                batch = batch.append_column(
                    name,
                    RaggedArray(values.astype(np.int32), buckets.offsets).to_lists(),
                )
            yield batch.drop_columns("text")

    texts = documents.select("doc_id", text_bytes()).join(broadcast(chosen), "doc_id")
    texts = first_per_key(texts, ["doc_id"], "label, place, text DESC").select(
        "place", "label", "text"
    )
    return spill(
        texts.mapInArrow(
            describe, "place long, label long, buckets array<int>, counts array<int>"
        )
    )


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> list[SampleBlock]:
    blocks = []
    for batch in batches:
        for rows in (
            batch.slice(first, BLOCK_ROWS) for first in range(0, len(batch), BLOCK_ROWS)
        ):
            buckets = RaggedArray.of_lists(rows["buckets"])
            counts = RaggedArray.of_lists(rows["counts"])
            blocks.append(SampleBlock(rows["label"].to_numpy(), buckets, counts.values))
    return blocks
