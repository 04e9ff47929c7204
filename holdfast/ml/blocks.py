"""Training data stored on the executors as NumPy blocks, for iterative learners.

Passes run on an RDD to avoid repeating query planning and code generation for each of hundreds of passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from holdfast.functions.expressions import explode_rows, with_columns, aliased_columns
from holdfast.ml.dataset import TrainingRows
from holdfast.ml.trees import TrainingBlock
from holdfast.operators.ordered import with_running_totals

# Maximum rows packed into one binary value, which the JVM copies several times in transit.
PACKED_ROWS = 1000

# Maps each held-out fold to the inclusive upper edges of each feature's bins.
BinEdges = Mapping[int, Sequence[np.ndarray]]


def compute_bin_edges(
    training: TrainingRows, folds: Sequence[int], max_bins: int
) -> BinEdges:
    """Fit up to ``max_bins`` bins per feature, excluding each fold, from distinct values or exact quantiles."""
    if not 2 <= max_bins <= 256:
        raise ValueError("bins must be from 2 to 256")
    ranked = training.shared(
        ("ranks", *folds), lambda: _rank_feature_values(training, folds)
    )
    is_bin_edge = f"weight_so_far * {max_bins} div weight_total > (weight_so_far - weight) * {max_bins} div weight_total"
    edges_df = ranked.where(f"kinds_total <= {max_bins} OR {is_bin_edge}").select(
        "fold", "feature", "value"
    )
    edges = defaultdict(list)
    for row in training.shared(("edges", max_bins, *folds), edges_df.collect):
        edges[row.fold, row.feature].append(row.value)
    feature_indices = range(training.width)
    return {
        fold: [
            np.array([*sorted(edges[fold, i])[:-1], np.inf]) for i in feature_indices
        ]
        for fold in folds
    }


def _rank_feature_values(training: TrainingRows, folds: Sequence[int]) -> DataFrame:
    """Return each feature's distinct values outside each fold, with cumulative row and distinct counts."""
    values = training.rows.selectExpr(
        "fold", "posexplode(features) AS (feature, value)"
    )
    count_exprs = {
        f"outside_{i}": f"count_if(NOT fold <=> {fold})" for i, fold in enumerate(folds)
    }
    counts = values.groupBy("feature", "value").agg(*aliased_columns(**count_exprs))
    unpivot_expr = explode_rows(
        {"fold": str(fold), "weight": name} for fold, name in zip(folds, count_exprs)
    )
    counts = with_columns(
        counts.selectExpr("feature", "value", unpivot_expr).where("weight > 0"),
        kinds="1",
    )
    return with_running_totals(
        counts, ["fold", "feature"], ["value"], "weight", "kinds"
    )


def load_blocks(
    training: TrainingRows,
    folds: Sequence[int],
    edges: BinEdges | None,
    in_fold: bool = False,
) -> RDD:
    """Build one block per partition and fold from the rows outside the fold, or inside it if ``in_fold``.

    Packing and binning by optional ``edges`` run batch by batch, so only the final block is partition-sized.
    """
    num_features = training.width

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PACKED_ROWS):
                chunk = batch.slice(start, PACKED_ROWS)
                arrays = dict(
                    zip(chunk.column_names, chunk.columns),
                    inputs=chunk["inputs"].flatten(),
                )
                yield pa.record_batch(
                    {
                        name: [array.to_numpy().tobytes()]
                        for name, array in arrays.items()
                    }
                )

    def unpack_row(row: Row) -> dict[int, TrainingBlock]:
        labels = np.frombuffer(row.labels, np.int8)
        blocks = {}
        for fold in folds:
            inputs = np.frombuffer(row.inputs).reshape(-1, num_features)
            if edges:
                binned = [np.searchsorted(*pair) for pair in zip(edges[fold], inputs.T)]
                inputs = np.column_stack(binned).astype(np.uint8)
            block = TrainingBlock(
                inputs,
                labels,
                np.frombuffer(row.lots, np.uint64),
                np.zeros(len(labels)),
            )
            blocks[fold] = block.take(
                (np.frombuffer(row.folds, np.int8) == fold) == in_fold
            )
        return blocks

    def build_partition_blocks(
        packed: Iterator[Row],
    ) -> Iterator[dict[int, TrainingBlock]]:
        if chunks := [*map(unpack_row, packed)]:
            yield {
                fold: TrainingBlock.joined(chunk.pop(fold) for chunk in chunks)
                for fold in [*chunks[0]]
            }

    df = training.rows.selectExpr(
        "features AS inputs",
        "tinyint(churn_label) AS labels",
        "xxhash64(unified_customer_id) AS lots",
        "tinyint(coalesce(fold, 0)) AS folds",
    )
    packed = df.mapInArrow(
        pack_batches, "inputs binary, labels binary, lots binary, folds binary"
    )
    return packed.rdd.mapPartitions(build_partition_blocks)
