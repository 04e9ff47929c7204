"""Forests that are too large for the driver, stored as a table with one row per tree.

Scoring is divided into tiles, each pairing a batch of rows with a batch of trees. Votes are fixed-point
integers, so probabilities do not depend on how the work is partitioned.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import with_columns, literals, aliased_columns
from holdfast.ml.trees import EPSILON, Tree, traverse_tree
from holdfast.session import spill

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum and minimum rows per tile. The minimum only limits splitting done to keep all cores busy.
TILE_ROWS, LEAST_TILE_ROWS = 200_000, 2_000
TILE_NODES = 2_000_000
# Approximate size of one row's features, measured in tree nodes.
NODES_PER_ROW = 12
# The arrays that describe a tree's nodes, and their storage dtypes.
NODE_ARRAYS = {"feature": "<i4", "threshold": "<f8", "left": "<i4", "share": "<f8"}
TREE_SCHEMA = "number int, nodes int, levels int, gains array<double>, " + ", ".join(
    f"{name} binary" for name in NODE_ARRAYS
)


def compute_node_probabilities(tree: Tree) -> np.ndarray:
    """Compute the class-weighted churn probability of each node."""
    _, retained, churned = tree.sums.T
    return churned / np.maximum(retained + churned, EPSILON)


def get_vote_scale(trees: int) -> int:
    """Return the fixed-point scale for votes, as large as an int64 sum over ``trees`` trees safely allows."""
    return 2 ** (62 - trees.bit_length())


def to_fixed_point_votes(probabilities: np.ndarray, trees: int) -> np.ndarray:
    return np.rint(probabilities * get_vote_scale(trees)).astype(np.int64)


def tiling(rows: int, num_nodes: int, num_cores: int) -> tuple[int, int]:
    """Choose the number of row batches and tree batches, minimising tile count and then shuffle size.

    The trees are replicated for each row batch, and the rows for each tree batch.
    """
    min_row_batches = max(1, math.ceil(rows / TILE_ROWS))
    min_tree_batches = math.ceil(num_nodes / TILE_NODES)
    min_tiles = max(min_row_batches, min(num_cores, rows // LEAST_TILE_ROWS))
    shapes = [
        (n, max(min_tree_batches, math.ceil(min_tiles / n)))
        for n in range(min_row_batches, min_tiles + 1)
    ]
    return min(
        shapes,
        key=lambda shape: (
            math.prod(shape),
            shape[0] * num_nodes + shape[1] * rows * NODES_PER_ROW,
        ),
    )


def write_trees(spark: SparkSession, trees: RDD, width: int, folder: str) -> None:
    """Write (tree id, tree) pairs to Parquet for :meth:`LargeForest.load`."""

    def serialize_tree(pair: tuple[int, Tree]) -> tuple:
        tree_id, tree = pair
        gains = np.bincount(np.maximum(tree.feature, 0), tree.gain, width)
        arrays = (
            tree.feature,
            tree.threshold,
            tree.left,
            compute_node_probabilities(tree),
        )
        buffers = (
            array.astype(dtype).tobytes()
            for array, dtype in zip(arrays, NODE_ARRAYS.values())
        )
        return tree_id, len(tree.ids), int(tree.depth[-1]), gains.tolist(), *buffers

    spark.createDataFrame(
        trees.map(serialize_tree), TREE_SCHEMA, verifySchema=False
    ).write.parquet(folder)


@dataclass(frozen=True)
class LargeForest:
    """A fitted forest stored as a table. Predicts the mean of its trees' class-weighted leaf churn probabilities."""

    table: DataFrame
    #: The number of nodes in each tree.
    sizes: Sequence[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, count: int) -> LargeForest:
        trees_df = spark.read.schema(TREE_SCHEMA).parquet(folder)
        node_counts = [
            num_nodes
            for _, num_nodes in sorted(trees_df.select("number", "nodes").collect())
        ]
        if len(node_counts) != count:
            raise ValueError(f"it has {len(node_counts)} of {count} trees")
        return cls(trees_df, node_counts)

    def save(self, folder: str) -> None:
        self.table.write.parquet(folder)

    def score(self, rows: DataFrame, name: str = "churn_probability") -> DataFrame:
        """Add the churn probability predicted from the ``features`` column. Eagerly materialises ``rows``."""
        num_trees = len(self.sizes)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism

        def compute_votes(row_batch: pa.Table, trees: pa.Table) -> pa.Table:
            votes = np.zeros(len(row_batch), np.int64)
            if len(row_batch):
                features = (
                    row_batch["features"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .reshape(len(row_batch), -1)
                )
                for tree_index, depth in enumerate(trees["levels"].to_pylist()):
                    buffers = (
                        trees[column][tree_index].as_buffer() for column in NODE_ARRAYS
                    )
                    *splits, probabilities = map(
                        np.copy, map(np.frombuffer, buffers, NODE_ARRAYS.values())
                    )
                    votes += to_fixed_point_votes(probabilities, num_trees)[
                        traverse_tree(features, *splits, depth)
                    ]
            return pa.table({"_row": row_batch["_row"], "_votes": votes})

        rows = spill(with_columns(rows, _row="monotonically_increasing_id()"))
        num_row_batches, num_tree_batches = tiling(
            rows.count(), sum(self.sizes), num_cores
        )
        batch_ids = (
            (np.cumsum(self.sizes) - self.sizes) * num_tree_batches // sum(self.sizes)
        ).tolist()
        num_tiles = num_row_batches * num_tree_batches
        first_tile = f"{num_row_batches} * array({literals(batch_ids)})[number]"
        replicated_rows_df = rows.selectExpr(
            f"explode(sequence(int(pmod(_row, {num_row_batches})), {num_tiles - 1}, {num_row_batches})) AS tile",
            "_row",
            "CAST(features AS array<double>) AS features",
        )
        replicated_trees_df = self.table.selectExpr(
            f"explode(sequence({first_tile}, {first_tile} + {num_row_batches - 1})) AS tile",
            "levels",
            *NODE_ARRAYS,
        )
        # Tiles are compute-heavy for their size, so give each its own task. Hash partitioning would combine some.
        tiled_dfs = replicated_rows_df, replicated_trees_df
        rows_by_tile, trees_by_tile = (
            df.repartitionById(num_tiles, "tile").groupBy("tile") for df in tiled_dfs
        )
        votes_df = rows_by_tile.cogroup(trees_by_tile).applyInArrow(
            compute_votes, "_row bigint, _votes bigint"
        )
        scored_df = rows.join(
            votes_df.groupBy("_row").agg(*aliased_columns(_votes="sum(_votes)")), "_row"
        )
        return with_columns(
            scored_df, **{name: f"_votes / {num_trees * get_vote_scale(num_trees)}L"}
        ).drop("_row", "_votes")

    def importances(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, averaged over trees with at least one split."""
        gains = np.array(
            [gain for _, gain in sorted(self.table.select("number", "gains").collect())]
        )
        tree_importances = [gain / gain.sum() for gain in gains if gain.sum() > 0]
        return (
            np.mean(tree_importances, axis=0)
            if tree_importances
            else np.zeros(gains.shape[1])
        )
