"""Class-balanced random forests and extremely randomised trees.

Trees are trained here because MLlib supports neither random thresholds nor a minimum row count to split,
and its bootstrap depends on partitioning. The executors write a small forest as an MLlib model, which
is scored, saved and loaded entirely in the JVM, and a large one as a table of trees.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import literal
from holdfast.ml.blocks import compute_bin_edges, load_blocks
from holdfast.ml.dataset import NO_FOLD, TrainingRows
from holdfast.ml.growing import DistributedTreeBuilder, TreeKey
from holdfast.ml.large_forests import (
    LargeForest,
    to_fixed_point_votes,
    compute_node_probabilities,
    get_vote_scale,
    write_trees,
)
from holdfast.ml.learner import Learner
from holdfast.ml.trees import (
    EPSILON,
    NO_SPLIT,
    ROW_DRAW,
    TrainingBlock,
    SplitCriterion,
    SplitStrategy,
    Tree,
    hash_to_uniform,
)
from holdfast.session import map_concurrently, new_scratch_dir, run_concurrently
from holdfast.sources import files

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# Approximate number of nodes per batch of trees when scoring held-out rows.
GROVE_NODES = 500_000
# MLlib keeps a forest on the driver, using several objects per node, and serialises it with every task.
MAX_MLLIB_NODES = 100_000
MLLIB_PACKAGE = "org.apache.spark.ml.classification"


@dataclass(frozen=True)
class BalancedGini(SplitCriterion):
    """Gini criterion with class ``weights``. Tracks distinct rows and retained and churned sample counts."""

    weights: tuple[float, float]
    bootstrap: bool

    def measures(self, block: TrainingBlock, number: int) -> np.ndarray:
        sample_counts = np.ones(len(block.labels))
        if self.bootstrap:
            sample_counts *= np.searchsorted(
                POISSON_CDF, hash_to_uniform(ROW_DRAW, number, block.lots)
            )
        return np.array(
            [
                sample_counts > 0,
                sample_counts * (1 - block.labels),
                sample_counts * block.labels,
            ]
        )

    def merit(self, sums: np.ndarray) -> np.ndarray:
        retained = sums[1] * self.weights[0]
        churned = sums[2] * self.weights[1]
        return -2 * retained * churned / np.maximum(retained + churned, EPSILON)

    def is_mixed(self, sums: np.ndarray) -> np.ndarray:
        return (sums[1] > 0) & (sums[2] > 0)


@dataclass(frozen=True)
class ForestModel:
    """A fitted MLlib forest. Predicts the mean of its trees' class-weighted leaf churn probabilities."""

    trees: RandomForestClassificationModel

    @classmethod
    def load(cls, folder: str) -> ForestModel:
        model = RandomForestClassificationModel.load(folder).setFeaturesCol("_vector")
        return cls(
            model.setProbabilityCol("_chances")
            .setPredictionCol("")
            .setRawPredictionCol("")
        )

    def save(self, folder: str) -> None:
        self.trees.save(folder)

    def score(self, rows: DataFrame, name: str = "churn_probability") -> DataFrame:
        """Add the churn probability predicted from the ``features`` column."""
        scored_df = self.trees.transform(
            rows.withColumn("_vector", array_to_vector("features"))
        )
        return scored_df.withColumn(name, vector_to_array("_chances")[1]).drop(
            "_vector", "_chances"
        )

    def importances(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, averaged over trees with at least one split."""
        return self.trees.featureImportances.toArray()


@dataclass(frozen=True)
class Forest(Learner):
    """A forest estimator and its hyperparameters. Each node considers ``sqrt(num_features)`` features.

    With ``bins`` set, it is a random forest: each tree trains on a bootstrap sample, and the candidate
    thresholds are the edges of that many quantile bins. With ``None``, the trees are extremely randomised
    (Geurts et al., 2006): they train on all rows, with one random candidate threshold per feature.
    """

    num_trees: int = 300
    max_depth: int = 15
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    bins: int | None = 32

    def fit(self, training: TrainingRows) -> ForestModel | LargeForest:
        spark = training.rows.sparkSession
        folder = new_scratch_dir(spark, "forest")
        with self.grown(training) as trees:
            trees.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if trees.map(lambda pair: len(pair[1].ids)).sum() > MAX_MLLIB_NODES:
                    write_trees(spark, trees, training.width, folder)
                    return LargeForest.load(spark, folder, self.num_trees)
                _write_as_mllib_model(
                    spark, trees, self.num_trees, training.width, folder
                )
                return ForestModel.load(folder)
            finally:
                trees.unpersist()

    @contextmanager
    def grown(
        self, training: TrainingRows, bin_edges: Sequence[np.ndarray] | None = None
    ) -> Iterator[RDD]:
        """Yield an RDD of (tree id, tree) pairs. Node sums hold the row count and weighted class counts.

        Pass ``bin_edges`` to reuse bin edges already computed for the training rows.
        """
        bin_edges = (
            bin_edges
            or self.bins
            and compute_bin_edges(training, [NO_FOLD], self.bins)[NO_FOLD]
        )
        edges_by_fold = bin_edges and {NO_FOLD: bin_edges}
        weights = training.class_weights
        limits = math.isqrt(training.width), self.min_split_rows, self.min_leaf_rows
        strategy = SplitStrategy(
            BalancedGini(weights, bootstrap=bool(self.bins)),
            self.max_depth,
            self.bins,
            *limits,
        )

        def unbin_and_reweight(pair: tuple[TreeKey, Tree]) -> tuple[int, Tree]:
            (_, tree_id), tree = pair
            return tree_id, replace(
                tree.unbinned(bin_edges) if bin_edges else tree,
                sums=tree.sums * (1, *weights),
            )

        blocks = load_blocks(training, [NO_FOLD], edges_by_fold).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            builder = DistributedTreeBuilder(
                blocks,
                strategy,
                {NO_FOLD: training.size},
                training.width,
                training.task_rows,
            )
            yield builder.grow(
                [(NO_FOLD, tree_id) for tree_id in range(self.num_trees)]
            ).map(unbin_and_reweight)
        finally:
            blocks.unpersist()

    def correct_by_fold(
        self, training: TrainingRows, folds: Sequence[int]
    ) -> list[int]:
        return [
            num_correct
            for (num_correct,) in count_correct_by_params(training, folds, [self])
        ]


def count_correct_by_params(
    training: TrainingRows, folds: Sequence[int], param_grid: Sequence[Forest]
) -> list[list[int]]:
    """Count correct out-of-fold predictions for each fold and parameter set.

    Parameter sets may differ in ``num_trees``, ``max_depth`` and ``min_split_rows``. No split depends on its
    descendants, so only the largest forest is trained and the others are derived by pruning. Trees score
    one block of held-out rows at a time on the executors, and only the votes are shuffled.
    """
    limits = [
        (params.num_trees, params.max_depth, params.min_split_rows)
        for params in param_grid
    ]
    tree_counts, depths, split_rows = zip(*limits)
    largest = replace(
        param_grid[0],
        num_trees=max(tree_counts),
        max_depth=max(depths),
        min_split_rows=min(split_rows),
    )
    prune_limits = set(zip(depths, split_rows))
    max_trees = largest.num_trees
    edges_by_fold = largest.bins and compute_bin_edges(training, folds, largest.bins)
    vote_thresholds = np.array(
        [[num_trees * get_vote_scale(max_trees) // 2] for num_trees in tree_counts]
    )

    def compute_votes(
        tile: tuple[tuple[int, TrainingBlock], Mapping[int, Tree]],
    ) -> tuple[int, np.ndarray]:
        """Sum a tree batch's votes per parameter set. The batch with tree 0 puts the labels in the last row."""
        (block_id, block), tree_batch = tile
        votes = np.zeros((len(limits) + 1, len(block.labels)), np.int64)
        votes[-1] = block.labels * (0 in tree_batch)
        for tree_id, tree in tree_batch.items():
            leaves, node_votes = tree.leaves(block.inputs), to_fixed_point_votes(
                compute_node_probabilities(tree), max_trees
            )
            pruned_votes = {
                limit: node_votes[tree.cut_at(*limit)][leaves] for limit in prune_limits
            }
            for param_votes, (num_trees, max_depth, min_split_rows) in zip(
                votes, limits
            ):
                if tree_id < num_trees:
                    param_votes += pruned_votes[max_depth, min_split_rows]
        return block_id, votes

    def merge_blocks(
        number: int, partition: Iterable[Mapping[int, TrainingBlock]]
    ) -> list[tuple[int, TrainingBlock]]:
        blocks = [blocks_by_fold[NO_FOLD] for blocks_by_fold in partition]
        return [(number, TrainingBlock.joined(blocks))] if blocks else []

    def count_correct(fold: int) -> list[int]:
        train_split = training.without(fold)
        # Trees that fit in one task score a single block as they are built; larger ones are read from a checkpoint.
        num_partitions = math.ceil(train_split.size / train_split.task_rows)
        held_out = load_blocks(
            replace(training, rows=training.fold(fold).coalesce(num_partitions)),
            [NO_FOLD],
            None,
        )
        held_out = held_out.mapPartitionsWithIndex(merge_blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            held_out.count()
            with largest.grown(
                train_split, edges_by_fold and edges_by_fold[fold]
            ) as trees:
                tiles = held_out.cartesian(trees.mapPartitions(_batch_trees))
                votes = (
                    tiles.map(compute_votes).reduceByKey(add, num_partitions).values()
                )
                correct_counts = votes.map(
                    lambda rows: ((rows[:-1] > vote_thresholds) == rows[-1]).sum(axis=1)
                )
                return correct_counts.fold(
                    np.zeros(len(limits), np.int64), add
                ).tolist()
        finally:
            held_out.unpersist()

    return map_concurrently(training.rows.sparkSession, count_correct, folds)


def _batch_trees(trees: Iterable[tuple[int, Tree]]) -> Iterator[dict[int, Tree]]:
    batch, num_nodes = {}, 0
    for tree_id, tree in trees:
        batch[tree_id], num_nodes = tree, num_nodes + len(tree.ids)
        if num_nodes >= GROVE_NODES:
            yield batch
            batch, num_nodes = {}, 0
    if batch:
        yield batch


def _write_as_mllib_model(
    spark: SparkSession, trees: RDD, count: int, width: int, folder: str
) -> None:
    """Write the trees in MLlib's persistence format, which Spark keeps readable across releases."""

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"{MLLIB_PACKAGE}.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": class_name,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    def serialize_tree(pair: tuple[int, Tree]) -> tuple:
        tree_id, tree = pair
        columns = tree.feature, tree.threshold, tree.left, tree.gain, *tree.sums.T
        return tree_id, [*zip(*(column.tolist() for column in columns))]

    schema = (
        "treeID int, nodes array<struct<feature int, threshold double, left int, gain double, "
        "size double, retained double, churned double>>"
    )
    nodes_df = spark.createDataFrame(
        trees.map(serialize_tree), schema, verifySchema=False
    )
    weight = f"greatest(node.retained + node.churned, {EPSILON})"
    is_leaf = f"node.feature = {NO_SPLIT}"
    nodes_df = nodes_df.selectExpr(
        "treeID", "posexplode(nodes) AS (id, node)"
    ).selectExpr(
        "treeID",
        f"""struct(
            id,
            double(node.churned > node.retained) AS prediction,
            2 * node.retained * node.churned / pow({weight}, 2) AS impurity,
            array(node.retained, node.churned) AS impurityStats,
            bigint(node.size) AS rawCount,
            if({is_leaf}, -1, node.gain / {weight}) AS gain,
            if({is_leaf}, -1, node.left) AS leftChild,
            if({is_leaf}, -1, node.left + 1) AS rightChild,
            struct(
                node.feature AS featureIndex,
                array(node.threshold) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )
    tree_metadata_df = spark.range(0, count, 1, 1).selectExpr(
        "int(id) AS treeID",
        f"{literal(build_metadata('DecisionTreeClassificationModel', {}))} AS metadata",
        "1D AS weights",
    )
    run_concurrently(
        spark,
        lambda: nodes_df.write.parquet(f"{folder}/data"),
        lambda: tree_metadata_df.write.parquet(f"{folder}/treesMetadata"),
    )
    dimensions = {"numFeatures": width, "numClasses": 2, "numTrees": count}
    forest_metadata = build_metadata(
        "RandomForestClassificationModel",
        {"numTrees": count, "impurity": "gini"},
        **dimensions,
    )
    files.write_text(spark, f"{folder}/metadata/part-00000", forest_metadata)
