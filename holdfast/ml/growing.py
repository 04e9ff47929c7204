"""Distributed training of many trees at once, based on PLANET (Panda et al., 2009).

A large node is split with a pass over all partitions: each aggregates its rows into histograms of the
candidate splits, one task merges the node's histograms, and only the best split is collected. A small
node's rows are shuffled to one task, which builds its whole subtree. Both paths produce the same splits.

Trees whose roots fit in one task are batched across cores, and each batch shares one copy of the rows.
Larger trees each need their own partitioning of the rows, so they are completed a few at a time.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import add

import numpy as np
from pyspark import RDD, cloudpickle

from holdfast.ml.subtrees import ForestRows
from holdfast.ml.trees import (
    ROOT,
    TrainingBlock,
    SplitCandidates,
    SplitStrategy,
    Tree,
    derive_histograms_by_subtraction,
)

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of nodes in a tree whose histograms share a shuffle key.
NODES_PER_KEY = 64
# Approximate shuffle write per partition for each batch of large trees when building their subtrees.
WAVE_BYTES = 128 << 20
# Approximate number of partitions whose histograms are merged by each reducer in treeReduce.
MERGE_FAN_IN = 16

# (held-out fold, tree id)
TreeKey = tuple[int, int]
# (tree key, index of a group of the tree's large nodes)
NodeGroupKey = tuple[TreeKey, int]


@dataclass(frozen=True)
class _NodeGroupRows:
    """The rows of one partition that belong to a group of nodes."""

    inputs: np.ndarray
    measures: np.ndarray
    rows: np.ndarray
    groups: np.ndarray
    node_count: int


@dataclass(frozen=True)
class DistributedTreeBuilder:
    """Builds trees from ``blocks``, a fold-to-block map per partition. ``sizes`` counts training rows per fold."""

    blocks: RDD
    growth: SplitStrategy
    sizes: Mapping[int, int]
    width: int
    task_rows: int

    def grow(self, keys: Sequence[TreeKey]) -> RDD:
        """Build an RDD of (key, tree) pairs. Only the upper levels, where nodes are large, reach the driver."""
        partial_trees: dict[TreeKey, Tree] = {}
        large_nodes = {
            key: np.array([ROOT]) for key in keys if self.sizes[key[0]] > self.task_rows
        }
        while large_nodes:
            levels = self._split_large(partial_trees, large_nodes)
            large_nodes = {}
            for key, (last_node_id, parts) in levels.items():
                tree = partial_trees[key] = Tree.joined(
                    [*parts, partial_trees.get(key, parts[0])]
                )
                is_large = (
                    self.growth.open_leaves(tree)
                    & (tree.size > self.task_rows)
                    & (tree.ids > last_node_id)
                )
                if is_large.any():
                    large_nodes[key] = tree.ids[is_large]

        if not partial_trees:
            return self._grow_small(keys, partial_trees)
        max_block_bytes = self.blocks.map(
            lambda blocks: max(block.nbytes for block in blocks.values())
        ).max()
        batches = batched(keys, max(1, WAVE_BYTES // max_block_bytes))
        return self.blocks.context.union(
            [self._finish(batch, partial_trees) for batch in batches]
        )

    def _finish(
        self, keys: Sequence[TreeKey], partial_trees: Mapping[TreeKey, Tree]
    ) -> RDD:
        """Complete and checkpoint a batch of trees, then delete its shuffle files to free disk space."""
        partial_trees = {
            key: partial_trees[key] for key in keys if key in partial_trees
        }
        parts = self._grow_small(keys, partial_trees).union(
            self.blocks.context.parallelize(partial_trees.items(), 1)
        )
        grouped = parts.groupByKey(len(keys))
        trees = grouped.mapValues(Tree.joined)
        trees.checkpoint()
        trees.count()
        grouped.cleanShuffleDependencies(blocking=True)
        return trees

    def _split_large(
        self,
        partial_trees: Mapping[TreeKey, Tree],
        large_nodes: Mapping[TreeKey, np.ndarray],
    ) -> dict[TreeKey, tuple[int, list[Tree]]]:
        """Split ``large_nodes`` one level. Return, per tree, the last node's id and the nodes with their children."""
        strategy, num_features = self.growth, self.width
        node_groups = {
            key: [*map(np.array, batched(nodes, NODES_PER_KEY))]
            for key, nodes in large_nodes.items()
        }
        num_partitions = min(
            sum(map(len, node_groups.values())), self.blocks.getNumPartitions()
        )

        def assign_rows_to_groups(
            blocks: Mapping[int, TrainingBlock],
        ) -> Iterator[tuple[NodeGroupKey, _NodeGroupRows]]:
            for key in node_groups:
                block = blocks[key[0]]
                stats = strategy.criterion.measures(block, key[1])
                row_nodes = _assign_rows_to_nodes(partial_trees, key, block)
                for group_id, nodes in enumerate(node_groups[key]):
                    row_indices = np.flatnonzero(
                        np.isin(row_nodes, nodes) & (stats[0] > 0)
                    )
                    node_indices = np.searchsorted(nodes, row_nodes[row_indices])
                    yield (key, group_id), _NodeGroupRows(
                        block.inputs, stats, row_indices, node_indices, len(nodes)
                    )

        def get_candidates(
            group_key: NodeGroupKey, ranges: np.ndarray | None = None
        ) -> SplitCandidates:
            key, group_id = group_key
            return strategy.candidates(
                key[1], node_groups[key][group_id], num_features, ranges
            )

        grouped_rows = self.blocks.flatMap(assign_rows_to_groups)
        if strategy.bins:
            candidates = {
                (key, i): get_candidates((key, i))
                for key in node_groups
                for i in range(len(node_groups[key]))
            }
        else:
            ranges = grouped_rows.mapValues(
                lambda g: strategy.ranges(g.inputs, g.rows, g.groups, g.node_count)
            )
            ranges = ranges.reduceByKey(np.minimum, num_partitions)
            candidates = ranges.map(
                lambda pair: (pair[0], get_candidates(*pair))
            ).collectAsMap()

        def compute_histograms(
            pair: tuple[NodeGroupKey, _NodeGroupRows],
        ) -> tuple[NodeGroupKey, np.ndarray]:
            group_key, group = pair
            return group_key, strategy.histograms(
                group.inputs,
                group.measures,
                group.rows,
                group.groups,
                candidates[group_key],
            )

        def find_best_splits(
            pair: tuple[NodeGroupKey, np.ndarray],
        ) -> tuple[TreeKey, Tree]:
            group_key, histograms = pair
            return group_key[0], strategy.split(candidates[group_key], histograms)

        levels = {key: (nodes[-1], []) for key, nodes in large_nodes.items()}
        for key, part in (
            grouped_rows.map(compute_histograms)
            .reduceByKey(add, num_partitions)
            .map(find_best_splits)
            .collect()
        ):
            levels[key][1].append(part)
        return levels

    def _grow_small(
        self, keys: Sequence[TreeKey], partial_trees: Mapping[TreeKey, Tree]
    ) -> RDD:
        """Build the subtree of every node that fits in one task. Trees that fit entirely share their rows."""
        strategy = self.growth
        num_cores = self.blocks.context.defaultParallelism
        small_trees_by_fold, work_items = defaultdict(list), []
        for key in keys:
            if tree := partial_trees.get(key):
                work_items.append(
                    (
                        (key,),
                        tree.ids[
                            strategy.open_leaves(tree) & (tree.size <= self.task_rows)
                        ],
                    )
                )
            else:
                small_trees_by_fold[key[0]].append(key)
        for fold_keys in small_trees_by_fold.values():
            trees_per_core = math.ceil(len(fold_keys) / num_cores)
            work_items += [
                (tree_keys, np.array([ROOT]))
                for tree_keys in batched(fold_keys, trees_per_core)
            ]
        num_tasks = sum(len(nodes) for _, nodes in work_items)

        def assign_rows_to_tasks(
            blocks: Mapping[int, TrainingBlock],
        ) -> Iterator[tuple[tuple, TrainingBlock]]:
            task_offset = 0
            for tree_keys, nodes in work_items:
                (fold, tree_id), *_ = tree_keys
                block = blocks[fold]
                if tree_keys[0] in partial_trees:
                    sampled_indices = np.flatnonzero(
                        strategy.criterion.measures(block, tree_id)[0]
                    )
                    row_nodes = _assign_rows_to_nodes(
                        partial_trees, tree_keys[0], block
                    )
                    sorted_indices = sampled_indices[
                        np.argsort(row_nodes[sampled_indices], kind="stable")
                    ]
                    bounds = np.searchsorted(
                        row_nodes[sorted_indices], [nodes, nodes + 1]
                    )
                    for task_id, (node, start, end) in enumerate(
                        zip(nodes, *bounds), task_offset
                    ):
                        if start < end:
                            yield (task_id, tree_keys, int(node)), block.take(
                                sorted_indices[start:end]
                            )
                else:
                    yield (task_offset, tree_keys, ROOT), block
                task_offset += len(nodes)

        def build_subtrees(
            pairs: Iterable[tuple[tuple, TrainingBlock]],
        ) -> Iterable[tuple[TreeKey, Tree]]:
            if not (pairs := list(pairs)):
                return []
            (_, tree_keys, node), block = pairs[0][0], TrainingBlock.joined(
                part for _, part in pairs
            )
            forest_rows = ForestRows(block, strategy)
            return ((key, forest_rows.grow(key[1], node)) for key in tree_keys)

        task_blocks = self.blocks.flatMap(assign_rows_to_tasks)
        if not num_tasks == task_blocks.getNumPartitions() == 1:
            task_blocks = task_blocks.partitionBy(
                max(1, num_tasks), lambda task_key: task_key[0]
            )
        return task_blocks.mapPartitions(build_subtrees)


def grow_tree_in_place(
    blocks: RDD, strategy: SplitStrategy, key: TreeKey, num_features: int
) -> Tree:
    """Build a tree that considers all features by scanning an RDD of blocks, without shuffling any rows.

    Each pass computes histograms for a batch of smaller siblings. Their size is independent of the row count.
    """
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), MERGE_FAN_IN)))

    def compute_histograms(
        partial_trees: Mapping[TreeKey, Tree], nodes: np.ndarray
    ) -> np.ndarray:
        candidates = strategy.candidates(key[1], nodes, num_features, None)

        def compute_block_histograms(block: TrainingBlock) -> np.ndarray:
            row_nodes = _assign_rows_to_nodes(partial_trees, key, block)
            matching_indices = np.flatnonzero(np.isin(row_nodes, nodes))
            block = block.take(matching_indices) if partial_trees else block
            stats = strategy.criterion.measures(block, key[1])
            row_indices = np.flatnonzero(stats[0])
            node_indices = np.searchsorted(
                nodes, row_nodes[matching_indices[row_indices]]
            )
            return strategy.histograms(
                block.inputs, stats, row_indices, node_indices, candidates
            )

        return blocks.map(compute_block_histograms).treeReduce(add, reduce_depth)

    root = np.array([ROOT])
    parts = []
    pending = [(root, compute_histograms({}, root))]
    while pending:
        parents, parent_hists = pending.pop()
        level = strategy.split(
            strategy.candidates(key[1], parents, num_features, None), parent_hists
        )
        parts.append(level)
        children = level.ids[strategy.open_leaves(level) & (level.ids > parents[-1])]
        for nodes in map(np.array, batched(children, 4 * NODES_PER_KEY)):
            smaller_nodes = level.smaller_siblings(nodes)
            smaller_hists = compute_histograms({key: Tree.joined(parts)}, smaller_nodes)
            pending.append(
                (
                    nodes,
                    derive_histograms_by_subtraction(
                        nodes, parents, parent_hists, smaller_nodes, smaller_hists
                    ),
                )
            )
    return Tree.joined(parts)


def _assign_rows_to_nodes(
    partial_trees: Mapping[TreeKey, Tree], key: TreeKey, block: TrainingBlock
) -> np.ndarray:
    tree = partial_trees.get(key)
    return (
        tree.ids[tree.leaves(block.inputs)]
        if tree
        else np.full(len(block.labels), ROOT)
    )
