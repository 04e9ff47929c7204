"""Local subtree training within the Spark task that holds all of a node's rows.

The data layout is built once and shared by all trees in the task. Each node's rows stay contiguous as a tree
grows, so per-node values can be repeated across the node's segment instead of being looked up for each row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark import cloudpickle

from holdfast.ml.trees import (
    NO_SPLIT,
    RESOLUTION,
    ROOT,
    TrainingBlock,
    SplitCandidates,
    SplitStrategy,
    Tree,
    pick,
    iter_slices,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per chunk, sized so that their histogram cell indices fit in the CPU cache.
CELL_ROWS = 512


def _to_complex(real: ArrayLike, imaginary: np.ndarray) -> np.ndarray:
    """Encode pairs as complex numbers, which NumPy adds in one operation and sorts lexicographically."""
    pairs = np.empty(imaginary.shape, complex)
    pairs.real, pairs.imag = real, imaginary
    return pairs


class _PackedColumns:
    """Non-negative integer columns, bounded by ``max_values`` and bit-packed into 64-bit words."""

    def __init__(self, columns: np.ndarray, max_values: Iterable[float]):
        self._places, word, used_bits = [], 0, 0
        for bits in (int(max_value).bit_length() for max_value in max_values):
            if used_bits + bits > 63:
                word, used_bits = word + 1, 0
            self._places.append((word, used_bits, (1 << bits) - 1))
            used_bits += bits
        self.words = np.zeros((word + 1, columns.shape[1]), np.int64)
        for column, (word, shift, _) in zip(columns, self._places):
            self.words[word] |= column.astype(np.int64) << shift

    def unpack(self, words: np.ndarray) -> np.ndarray:
        return np.array(
            [words[word] >> shift & mask for word, shift, mask in self._places], float
        )


@dataclass(frozen=True)
class _NodeSegments:
    """Row indices grouped into one contiguous segment per node."""

    nodes: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, node: int, row_stats: np.ndarray) -> _NodeSegments:
        rows = np.flatnonzero(row_stats[0] > 0)
        return cls(np.array([node]), np.array([len(rows)]), rows)

    def along(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.repeat(self.sizes, -1)

    def reduce(self, operation: np.ufunc, row_values: np.ndarray) -> np.ndarray:
        return operation.reduceat(row_values, self.sizes.cumsum() - self.sizes, -1)

    def values(self, columns: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each row's value for the feature selected for its node."""
        flat_indices = self.along(features * columns.shape[1])
        flat_indices += self.rows
        return pick(columns.ravel(), flat_indices)

    def below(
        self, level: Tree, strategy: SplitStrategy, goes_right: np.ndarray
    ) -> tuple[_NodeSegments, np.ndarray]:
        """Return the active child segments, smaller children first, and (smaller, larger) masks of their parents."""
        node_indices = np.searchsorted(level.ids, self.nodes)
        is_split = level.feature[node_indices] != NO_SPLIT
        left = level.left[node_indices]
        right = left + is_split
        right_is_smaller = level.size[right] < level.size[left]
        children = np.where(right_is_smaller, [right, left], [left, right])
        is_active = strategy.open_leaves(level)[children] & is_split
        if strategy.features_per_node is None:
            # Histogram subtraction needs the smaller child to derive the larger child's sums.
            is_active[0] |= is_active[1]
        in_larger = goes_right ^ self.along(right_is_smaller)
        row_masks = (
            self.along(is_active[0]) & ~in_larger,
            self.along(is_active[1]) & in_larger,
        )
        rows = np.concatenate(
            [pick(self.rows, np.flatnonzero(mask)) for mask in row_masks]
        )
        return (
            _NodeSegments(
                level.ids[children[is_active]],
                level.size[children[is_active]].astype(np.intp),
                rows,
            ),
            is_active,
        )


class ForestRows:
    """Training rows for trees that sample features at each node and use counts as split statistics."""

    def __init__(self, block: TrainingBlock, strategy: SplitStrategy):
        self.block, self.growth = block, strategy
        if strategy.bins:
            self._columns = block.inputs.T.copy()
            return
        # Dense ranks give the same splits as raw values while using a fraction of the memory.
        distinct_values = [np.unique(column) for column in block.inputs.T]
        cardinalities = np.array([len(values) for values in distinct_values])
        self._columns = np.empty(
            block.inputs.T.shape, np.min_scalar_type(cardinalities.max())
        )
        for ranks, values, column in zip(
            self._columns, distinct_values, block.inputs.T
        ):
            ranks[:] = np.searchsorted(values, column)
        self._ranks = _PackedColumns(self._columns, cardinalities - 1)
        self._firsts = cardinalities.cumsum() - cardinalities
        self._distinct = _to_complex(
            np.arange(len(cardinalities)).repeat(cardinalities),
            np.concatenate(distinct_values),
        )

    def grow(self, tree_index: int, root: int) -> Tree:
        """Grow the subtree of tree ``tree_index`` at ``root``. All of that node's rows must be in this block."""
        strategy = self.growth
        row_stats = strategy.criterion.measures(self.block, tree_index)
        segments = _NodeSegments.of(root, row_stats)
        packed_counts = _PackedColumns(row_stats, row_stats.sum(axis=1))
        levels = []
        while len(segments.nodes):
            build_histograms = self._by_bin if strategy.bins else self._by_side
            candidates, histograms = build_histograms(
                tree_index, segments, pick(packed_counts.words, segments.rows)
            )
            cells = np.flatnonzero(histograms[0] > 0)
            prefix_sums = histograms.cumsum(axis=-1)
            left_stats = packed_counts.unpack(
                pick(prefix_sums.reshape(len(prefix_sums), -1), cells)
            )
            levels.append(
                level := strategy.best_splits(
                    candidates,
                    packed_counts.unpack(prefix_sums[:, :, 0, -1]),
                    cells,
                    left_stats,
                )
            )
            node_indices = np.searchsorted(level.ids, segments.nodes)
            features = np.maximum(level.feature[node_indices], 0)
            split_points = self._cuts(features, level.threshold[node_indices])
            segments, _ = segments.below(
                level,
                strategy,
                segments.values(self._columns, features) > segments.along(split_points),
            )
        return Tree.joined(levels)

    def _by_bin(
        self, tree_index: int, segments: _NodeSegments, counts: np.ndarray
    ) -> tuple[SplitCandidates, np.ndarray]:
        candidates = self.growth.candidates(
            tree_index, segments.nodes, len(self._columns), None
        )
        histograms = np.zeros(
            (len(counts), *candidates.features.shape, self.growth.bins), np.int64
        )
        node_offsets = segments.along(
            np.arange(len(segments.nodes)) * histograms[0, 0].size
        )
        for column, features in enumerate(candidates.features.T):
            cells = node_offsets + segments.values(self._columns, features)
            for cell_counts, row_counts in zip(
                histograms.reshape(len(histograms), -1), counts
            ):
                np.add.at(cell_counts[column * self.growth.bins :], cells, row_counts)
        return candidates, histograms

    def _by_side(
        self, tree_index: int, segments: _NodeSegments, counts: np.ndarray
    ) -> tuple[SplitCandidates, np.ndarray]:
        # A feature varies within a node if any bit of its rank is set in some rows but not in all.
        ranks = pick(self._ranks.words, segments.rows)
        varying_bits = segments.reduce(np.bitwise_or, ranks) ^ segments.reduce(
            np.bitwise_and, ranks
        )
        features = self.growth.drawn_features(
            tree_index, segments.nodes, self._ranks.unpack(varying_bits).T == 0
        )
        values = np.array(
            [
                segments.values(self._columns, node_features)
                for node_features in features.T
            ]
        )
        bound_indices = (
            self._firsts[features] + segments.reduce(operation, values).T
            for operation in (np.minimum, np.maximum)
        )
        candidates = SplitCandidates.drawn(
            tree_index,
            segments.nodes,
            features,
            *(self._distinct[indices].imag for indices in bound_indices),
        )
        right_masks = values > segments.along(
            self._cuts(features, candidates.thresholds).T
        )
        right_counts = np.stack(
            [segments.reduce(np.add, counts * mask) for mask in right_masks], axis=-1
        )
        return candidates, np.stack(
            [segments.reduce(np.add, counts)[..., None] - right_counts, right_counts],
            axis=-1,
        )

    def _cuts(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the highest bin or rank that each threshold assigns to the left child."""
        if not self.growth.bins:
            insertion_points = np.searchsorted(
                self._distinct, _to_complex(features, thresholds), "right"
            )
            thresholds = insertion_points - 1 - self._firsts[features]
        return thresholds.astype(self._columns.dtype)


class BoostingRows:
    """Binned training rows for trees that consider all features. Histograms have cells only for bins in use."""

    def __init__(self, inputs: np.ndarray, strategy: SplitStrategy):
        self.growth = strategy
        self._columns = inputs.T.copy()
        bins_per_feature = self._columns.max(axis=1).astype(np.intp) + 1
        self._layout = np.flatnonzero(
            np.arange(strategy.bins) < bins_per_feature[:, None]
        )
        self._firsts = bins_per_feature.cumsum() - bins_per_feature
        self._cells = inputs + self._firsts.astype(
            np.min_scalar_type(bins_per_feature.sum())
        )

    def grow(self, tree_index: int, row_stats: np.ndarray) -> Tree:
        """Grow tree ``tree_index``. ``row_stats`` must be multiples of ``RESOLUTION``, the last statistic non-negative."""
        strategy = self.growth
        segments = _NodeSegments.of(ROOT, row_stats)
        levels = []
        prefix_sums = self._left_of_cells(segments, 1, row_stats)
        while True:
            node_totals = prefix_sums[..., -1]
            left_sizes = prefix_sums[0]
            is_valid_split = (left_sizes >= strategy.min_leaf_rows) & (
                left_sizes <= node_totals[0, :, None] - strategy.min_leaf_rows
            )
            is_valid_split[:, 1:] &= left_sizes[:, 1:] != left_sizes[:, :-1]
            candidates = strategy.candidates(
                tree_index, segments.nodes, len(self._columns), None
            )
            cells = np.flatnonzero(is_valid_split)
            left_stats = pick(prefix_sums.reshape(len(prefix_sums), -1), cells)
            levels.append(
                level := strategy.best_splits(
                    candidates, node_totals, cells, left_stats, self._layout
                )
            )
            node_indices = np.searchsorted(level.ids, segments.nodes)
            values = segments.values(
                self._columns, np.maximum(level.feature[node_indices], 0)
            )
            split_points = level.threshold[node_indices].astype(values.dtype)
            segments, (smaller_active, larger_active) = segments.below(
                level, strategy, values > segments.along(split_points)
            )
            if not len(segments.nodes):
                return Tree.joined(levels)
            smaller_prefix_sums = self._left_of_cells(
                segments, smaller_active.sum(), row_stats
            )
            prefix_sums = prefix_sums.compress(larger_active, 1)
            prefix_sums -= smaller_prefix_sums.compress(
                larger_active[smaller_active], 1
            )
            prefix_sums = np.concatenate([smaller_prefix_sums, prefix_sums], 1)

    def _left_of_cells(
        self, segments: _NodeSegments, num_nodes: int, row_stats: np.ndarray
    ) -> np.ndarray:
        """Return per-feature cumulative histograms for the first ``num_nodes`` nodes."""
        cells_per_node = len(self._layout)
        num_features = len(self._columns)
        node_offsets = (np.arange(num_nodes) * cells_per_node).repeat(
            segments.sizes[:num_nodes]
        )
        rows = segments.rows[: len(node_offsets)]
        histograms = np.zeros((len(row_stats), num_nodes * cells_per_node))
        # Each row adds `count_unit` to the last statistic, so the high-order bits of its sum encode the row
        # count. The batch size is capped to keep both the sum and the count exact.
        max_value = max(row_stats[-1].max(), RESOLUTION)
        count_unit = 2.0 ** math.ceil(math.log2(2**52 * RESOLUTION * max_value) / 2)
        batch_size = max(1, int(2**52 * RESOLUTION / count_unit) - 1)
        for batch in iter_slices(len(rows), batch_size):
            batch_rows = rows[batch]
            batch_offsets = node_offsets[batch, None]
            batch_sums = np.zeros(num_nodes * cells_per_node, complex)
            pairs = _to_complex(
                pick(row_stats[1], batch_rows),
                pick(row_stats[2], batch_rows) + count_unit,
            )
            for chunk in iter_slices(len(batch_rows), CELL_ROWS):
                cells = batch_offsets[chunk] + pick(self._cells, batch_rows[chunk], 0)
                np.add.at(batch_sums, cells.ravel(), pairs[chunk].repeat(num_features))
            cell_counts = np.floor(batch_sums.imag / count_unit)
            histograms[0] += cell_counts
            histograms[1] += batch_sums.real
            histograms[2] += batch_sums.imag - cell_counts * count_unit
        histograms = histograms.reshape(len(histograms), num_nodes, cells_per_node)
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum between features.
        node_totals = histograms[
            ..., : np.searchsorted(self._layout, self.growth.bins)
        ].sum(axis=-1, keepdims=True)
        histograms[..., self._firsts[1:]] -= node_totals
        return histograms.cumsum(axis=-1, out=histograms)
