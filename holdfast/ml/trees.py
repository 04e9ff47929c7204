"""Array-based decision trees and their split-finding logic.

Split statistics are sums of integers or fixed-point numbers, and every random draw is a hash of the
seed, the tree and the row or node. Training is therefore deterministic regardless of partitioning.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
from numpy.typing import ArrayLike
from pyspark import cloudpickle

from holdfast.settings import SEED

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = 1
NO_SPLIT = -1
EPSILON = 1e-12
# Row statistics are multiples of this, so that sums over up to 2 ** 31 rows are exact in any order.
RESOLUTION = 2.0**-22
# Random stream IDs for row, feature and threshold sampling.
ROW_DRAW, FEATURE_DRAW, THRESHOLD_DRAW = range(3)
# Rows are processed in chunks that fit in the CPU cache.
SLICE_ROWS = 8192


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def hash_to_uniform(*keys: ArrayLike) -> np.ndarray:
    """Hash each combination of the broadcast ``keys`` to [0, 1) using the SplitMix64 finaliser."""
    state = np.array([SEED], np.uint64)
    for key in keys:
        state = (state + 0x9E3779B97F4A7C15) ^ np.asarray(key).astype(np.uint64)
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
        state = (state ^ state >> 27) * 0x94D049BB133111EB
        state ^= state >> 31
    return (state >> 11) / 2.0**53


def iter_slices(count: int, size: int = SLICE_ROWS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def pick(array: np.ndarray, indices: np.ndarray, axis: int = -1) -> np.ndarray:
    """Call ``take`` without bounds checking, which costs more than the copy itself."""
    return array.take(indices, axis, mode="wrap")


def _gather_feature_values(
    inputs: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Gather each row's values for its node's ``features``.

    The last axis indexes nodes in ``features`` and rows in the result.
    """
    return pick(inputs.ravel(), pick(features, node_idx) + row_idx * inputs.shape[1])


def traverse_tree(
    inputs: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the node index each row of ``inputs`` reaches after ``depth`` levels of a :class:`Tree`."""
    threshold = np.where(feature == NO_SPLIT, np.inf, threshold)
    node_idx = np.zeros(len(inputs), np.intp)
    for chunk in iter_slices(len(inputs)):
        flat = inputs[chunk].ravel()
        node = node_idx[chunk]
        offsets = np.arange(len(node)) * inputs.shape[1]
        for _ in range(depth):
            node = pick(left, node) + (
                pick(flat, offsets + pick(feature, node)) > pick(threshold, node)
            )
        node_idx[chunk] = node
    return node_idx


def derive_histograms_by_subtraction(
    node_ids: np.ndarray,
    parent_ids: np.ndarray,
    parent_hists: np.ndarray,
    smaller_ids: np.ndarray,
    smaller_hists: np.ndarray,
) -> np.ndarray:
    """Derive the histograms of ``node_ids`` from those of their parents and :meth:`Tree.smaller_siblings`."""
    pair_idx = np.searchsorted(smaller_ids // 2, node_ids // 2)
    hists = smaller_hists.take(pair_idx, axis=1)
    is_larger = smaller_ids[pair_idx] != node_ids
    hists[:, is_larger] = (
        parent_hists[:, np.searchsorted(parent_ids, node_ids[is_larger] // 2)]
        - hists[:, is_larger]
    )
    return hists


@dataclass(frozen=True)
class TrainingBlock:
    """A block of training rows.

    ``lots`` holds a hash of each row's ID, and ``margins`` the summed output of all completed trees.
    """

    inputs: np.ndarray
    labels: np.ndarray
    lots: np.ndarray
    margins: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable[TrainingBlock]) -> TrainingBlock:
        return cls(
            *map(np.concatenate, zip(*(vars(block).values() for block in blocks)))
        )

    @property
    def nbytes(self) -> int:
        return sum(column.nbytes for column in vars(self).values())

    def take(self, rows: np.ndarray) -> TrainingBlock:
        return TrainingBlock(*(column[rows] for column in vars(self).values()))


@dataclass(frozen=True)
class Tree:
    """A full or partial tree, stored as parallel arrays with one entry per node, sorted by ``ids``.

    The children of node ``n`` are ``2n``, for values up to the threshold, and ``2n + 1``. ``sums`` has
    a column for each statistic of the :class:`SplitCriterion`.
    """

    ids: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_leaves(cls, ids: np.ndarray, sums: np.ndarray) -> Tree:
        return cls(
            ids,
            np.full(len(ids), NO_SPLIT),
            np.zeros(len(ids)),
            np.zeros(len(ids)),
            sums,
        )

    @classmethod
    def joined(cls, subtrees: Iterable[Tree]) -> Tree:
        """Merge subtrees, deduplicating by node ID and preferring split nodes over leaves."""
        columns = zip(
            *(
                [getattr(subtree, field.name) for field in fields(cls)]
                for subtree in subtrees
            )
        )
        ids, feature, *rest = map(np.concatenate, columns)
        order = np.lexsort((-feature, ids))
        order = order[np.diff(ids[order], prepend=0) > 0]
        return cls(*(column[order] for column in (ids, feature, *rest)))

    @property
    def depth(self) -> np.ndarray:
        return np.frexp(self.ids)[1] - 1

    @property
    def size(self) -> np.ndarray:
        """The number of training rows in each node."""
        return self.sums[:, 0]

    @cached_property
    def left(self) -> np.ndarray:
        """The index of each node's left child (the right child is next). Leaves point to themselves."""
        child_idx = np.searchsorted(self.ids, 2 * self.ids)
        return np.where(self.feature == NO_SPLIT, np.arange(len(self.ids)), child_idx)

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``inputs``."""
        return traverse_tree(
            inputs,
            self.feature,
            self.threshold,
            self.left,
            self.depth[-1] - self.depth[0],
        )

    def smaller_siblings(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the ID of the child with fewer rows for each parent of ``node_ids``."""
        left = np.searchsorted(self.ids, 2 * np.unique(node_ids // 2))
        return self.ids[left + (self.size[left + 1] < self.size[left])]

    def unbinned(self, edges: Sequence[np.ndarray]) -> Tree:
        """Return a copy with each threshold converted from a bin index to that bin's upper edge."""
        bins = zip(self.feature.tolist(), self.threshold.astype(int).tolist())
        return replace(
            self,
            threshold=np.array([edges[feature][bin_idx] for feature, bin_idx in bins]),
        )

    def cut_at(self, max_depth: int, min_split_rows: int) -> np.ndarray:
        """Map each node to the index of the ancestor it is pruned into under these limits, or its own."""
        can_split = (self.depth < max_depth) & (self.size >= min_split_rows)
        parent_idx = np.searchsorted(self.ids, self.ids // 2)
        target_idx = np.where(
            can_split[parent_idx], np.arange(len(parent_idx)), parent_idx
        )
        for _ in range(int(self.depth[-1]).bit_length()):
            target_idx = target_idx[target_idx]
        return target_idx


class SplitCriterion(ABC):
    """Defines the statistics summed per node and the split gain. Statistics are the first axis of sums."""

    @abstractmethod
    def measures(self, block: TrainingBlock, tree_index: int) -> np.ndarray:
        """Return three statistics per row. The first is 1 if the row is sampled for this tree, else 0."""

    @abstractmethod
    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Score each node. Split gain is the sum of the children's scores minus the parent's score."""

    def is_mixed(self, sums: np.ndarray) -> np.ndarray:
        """Return whether each node may still be impure (by default, has more than one row)."""
        return sums[0] > 1


@dataclass(frozen=True)
class SplitCandidates:
    """Candidate split ``features`` for each of ``nodes``, with ``thresholds`` unless inputs are binned."""

    nodes: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray | None

    @classmethod
    def drawn(
        cls,
        tree_index: int,
        node_ids: np.ndarray,
        features: np.ndarray,
        mins: np.ndarray,
        maxs: np.ndarray,
    ) -> SplitCandidates:
        """Build candidates with one threshold sampled uniformly from each feature's range."""
        thresholds = mins + hash_to_uniform(
            THRESHOLD_DRAW, tree_index, node_ids[:, None], features
        ) * (maxs - mins)
        return cls(node_ids, features, np.where(thresholds < maxs, thresholds, mins))


@dataclass(frozen=True)
class SplitStrategy:
    """Split-finding logic and stopping criteria.

    With ``bins``, inputs are bin indices in ``[0, bins)`` and each is a candidate threshold. Otherwise a
    node considers only its non-constant features, each at one threshold sampled uniformly from its range.
    In the methods, ``row_idx`` holds the indices into ``inputs`` of the tree's training rows, and
    ``node_idx`` holds the node index of each of those rows.
    """

    criterion: SplitCriterion
    max_depth: int
    bins: int | None
    features_per_node: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 1

    def ranges(
        self,
        inputs: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Return each node's feature minima and negated maxima, so blocks merge by elementwise minimum."""
        bounds = np.full((2, inputs.shape[1], n_nodes), np.inf)
        for chunk in iter_slices(len(row_idx)):
            order = np.argsort(node_idx[chunk], kind="stable")
            nodes = node_idx[chunk][order]
            values = pick(inputs, row_idx[chunk][order], 0).T.copy()
            starts = np.flatnonzero(np.diff(nodes, prepend=-1))
            chunk_bounds = [
                np.minimum.reduceat(values, starts, 1),
                -np.maximum.reduceat(values, starts, 1),
            ]
            bounds[..., nodes[starts]] = np.minimum(
                bounds[..., nodes[starts]], chunk_bounds
            )
        return bounds.swapaxes(1, 2)

    def drawn_features(
        self, tree_index: int, node_ids: np.ndarray, is_constant: np.ndarray
    ) -> np.ndarray:
        """Sample a feature subset for each node, ranking constant features last."""
        sort_keys = hash_to_uniform(
            FEATURE_DRAW,
            tree_index,
            node_ids[:, None],
            np.arange(is_constant.shape[-1]),
        )
        return np.argsort(sort_keys + is_constant)[:, : self.features_per_node]

    def candidates(
        self,
        tree_index: int,
        node_ids: np.ndarray,
        n_features: int,
        ranges: np.ndarray | None,
    ) -> SplitCandidates:
        """Select the split candidates for each node from ``n_features`` features."""
        if self.features_per_node is None:
            return SplitCandidates(
                node_ids, np.tile(np.arange(n_features), (len(node_ids), 1)), None
            )
        if ranges is None:
            return SplitCandidates(
                node_ids,
                self.drawn_features(tree_index, node_ids, np.zeros(n_features, bool)),
                None,
            )
        features = self.drawn_features(tree_index, node_ids, ranges[0] == -ranges[1])
        bounds = (
            np.take_along_axis(bound, features, 1) for bound in (ranges[0], -ranges[1])
        )
        return SplitCandidates.drawn(tree_index, node_ids, features, *bounds)

    def histograms(
        self,
        inputs: np.ndarray,
        row_stats: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        candidates: SplitCandidates,
    ) -> np.ndarray:
        """Sum the row statistics by node, candidate feature and bin (or side of the threshold)."""
        n_nodes, n_features, n_bins = *candidates.features.shape, self.bins or 2
        features = candidates.features.T.copy()
        thresholds = None if self.bins else candidates.thresholds.T.copy()
        # Pack two statistics into a complex number to accumulate both in one operation.
        counts = np.zeros((n_features, n_nodes * n_bins))
        sums = np.zeros((n_features, n_nodes * n_bins), complex)
        for chunk in iter_slices(len(row_idx)):
            rows, nodes = row_idx[chunk], node_idx[chunk]
            if self.features_per_node is None:
                values = pick(inputs, rows, 0).T.copy()
            else:
                values = _gather_feature_values(inputs, rows, nodes, features)
            if not self.bins:
                values = values > pick(thresholds, nodes)
            offsets = nodes * n_bins
            packed_stats = np.empty(len(rows), complex)
            packed_stats.real, packed_stats.imag = pick(row_stats[1:], rows)
            for column in range(n_features):
                flat_idx = offsets + values[column]
                np.add.at(counts[column], flat_idx, 1.0)
                np.add.at(sums[column], flat_idx, packed_stats)
        by_feature = (
            hist.reshape(n_features, n_nodes, n_bins)
            for hist in (counts, sums.real, sums.imag)
        )
        return np.array([hist.swapaxes(0, 1) for hist in by_feature])

    def split(self, candidates: SplitCandidates, histograms: np.ndarray) -> Tree:
        """Apply each node's best split, if any, and return the nodes with their children."""
        # Skip empty bins, which yield the same split as the previous bin.
        flat_idx = np.flatnonzero(histograms[0] > 0)
        cumulative = histograms.cumsum(axis=-1)
        left_sums = pick(cumulative.reshape(len(cumulative), -1), flat_idx)
        return self.best_splits(
            candidates, cumulative[:, :, 0, -1], flat_idx, left_sums
        )

    def best_splits(
        self,
        candidates: SplitCandidates,
        node_sums: np.ndarray,
        flat_idx: np.ndarray,
        left_sums: np.ndarray,
        layout: np.ndarray | None = None,
    ) -> Tree:
        """Like :meth:`split`, but from per-node totals and the left-child sums at candidate thresholds.

        ``flat_idx`` holds the thresholds' ascending flat indices by node, feature and bin. If nodes store
        only a subset of the (feature, bin) positions, ``layout`` lists that subset.
        """
        node_ids = candidates.nodes
        score = self.criterion.merit
        n_bins = self.bins or 2
        if layout is None:
            layout = np.arange(candidates.features.shape[1] * n_bins)
        node_idx = flat_idx // len(layout)
        gains = np.empty(len(flat_idx))
        parent_scores = np.where(self._may_split(node_sums), score(node_sums), np.inf)
        for chunk in iter_slices(len(flat_idx)):
            left = left_sums[:, chunk]
            right = pick(node_sums, node_idx[chunk]) - left_sums[:, chunk]
            gain = score(left) + score(right) - pick(parent_scores, node_idx[chunk])
            is_valid = np.minimum(left[0], right[0]) >= self.min_leaf_rows
            # Random thresholds are accepted even with zero gain.
            gains[chunk] = np.where(
                is_valid & (gain > EPSILON) if self.bins else is_valid, gain, -np.inf
            )
        max_gains = np.full(len(node_ids), -np.inf)
        starts = np.flatnonzero(np.diff(node_idx, prepend=-1) > 0)
        max_gains[node_idx[starts]] = np.maximum.reduceat(gains, starts)
        to_split = np.flatnonzero(max_gains > -np.inf)
        tied = np.flatnonzero(gains == pick(max_gains, node_idx))
        best = tied[np.searchsorted(node_idx[tied], to_split)]
        column, bin_idx = np.divmod(layout[flat_idx[best] % len(layout)], n_bins)

        parents = Tree.of_leaves(node_ids, node_sums.T)
        parents.feature[to_split] = candidates.features[to_split, column]
        parents.threshold[to_split] = (
            bin_idx if self.bins else candidates.thresholds[to_split, column]
        )
        parents.gain[to_split] = np.maximum(gains[best], 0)
        sides = enumerate(
            [left_sums[:, best].T, (node_sums[:, to_split] - left_sums[:, best]).T]
        )
        children = (
            Tree.of_leaves(2 * node_ids[to_split] + side, sums) for side, sums in sides
        )
        return Tree.joined([parents, *children])

    def open_leaves(self, tree: Tree) -> np.ndarray:
        """Return a mask of the leaves that are still eligible for splitting."""
        return (
            (tree.feature == NO_SPLIT)
            & (tree.depth < self.max_depth)
            & self._may_split(tree.sums.T)
        )

    def _may_split(self, sums: np.ndarray) -> np.ndarray:
        return (
            sums[0] >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        ) & self.criterion.is_mixed(sums)
