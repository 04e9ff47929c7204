"""Signature trees and dual-tree traversal for similarity search over a bounded number of sets.

Each leaf represents one set as a token bitmap. An internal node stores the OR of its children's bitmaps
and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound on the overlap of any two
sets under them, so a node pair whose bound misses the threshold is pruned along with its subtrees. Each
token maps to a distinct bit, which makes the bound exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from holdfast.llm.arrays import RaggedArray

FAN_OUT = 4
# Limits on the number of node pairs and bitmap words compared in one traversal step.
STEP_PAIRS = 2048
STEP_WORDS = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one height. ``smallest`` is the minimum set size, ``fullest`` the maximum leaf popcount."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    fullest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        offsets = np.arange(0, len(self), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.fullest, offsets),
        )


@dataclass(frozen=True)
class SignatureTree:
    """A tree stored as the set indices at its leaves and its levels in bottom-up order."""

    members: np.ndarray
    levels: list[TreeLevel]

    @classmethod
    def over(cls, members: np.ndarray, leaves: TreeLevel, height: int) -> SignatureTree:
        # Cluster sets with similar sizes and tokens to keep size ranges narrow and bitmaps sparse.
        size_bucket = np.floor(8 * np.log2(leaves.smallest[members]))
        members = members[
            np.lexsort(
                (np.argmax(leaves.bitmaps[members, ::-1] != 0, axis=1), size_bucket)
            )
        ]
        levels = [
            TreeLevel(
                leaves.bitmaps[members],
                leaves.smallest[members],
                leaves.fullest[members],
            )
        ]
        for _ in range(height):
            levels.append(levels[-1].parents())
        return cls(members, levels)

    def common_labels(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return the label shared by all sets under each node at ``height``, or -1 if they differ."""
        leaf_labels = labels[self.members]
        offsets = np.arange(0, len(self.members), FAN_OUT**height)
        min_labels = np.minimum.reduceat(leaf_labels, offsets)
        return np.where(
            min_labels == np.maximum.reduceat(leaf_labels, offsets), min_labels, -1
        )


class SimilaritySearch:
    """Find set pairs with Jaccard similarity of at least ``threshold_pct``%, within a tree or between two.

    ``tokens`` only needs to list tokens that may occur in another set; ``sizes`` gives the full set sizes.
    ``tree_sizes`` gives the number of consecutive sets in each of the one or two trees.
    """

    def __init__(
        self,
        tokens: RaggedArray,
        sizes: np.ndarray,
        tree_sizes: Sequence[int],
        threshold_pct: int,
    ):
        leaves, height = _build_leaf_level(tokens, sizes), 0
        while FAN_OUT**height < max(tree_sizes):
            height += 1
        groups = RaggedArray.of_lengths(np.arange(len(sizes)), tree_sizes)
        trees = [SignatureTree.over(members, leaves, height) for members in groups]
        self.left = trees[0]
        self.right = trees[-1]
        self.percent = threshold_pct
        self.set_count = len(sizes)
        self.step = min(STEP_PAIRS, max(1, STEP_WORDS // leaves.bitmaps.shape[1]))
        self.compared = 0

    def links(
        self, labels: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of matching set indices and their overlaps, emitting each pair once.

        If ``labels`` is given, node pairs whose sets all share one label are also pruned. The caller may
        update ``labels`` between steps.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self.left.levels) - 1, root, root)]
        while stack:
            height, a, b = stack.pop()
            if labels is not None:
                left_labels = self.left.common_labels(labels, height)[a]
                labels_differ = (left_labels < 0) | (
                    left_labels != self.right.common_labels(labels, height)[b]
                )
                a, b = a[labels_differ], b[labels_differ]
            a, b, overlap = self._within_reach(height, a, b)
            if height == 0:
                yield self.left.members[a], self.right.members[b], overlap
                continue
            a, b = self._children(height, a, b)
            for start in reversed(range(0, len(a), self.step)):
                stack.append(
                    (
                        height - 1,
                        a[start : start + self.step],
                        b[start : start + self.step],
                    )
                )

    def components(self) -> np.ndarray:
        """Label each set with the smallest index in its connected component.

        For near-duplicates, this is much cheaper than enumerating all pairs.
        """
        labels = np.arange(self.set_count)
        for a, b, _ in self.links(labels):
            while (labels[a] != labels[b]).any():
                np.minimum.at(
                    labels,
                    np.maximum(labels[a], labels[b]),
                    np.minimum(labels[a], labels[b]),
                )
                while (labels[labels] != labels).any():
                    labels[:] = labels[labels]
        return labels

    def _within_reach(
        self, height: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        left = self.left.levels[height]
        right = self.right.levels[height]
        self.compared += len(a)
        overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(overlap, np.minimum(left.fullest[a], right.fullest[b]))
        is_candidate = 100 * overlap >= self.percent * (
            left.smallest[a] + right.smallest[b] - overlap
        )
        return a[is_candidate], b[is_candidate], overlap[is_candidate]

    def _children(
        self, height: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        a_offsets, b_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a = (a[:, None] * FAN_OUT + a_offsets).ravel()
        b = (b[:, None] * FAN_OUT + b_offsets).ravel()
        is_valid = (a < len(self.left.levels[height - 1])) & (
            b < len(self.right.levels[height - 1])
        )
        if self.left is self.right:
            is_valid &= a < b if height == 1 else a <= b
        return a[is_valid], b[is_valid]


def _build_leaf_level(tokens: RaggedArray, sizes: np.ndarray) -> TreeLevel:
    """Build the leaf bitmaps, assigning one bit to each token that occurs in at least two sets."""
    codes, _ = pd.factorize(tokens.values)
    is_shared = np.bincount(codes) > 1
    bits = RaggedArray((np.cumsum(is_shared) - 1)[codes], tokens.offsets).where(
        is_shared[codes]
    )
    num_words = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(sizes) * num_words, np.uint64)
    word_indices = bits.spread(np.arange(len(sizes)) * num_words) + bits.values // 64
    np.add.at(
        bitmaps, word_indices, np.uint64(1) << (bits.values % 64).astype(np.uint64)
    )
    return TreeLevel(bitmaps.reshape(-1, num_words), sizes, bits.lengths)
