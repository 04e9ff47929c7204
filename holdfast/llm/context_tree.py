"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) computed from byte counts.

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of the byte,
has its own tree over the preceding bytes. Each node holds a Krichevsky-Trofimov (KT) estimate, and its
weighted probability is the mean of the KT probability and the product of its children's weighted
probabilities. The estimate is independent of observation order, so training only needs counts.

A *gram* packs a byte and its context into one integer, with the byte in the lowest position and the most
recent context byte in the highest. Node keys use the same layout, with the decision (1 to 255) in place
of the byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import LOW_BYTE_MASKS, RaggedArray, sliding_uint64

# Never occurs in valid UTF-8. Terminates each text and pads the context before its first byte.
BOUNDARY = b"\xff"


def grams_of(texts: pa.Array, depth: int) -> RaggedArray:
    """Extract the grams of each lowercased, whitespace-normalised text, including its terminator."""
    streams = [
        BOUNDARY * depth + b" ".join(text.lower().split()) + BOUNDARY
        for text in texts.to_pylist()
    ]
    data = RaggedArray.of_lengths(
        np.frombuffer(b"".join(streams), np.uint8), [*map(len, streams)]
    )
    is_full_window = np.ones(len(data.values), bool)
    is_full_window[data.offsets[1:, None] - np.arange(1, depth + 1)] = False
    windows = sliding_uint64(data.values)[is_full_window]
    grams = (windows & LOW_BYTE_MASKS[depth]) << 8 | (windows >> 8 * depth) & 255
    return RaggedArray.of_lengths(grams.view(np.int64), data.lengths - depth)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([*map(math.lgamma, unique_values.tolist())])[inverse]


@dataclass(frozen=True)
class NodeCounts:
    """Bit counts and child log probabilities by node key. Keys may contain duplicates.

    ``log_below`` is ``None`` at the maximum depth, where nodes have no children.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray | None

    @classmethod
    def of_bit(cls, grams: np.ndarray, counts: np.ndarray, bit: int) -> NodeCounts:
        """Build the node counts for one bit of each gram's byte. Bit 7 is encoded first."""
        decisions = (grams & 255 | 256) >> (bit + 1)
        ones = counts * (grams >> bit & 1)
        return cls(grams & ~255 | decisions, counts - ones, ones, None)


@dataclass(frozen=True)
class WeightedPrediction:
    """The probability of a 1 bit for each ``NodeCounts`` entry, expressed as ``fixed + passed * p``.

    ``p`` is the prediction of the nodes below the weighted levels; ``passed`` is 0 if there are none.
    """

    fixed: np.ndarray
    passed: np.ndarray


def weight_levels(
    counts: NodeCounts, num_levels: int
) -> tuple[WeightedPrediction, NodeCounts]:
    """Weight ``num_levels`` levels bottom-up and return the prediction and the next level's counts."""
    node_idx = np.arange(len(counts.keys))
    intercept = np.zeros(len(node_idx))
    slope = np.ones(len(node_idx))
    for _ in range(num_levels):
        keys, parent_idx = np.unique(counts.keys, return_inverse=True)
        zeros = np.bincount(parent_idx, counts.zeros)
        ones = np.bincount(parent_idx, counts.ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if counts.log_below is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(parent_idx, counts.log_below))
            log_weighted = log_total - math.log(2)
            kt_weight = np.exp(log_kt - log_total)
        node_idx = parent_idx[node_idx]
        kt_estimate = (ones + 0.5) / (zeros + ones + 1)
        intercept = (kt_weight * kt_estimate)[node_idx] + (
            1 - kt_weight[node_idx]
        ) * intercept
        slope = (1 - kt_weight[node_idx]) * slope
        counts = NodeCounts(keys >> 16 << 8 | keys & 255, zeros, ones, log_weighted)
    return WeightedPrediction(intercept, slope), counts
