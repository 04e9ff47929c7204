"""Plan how to pack pieces into sequences using only their length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021): enumerate all patterns of a
few lengths that fill a sequence, then fit their repeat counts to match the histogram. The counts are
rounded, and the remaining pieces are packed by best-fit decreasing. Running time and plan size are
bounded in terms of the sequence length, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np


@dataclass(frozen=True)
class SequenceLayout:
    """A layout shared by ``repeats`` sequences: ``runs`` of (length, count) and ``free`` unused tokens."""

    runs: tuple[tuple[int, int], ...]
    repeats: int
    free: int

    def plus(self, length: int, count: int, repeats: int) -> SequenceLayout:
        return SequenceLayout(
            (*self.runs, (length, count)), repeats, self.free - length * count
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, depth: int = 3, resolution: int = 512
) -> list[SequenceLayout]:
    """Return layouts that hold exactly the pieces in ``histogram`` (length: count).

    Patterns have up to ``depth`` pieces, whose lengths are rounded up to one of ``resolution`` steps.
    """
    step = -(-capacity // resolution)
    num_steps = capacity // step
    remaining = Counter(histogram)
    demand = np.zeros(num_steps + 2, np.int64)
    for length, count in remaining.items():
        demand[-(-length // step)] += count
    # A piece that fills a sequence needs no pattern.
    demand = demand[:num_steps]

    patterns = enumerate_full_patterns(num_steps, depth)
    fitted_repeats = fit_repeats(patterns, demand)
    layouts = []
    for index in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(np.rint(fitted_repeats))
    ]:
        size_counts = Counter(size for size in patterns[index].tolist() if size)
        repeats = min(
            round(fitted_repeats[index]),
            *(int(demand[size]) // n for size, n in size_counts.items()),
        )
        new_layouts = [SequenceLayout((), repeats, capacity)]
        for size in size_counts.elements():
            demand[size] -= repeats
            lengths = range(size * step, (size - 1) * step, -1)
            new_layouts = [
                part
                for layout in new_layouts
                for part in _extend_layout(layout, lengths, remaining)
            ]
        layouts += new_layouts
    return best_fit_decreasing(layouts, remaining, capacity)


def enumerate_full_patterns(num_steps: int, depth: int) -> np.ndarray:
    """Return all integer partitions of ``num_steps`` into two to ``depth`` parts, as zero-padded rows."""

    def iter_partitions(
        total: int, max_parts: int, max_size: int
    ) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield (0,) * max_parts
            return
        for first in range(min(total, max_size), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in iter_partitions(total - first, max_parts - 1, first)
            )

    return np.array(
        [*iter_partitions(num_steps, depth, num_steps - 1)], np.int64
    ).reshape(-1, depth)


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that best match ``demand``, the number of pieces of each size.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are sizes, so
    little is lost in rounding. Squared residuals are weighted by size because small pieces are easy to pack.
    """
    weights = np.sqrt(np.arange(len(demand)))
    target = weights * demand
    tolerance = 1e-9 * np.max(weights * target, initial=0)
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(demand)))
    gram = np.zeros((0, 0))
    for _ in range(6 * len(demand) if len(patterns) else 0):
        neg_gradient = (weights * (target - repeats @ columns))[patterns.T].sum(axis=0)
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        column = weights * np.bincount(
            patterns[neg_gradient.argmax()], minlength=len(demand)
        )
        active = np.append(active, neg_gradient.argmax())
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while (solution := np.linalg.solve(gram, columns @ target)).min() < 0:
            # Step towards the unconstrained solution until the first count reaches zero, then drop that pattern.
            step_sizes = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = step_sizes > step_sizes.min()
            repeats = (repeats + step_sizes.min() * (solution - repeats))[keep_mask]
            active = active[keep_mask]
            columns = columns[keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        repeats = solution
    return np.bincount(active, repeats, len(patterns))


def _extend_layout(
    layout: SequenceLayout, lengths: range, remaining: Counter
) -> Iterator[SequenceLayout]:
    """Add one piece to each sequence, consuming the first of ``lengths`` still available in ``remaining``."""
    num_needed = layout.repeats
    for length in lengths:
        if num_assigned := min(num_needed, remaining[length]):
            remaining[length] -= num_assigned
            num_needed -= num_assigned
            yield layout.plus(length, 1, num_assigned)


def best_fit_decreasing(
    layouts: list[SequenceLayout], hist: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack the pieces in ``hist``, longest first, into the fullest sequence that fits them, or a new one."""
    free_space = attrgetter("free")
    layouts = sorted(layouts, key=free_space)
    for length, count in sorted(hist.items(), reverse=True):
        while count:
            index = bisect_left(layouts, length, key=free_space)
            target = (
                layouts.pop(index)
                if index < len(layouts)
                else SequenceLayout((), count, capacity)
            )
            per_sequence = min(target.free // length, count)
            repeats = min(target.repeats, count // per_sequence)
            count -= per_sequence * repeats
            insort(layouts, target.plus(length, per_sequence, repeats), key=free_space)
            if target.runs and repeats < target.repeats:
                insort(
                    layouts,
                    SequenceLayout(target.runs, target.repeats - repeats, target.free),
                    key=free_space,
                )
    return layouts
