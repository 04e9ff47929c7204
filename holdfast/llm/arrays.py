"""NumPy views of Arrow batches, and the hashing of words, for the work done inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Work arrays are some tens of times the size of their text; this much keeps them near the CPU caches.
SLICE_BYTES = 1 << 20
# Spans up to this many bytes are hashed all at once, longer ones one by one.
SHORT_SPAN = 32

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Each row's entry of ``per_row``, once for each of its values."""
        return np.repeat(per_row, self.lengths, axis=0)

    def row_sums(self, per_value: np.ndarray) -> np.ndarray:
        """The sum of ``per_value`` over each row; 0 for an empty row."""
        sums = np.zeros((len(self), *per_value.shape[1:]))
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(
            per_value, self.offsets[:-1][filled], dtype=np.float64
        )
        return sums

    def where(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with the wanted values only."""
        kept = np.flatnonzero(wanted)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in ascending order, and how often the row holds each."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in ordered:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_first[self.offsets] = True
        firsts = np.flatnonzero(is_first)
        return RaggedArray(
            ordered.values[firsts[:-1]], np.searchsorted(firsts, self.offsets)
        ), np.diff(firsts)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Each row's values as they lie in memory."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def slices_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts that exceed ``max_bytes`` by one text at most."""
    runs = RaggedArray.of_bytes(texts).offsets[:-1] // max_bytes
    cuts = [*np.flatnonzero(np.diff(runs, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` holds about ``max_bytes``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], max_bytes)
    )


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A well-mixed permutation of the unsigned 64-bit integers: the finaliser of SplitMix64."""
    mixed = numbers ^ (numbers >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """An unsigned 64-bit hash of each span of bytes."""
    hashes = splitmix64(lengths.astype(np.uint64))
    unfinished = np.flatnonzero(lengths <= SHORT_SPAN)
    windows = sliding_uint64(data)
    for done in range(0, SHORT_SPAN, 8):
        unfinished = unfinished[lengths[unfinished] > done]
        block = (
            windows[starts[unfinished] + done]
            & LOW_BYTE_MASKS[np.minimum(lengths[unfinished] - done, 8)]
        )
        hashes[unfinished] = splitmix64(hashes[unfinished] ^ block)
    for span in np.flatnonzero(lengths > SHORT_SPAN):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def find_runs(kinds: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Where each row's runs of one non-zero kind start, and how long they are."""
    changes = np.ones(len(kinds.values) + 1, bool)
    changes[1:-1] = kinds.values[1:] != kinds.values[:-1]
    changes[kinds.offsets] = True
    inside = kinds.values != 0
    starts = np.flatnonzero(changes[:-1] & inside)
    lasts = np.flatnonzero(changes[1:] & inside)
    return (
        RaggedArray(starts, np.searchsorted(starts, kinds.offsets)),
        lasts - starts + 1,
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """The hashes of each text's words: runs without ASCII white space, with A-Z in lower case."""
    data = RaggedArray.of_bytes(texts)
    starts, lengths = find_runs(RaggedArray(~IS_SPACE.take(data.values), data.offsets))
    return RaggedArray(
        hash_spans(ASCII_LOWER.take(data.values), starts.values, lengths),
        starts.offsets,
    )
