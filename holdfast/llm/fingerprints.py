"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava,
2017) and b-bit storage (Li and Koenig, 2010). Fingerprints are computed map-side by a single SQL
expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from holdfast.llm.corpus import words
from holdfast.settings import SEED

# Number of probes per empty bin before falling back to ranking all non-empty bins.
DIRECT_PROBES = 8
HEX_DIGITS_PER_WORD = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often a lambda inside ``body`` refers to it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` values of ``bits`` bits each, over shingles of ``width`` lowercase words.

    A text shorter than ``width`` words forms a single shingle. Null and blank texts produce the empty
    shingle, so they only match each other. A fingerprint depends only on its text and is unaffected by
    duplicate rows, other columns or table size.
    """

    bins: int = 128
    bits: int = 4
    width: int = 5
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits (up to 16) must be powers of two that make 64 bits or more"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text as ``bins * bits / 4`` hexadecimal digits."""
        hashes = _let(words(lower(text)), self._sorted_shingle_hashes)
        return _let(_let(_let(hashes, self._bin_minima), self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null.

        Corrects for collisions: different minima share their low bits with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(position: Column) -> Column:
            a, b = (
                conv(substring(side, position, HEX_DIGITS_PER_WORD), 16, -10).cast(
                    "long"
                )
                for side in (left, right)
            )
            return _let(a.bitwiseXOR(b), count_nonzero_values)

        def count_nonzero_values(word: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(word, shift) for shift in range(self.bits)),
            )
            return bit_count(folded.bitwiseAND(lit(low_bit_mask).cast("long")))

        positions = sequence(
            lit(1), lit(self.bins * self.bits // 4), lit(HEX_DIGITS_PER_WORD)
        )
        mismatches = aggregate(
            positions, lit(0), lambda acc, position: acc + count_mismatches(position)
        )
        corrected = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return _let(
            corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _sorted_shingle_hashes(self, tokens: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                lit(self.seed), *(get(tokens, start + i) for i in range(self.width))
            )

        starts = sequence(lit(0), greatest(size(tokens) - self.width, lit(0)))
        return sort_array(transform(starts, hash_shingle))

    def _bin(self, value: Column) -> Column:
        """Derive the bin from the top bits of a hash, so sorting by hash also sorts by bin."""
        return (
            shiftright(value, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash."""
        minima = F.filter(
            hashes,
            lambda value, i: (i == 0) | (self._bin(value) != self._bin(hashes[i - 1])),
        )
        return map_from_entries(
            transform(minima, lambda value: struct(self._bin(value), value))
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence."""

        def get_bin_value(bin_id: Column, slots: Column) -> Column:
            def salted_hash(salt: Column) -> Column:
                return xxhash64(lit(self.seed), bin_id, salt)

            probes = (
                pmod(salted_hash(lit(-1 - attempt)), self.bins)
                for attempt in range(DIRECT_PROBES)
            )
            ranked = transform(
                map_keys(minima),
                lambda key: shiftrightunsigned(salted_hash(key), 32) * self.bins + key,
            )
            candidates = [bin_id, *probes, array_min(ranked) % self.bins]
            return coalesce(
                *(get(slots, candidate.cast("int")) for candidate in candidates)
            )

        bin_ids = sequence(lit(0), lit(self.bins - 1))
        return _let(
            transform(bin_ids, lambda bin_id: try_element_at(minima, bin_id)),
            # Rehash with the bin id to avoid correlated collisions across copies of the same minimum.
            lambda slots: transform(
                bin_ids, lambda bin_id: xxhash64(get_bin_value(bin_id, slots), bin_id)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(start: Column) -> Column:
            low_bits = (
                values[start + slot].bitwiseAND(2**self.bits - 1)
                for slot in range(bins_per_word)
            )
            word = reduce(
                add,
                (
                    shiftleft(value, slot * self.bits)
                    for slot, value in enumerate(low_bits)
                ),
            )
            return lpad(F.hex(word), HEX_DIGITS_PER_WORD, "0")

        starts = sequence(lit(0), lit(self.bins - 1), lit(bins_per_word))
        return lower(array_join(transform(starts, pack_word), ""))
