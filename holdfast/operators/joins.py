"""Skew-resistant joins against per-key aggregates.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle.
A side that was just aggregated on the join key does not, so these joins handle hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions.expressions import with_columns, aliased_columns
from holdfast.session import get_shuffle_partitions

NUM_SALTS = 4096
MIN_SALTS = 64
SIEVE_BITS = 1 << 24


def left_join_salting_nulls(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join on a frequently null key, salting null keys with ``spread_by`` to avoid skew."""
    condition = expr(f"coalesce({key}, {spread_by}) = _key AND {key} IS NOT NULL")
    return rows.join(lookup_df.withColumnRenamed(key, "_key"), condition, "left").drop(
        "_key"
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df``, using all of its columns as the join key.

    The join also includes a hash of the key. This prevents upstream and downstream operators from
    sharing the join's partitioning, which allows AQE to split a hot key.
    """
    keys = keys_df.columns
    key_hash = f"xxhash64({', '.join(keys)}) AS _hash"
    hashed_keys_df = keys_df.distinct().selectExpr(key_hash, "*")
    matched_df = rows.selectExpr(key_hash, "*").join(
        hashed_keys_df, ["_hash", *keys], "left_semi"
    )
    return matched_df.selectExpr(*rows.columns)


def bitmap_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the :func:`semi_join` result without shuffling ``rows``.

    The hashes of ``keys_df`` are broadcast as a fixed-size bitmap. False positives increase as it fills.
    """
    bit = f"pmod(xxhash64({', '.join(keys_df.columns)}), {SIEVE_BITS})"
    word = f"{bit} div 64"
    mask = f"shiftleft(1L, int({bit} % 64))"
    bitmap_df = keys_df.groupBy(*aliased_columns(_word=word)).agg(
        *aliased_columns(_bits=f"bit_or({mask})")
    )
    return rows.join(
        broadcast(bitmap_df),
        expr(f"_word = {word} AND (_bits & {mask}) != 0"),
        "left_semi",
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys to handle heavy skew in ``rows``, which is read twice.

    Rows are salted by a hash of ``spread_by``. Each row of ``lookup_df`` is replicated only to the
    salts its key uses, so a rare key costs no more than in a regular join.
    """
    num_salts = max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {num_salts}) AS _salt"
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``keys`` but salted to avoid skew.

    ``aggregates`` maps a new column to ``(function, argument)``, where the function is ``sum``, ``min``
    or ``max``. Rows are salted by ``spread_by`` and pre-aggregated per salt, so the window processes at
    most ``NUM_SALTS`` rows per group, and a small group uses no more salts than it has rows. The keys
    must not be null.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {NUM_SALTS}) AS _salt"
    )
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *aliased_columns(
            **{
                name: f"{function}({sql})"
                for name, (function, sql) in aggregates.items()
            }
        )
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    merge_exprs = {
        name: f"{function}({name}) {window}"
        for name, (function, _) in aggregates.items()
    }
    return salted_df.join(
        with_columns(partial_df, **merge_exprs), [*keys, "_salt"]
    ).drop("_salt")
