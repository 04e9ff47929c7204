"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row under the SQL ordering ``order_by``.

    Spark plans this filter as a partial ``WindowGroupLimit`` before the shuffle: each map task
    emits at most one row per key, so a hot key cannot overload one task. Unlike ``min_by`` over a
    struct, it also lets unused columns be pruned from the scan.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .where("_place = 1")
        .drop("_place")
    )
