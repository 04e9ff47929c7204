"""Exact order statistics without collecting a column into a single task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer. This module
counts rows per value first, then computes cumulative counts across range partitions to get each
value's exact ranks. Any percentile is then a regular aggregation over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, aliased_columns
from holdfast.operators.ordered import with_running_totals

# Aggregate expressions over the output of `compute_distribution`, grouped by its keys.
VALUE_COUNT = "coalesce(sum(weight), 0)"
MISSING_COUNT = "coalesce(sum(row_count - weight), 0)"
MEAN = "try_divide(sum(mass), sum(weight))"
SAMPLE_STD = (
    "CASE WHEN sum(weight) < 2 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE "
    "sqrt(sum(weight * pow(value - try_divide(mass_total, weight_total), 2)) / (sum(weight) - 1)) END"
)


def melt(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``value`` columns, casting the values to double."""
    numeric_df = df.selectExpr(
        *id_columns, *(f"double({name}) AS {name}" for name in features)
    )
    return numeric_df.unpivot(list(id_columns), list(features), "feature", "value")


def compute_distribution(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count and cumulative count.

    ``row_count`` counts the rows with that value; ``weight`` is the same but 0 for null.
    ``weight_so_far`` is the inclusive running total of ``weight``, and ``weight_total`` the group total.
    Additional ``aggregates`` are computed per value in the same pass.
    """
    counts_df = df.groupBy(*keys, "value").agg(
        *aliased_columns(
            row_count="count(*)",
            weight="count(value)",
            mass="value * count(*)",
            **aggregates,
        )
    )
    return with_running_totals(counts_df, keys, ["value"], "weight", "mass")


def percentile(fraction: float) -> str:
    """Build a SQL aggregate for the linearly interpolated value at position ``fraction * (n - 1)``."""
    position = f"({literal(fraction)} * (weight_total - 1))"
    lower = f"min(if(weight_so_far > floor({position}), value, NULL))"
    upper = f"min(if(weight_so_far > ceil({position}), value, NULL))"
    return f"({lower} + max({position} - floor({position})) * ({upper} - {lower}))"


def compute_quartiles(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``q1``, ``median`` and ``q3`` per group from the output of :func:`compute_distribution`."""
    return ranked_df.groupBy(*keys).agg(
        *aliased_columns(
            q1=percentile(0.25), median=percentile(0.5), q3=percentile(0.75)
        )
    )
