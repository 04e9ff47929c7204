"""Pearson correlation for every pair of columns, using pairwise-complete observations.

MLlib's correlation matrix does not support pairwise deletion of missing values, and hundreds of ``corr``
aggregates exceed codegen limits. Instead, each Arrow batch is reduced to moments by matrix
multiplication, and Spark merges the moments for each pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_exprs, literals, aliased_columns

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Means and centred sums of products for column indices a and b over n rows.
MOMENTS_SCHEMA = "a long, b long, n long, mean_a double, mean_b double, aa double, bb double, ab double"


def _pair_moments(matrix: np.ndarray) -> pa.RecordBatch:
    """Compute pairwise moments for a matrix whose columns are each fully populated or all NaN."""
    # Shift by the first row so that constant columns have exactly zero variance.
    shifted = matrix - matrix[0]
    means = matrix[0] + shifted.mean(axis=0)
    centred = shifted - shifted.mean(axis=0)
    comoments = centred.T @ centred
    valid_cols = np.flatnonzero(~np.isnan(means))
    a, b = (valid_cols[indices] for indices in np.triu_indices(len(valid_cols), 1))
    moments = {
        "a": a,
        "b": b,
        "n": np.full(len(a), len(matrix)),
        "mean_a": means[a],
        "mean_b": means[b],
        "aa": comoments[a, a],
        "bb": comoments[b, b],
        "ab": comoments[a, b],
    }
    return pa.record_batch(moments)


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the moments of each batch, grouping rows by their missing-value pattern."""
    for batch in batches:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch]
        )
        is_missing = np.isnan(matrix)
        _, pattern_ids = np.unique(
            is_missing[:, is_missing.any(axis=0)], axis=0, return_inverse=True
        )
        for pattern_id in np.unique(pattern_ids):
            yield _pair_moments(matrix[pattern_ids == pattern_id])


def _pooled_comoment_sql(x: str, y: str) -> str:
    """Build SQL for the pooled co-moment: the within-batch term plus the between-batch term."""
    between = (
        f"sum(n * mean_{x} * mean_{y}) - sum(n * mean_{x}) * sum(n * mean_{y}) / sum(n)"
    )
    return f"(sum({x}{y}) + ({between}))"


def _has_variance_sql(x: str) -> str:
    return f"(sum({x}{x}) > 0 OR min(mean_{x}) < max(mean_{x}))"


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for each ``column_a`` and every later ``column_b``.

    The correlation is null if either column is constant over the pair's complete rows.
    """
    numeric_df = df.selectExpr(*(f"double({name})" for name in columns))
    coefficient = f"{_pooled_comoment_sql('a', 'b')} / sqrt({_pooled_comoment_sql('a', 'a')}) / sqrt({_pooled_comoment_sql('b', 'b')})"
    correlations_df = (
        numeric_df.mapInArrow(_batch_moments, MOMENTS_SCHEMA)
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                pair_count="sum(n)",
                correlation=f"if({_has_variance_sql('a')} AND {_has_variance_sql('b')}, "
                f"greatest(least({coefficient}, 1), -1), NULL)",
            )
        )
    )
    last_idx = len(columns) - 1
    pairs_df = df.sparkSession.range(0, last_idx, 1, 1)
    pairs_df = pairs_df.selectExpr(
        "id AS a", f"explode(sequence(id + 1, {last_idx})) AS b"
    )
    names_sql = f"array({literals(columns)})"
    return pairs_df.join(correlations_df, ["a", "b"], "left").selectExpr(
        *aliased_exprs(
            column_a=f"{names_sql}[int(a)]", column_b=f"{names_sql}[int(b)]"
        ),
        "coalesce(pair_count, 0) AS pair_count",
        "correlation",
    )
