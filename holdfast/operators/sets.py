"""Unions, literal DataFrames and labelled grouping sets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import (
    LiteralValue,
    explode_rows,
    case_when,
    literal,
    aliased_columns,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, LiteralValue]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as report lines, without using Python workers."""
    literal_rows = (
        {name: literal(value) for name, value in row.items()} for row in rows
    )
    return spark.sql(f"SELECT {explode_rows(literal_rows)}")


def aggregate_by_dimensions(
    df: DataFrame,
    dimensions: Sequence[str],
    overall: bool = False,
    within: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    """Aggregate by each string dimension separately, and optionally overall, in one scan and shuffle.

    ``dimension`` holds the column name or 'overall', and ``dimension_value`` holds its value. Null
    values form their own group. The ``within`` columns are included in every grouping set.
    """
    grouping_sets = [[name] for name in dimensions] + ([[]] if overall else [])
    dimension_expr = case_when(
        ((f"grouping({name}) = 0", name) for name in dimensions), "overall"
    )
    grouped = df.groupingSets(
        [[*within, *names] for names in grouping_sets], *within, *dimensions
    )
    grouped = grouped.agg(*aliased_columns(dimension=dimension_expr, **measures))
    value_expr = f"coalesce({', '.join(dimensions)}) AS dimension_value"
    return grouped.selectExpr(*within, "dimension", value_expr, *measures)
