"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.sources.schemas import RAW_TABLES


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = RAW_TABLES) -> pa.Table:
    """Run a DuckDB query against the Parquet ``tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type, f"{left.name} is {left.type}, not {right.type}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"


def _sorted_rows(table: pa.Table) -> Sequence[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect the rows as dicts indexed by key, asserting that the key is unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {itemgetter(*keys)(record): record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def roc_auc(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (churned, retained) customer pairs ranked correctly."""
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    pairwise_diffs = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return float((1 + np.sign(pairwise_diffs)).mean() / 2)
