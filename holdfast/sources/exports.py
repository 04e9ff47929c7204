"""Export the raw tables as CSV or JSON and profile the files for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import aliased_columns
from holdfast.operators.sets import create_literal_df, union_all
from holdfast.session import map_concurrently
from holdfast.sources.extracts import Extracts, RawTables
from holdfast.sources.formats import WRITERS
from holdfast.sources.schemas import EXTRACTS, RAW_TABLES


def export_tables(
    spark: SparkSession, raw_tables: RawTables, folder: str, file_format: str
) -> dict[str, DataFrame]:
    """Write each non-empty raw table to a new folder and return the tables as read back.

    The output folder can itself be read as extracts. Existing exports are never overwritten.
    """
    exported = Extracts(spark, folder, file_format)

    def export_table(name: str) -> DataFrame:
        df = raw_tables[name]
        if df.isEmpty():
            return df
        WRITERS[file_format](df, exported.path(name))
        return exported[name]

    names = [table.name for table in EXTRACTS]
    return dict(zip(names, map_concurrently(spark, export_table, names)))


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for raw tables so that consumers can reconcile an export.

    ``position`` is the column's 1-based index when sorted by name. Each table is scanned once, and
    duplicate values are partially aggregated before the shuffle.
    """
    column_metadata, value_dfs = [], []
    for name, df in tables.items():
        types = sorted(RAW_TABLES[name].types.items())
        string_exprs = ", ".join(
            _canonical_string_sql(column, dtype) for column, dtype in types
        )
        exploded_df = df.selectExpr(
            f"posexplode(array({string_exprs})) AS (place, value)"
        )
        value_dfs.append(
            exploded_df.selectExpr(
                f"place + {len(column_metadata)} AS column_id", "value"
            )
        )
        column_metadata += [
            {
                "table_name": name,
                "column_name": column,
                "position": position,
                "kind": dtype,
            }
            for position, (column, dtype) in enumerate(types, 1)
        ]

    value_counts_df = (
        union_all(value_dfs)
        .groupBy("column_id", "value")
        .agg(*aliased_columns(repeats="count(*)"))
    )
    totals_df = value_counts_df.groupBy("column_id").agg(
        *aliased_columns(
            row_count="sum(repeats)",
            null_count="sum(if(value IS NULL, repeats, 0))",
            distinct_count="count(value)",
            total_chars="sum(repeats * length(value))",
        )
    )
    return (
        create_literal_df(
            spark,
            ({"column_id": i, **column} for i, column in enumerate(column_metadata)),
        )
        .join(totals_df, "column_id", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "position",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(null_count, 0) AS null_count",
            "coalesce(distinct_count, 0) AS distinct_count",
            "if(kind = 'string', coalesce(total_chars, 0), NULL) AS total_chars",
        )
    )


def _canonical_string_sql(column: str, dtype: str) -> str:
    """Return SQL for a string cast that preserves equality. Adding 0 normalizes -0.0 to 0.0."""
    canonical_exprs = {"timestamp": f"unix_micros({column})", "double": f"{column} + 0"}
    return f"string({canonical_exprs.get(dtype, column)})"
