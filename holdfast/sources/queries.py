"""Ingestion and export jobs over a folder of extracts.

If ``output_dir`` is omitted, a job writes to a new folder in the session's shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import new_scratch_dir
from holdfast.sources.bronze import ingest
from holdfast.sources.exports import profile_columns, export_tables
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake


def bronze_ingestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the eleven extracts into bronze tables and return a load summary.

    The ``audit.ingestion`` table also records the error for each failed extract.
    """
    return ingest(
        Extracts(spark, data_dir), Lake(spark, output_dir), outcomes=False
    ).drop("error")


def source_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every table as CSV, then read the files back and profile their columns."""
    return _export_and_profile(spark, data_dir, output_dir, "csv")


def source_export_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every table as JSON arrays, then read the files back and profile their columns."""
    return _export_and_profile(spark, data_dir, output_dir, "json").drop("position")


def _export_and_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: str
) -> DataFrame:
    folder = output_dir or new_scratch_dir(spark, "export")
    return profile_columns(
        spark, export_tables(spark, Extracts(spark, data_dir), folder, file_format)
    )
