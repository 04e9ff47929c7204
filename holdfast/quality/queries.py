"""Entry points for running data quality checks directly on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.quality import column_tests, freshness, relationships
from holdfast.settings import AS_OF
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse


def data_tests(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run all declared not-null and uniqueness tests and return the results."""
    return column_tests.run_tests(
        Warehouse.open(spark, data_dir, as_of).with_customers_resolved_once()
    )


def store_test_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write rows that fail a test to the audit tables and return the failing values."""
    warehouse = Warehouse.open(spark, data_dir, as_of).with_customers_resolved_once()
    return column_tests.store_failures(warehouse, Lake(spark, output_dir))


def relationship_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and values for each declared foreign key."""
    return relationships.check_foreign_keys(Warehouse.open(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the age of each source's latest record at the time of the daily load."""
    return freshness.check_freshness(
        Extracts(spark, data_dir), freshness.get_load_time(as_of)
    )
