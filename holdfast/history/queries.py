"""Entry points for running the history jobs on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.history import churn, migration, stores
from holdfast.history.point_in_time import month_ends, month_to_date
from holdfast.settings import AS_OF
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse


def feature_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill the feature store for the last twelve month ends."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    return stores.backfill_features(
        warehouse, Lake(spark, output_dir), month_ends(as_of)
    )


def risk_segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report monthly risk segment migration by customer count and value over eleven months."""
    return migration.compute_segment_migration(
        Warehouse.open(spark, data_dir, as_of), month_ends(as_of)
    )


def monthly_churn_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report monthly customer and value churn over eleven months, overall and by territory, group and risk."""
    return churn.build_monthly_report(
        Warehouse.open(spark, data_dir, as_of), month_ends(as_of)[:-1]
    )


def dashboard_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Record the dashboard KPIs for each day of the month through ``as_of``."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    dates = month_to_date(as_of)
    return stores.record_daily_metrics(warehouse, Lake(spark, output_dir), dates)
