"""The feature store and the daily dashboard history, both partitioned by date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.dashboards.executive import KPI_MEASURES
from holdfast.functions.expressions import aliased_columns
from holdfast.history.point_in_time import get_features_as_of, score_customers_as_of
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse

FEATURE_STORE = ("ml", "feature_history")
DAILY_METRICS = ("gold", "dashboard_daily_metrics")


def backfill_features(
    warehouse: Warehouse, lake: Lake, dates: Sequence[date], recompute: bool = False
) -> DataFrame:
    """Write the features for ``dates`` and return the full feature store.

    Existing date partitions are skipped, so an interrupted backfill can resume. With ``recompute``
    they are overwritten instead. Partitions outside ``dates`` are never modified.
    """
    existing_dates = (
        set() if recompute else lake.stored_dates(*FEATURE_STORE, "as_of_date")
    )
    missing_dates = [d for d in dates if d not in existing_dates]
    if missing_dates:
        return lake.replace_dates(
            *FEATURE_STORE, get_features_as_of(warehouse, missing_dates), "as_of_date"
        )
    history = lake.read(*FEATURE_STORE)
    return history.select("as_of_date", *history.drop("as_of_date").columns)


def record_daily_metrics(
    warehouse: Warehouse, lake: Lake, dates: Sequence[date]
) -> DataFrame:
    """Write the dashboard KPIs as of each of ``dates`` and return the full history."""
    by_date = score_customers_as_of(warehouse, dates).groupBy(
        *aliased_columns(metric_date="as_of_date")
    )
    return lake.replace_dates(
        *DAILY_METRICS, by_date.agg(*aliased_columns(**KPI_MEASURES)), "metric_date"
    )
