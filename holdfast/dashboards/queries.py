"""Dashboard queries that run on a lake's gold tables or directly on a directory of extracts.

For a lake, ``as_of`` defaults to the business date of its gold tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.dashboards import engagement, executive, worklist
from holdfast.warehouse.models import Warehouse


def executive_kpis(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the six executive KPIs with formatted card text."""
    return executive.compute_kpis(
        Warehouse.open(spark, data_dir, as_of).scored_customers
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return a dated snapshot of customer count and value per risk segment."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    return executive.compute_risk_distribution(
        warehouse.scored_customers, warehouse.as_of
    )


def risk_by_dimension(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarise risk by territory, customer group, tenure and digital status."""
    return executive.compute_risk_by_dimension(
        Warehouse.open(spark, data_dir, as_of).agg_churn_by_segment
    )


def bi_measures_cube(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the report measures for every combination of territory, group and risk segment."""
    return executive.build_measures_cube(
        Warehouse.open(spark, data_dir, as_of).scored_customers
    )


def worklist_top50(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the 50 highest-priority customers to call."""
    return worklist.build_call_list(
        Warehouse.open(spark, data_dir, as_of).high_risk_customers
    )


def worklist_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarise the retention workload by risk category and by recommended action."""
    return worklist.summarise_workload(
        Warehouse.open(spark, data_dir, as_of).high_risk_customers
    )


def open_complaints_top20(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the 20 highest-priority worklist customers with a complaint."""
    return worklist.select_urgent_complaints(
        Warehouse.open(spark, data_dir, as_of).high_risk_customers
    )


def score_band_histograms(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count customers per risk score band and per engagement health score band."""
    return engagement.build_score_histograms(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )


def digital_vs_not(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare risk and engagement between recent app users and all other customers."""
    return engagement.compare_app_users(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )


def activity_status(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarise customers by transaction recency band."""
    return engagement.summarise_by_activity_band(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )


def risk_vs_engagement(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return one risk vs. engagement scatter point per customer."""
    return engagement.build_scatter_points(
        Warehouse.open(spark, data_dir, as_of).customer_features
    )
