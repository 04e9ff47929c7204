"""Entry points for the insight queries, each computed directly from a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.insights import (
    app_usage,
    campaigns,
    follow_up,
    outreach,
    signals,
    territories,
)
from holdfast.settings import AS_OF
from holdfast.warehouse.models import Warehouse


def revenue_trend_90d(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each customer's revenue in the last 90 days with the prior 90 days."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    return signals.compute_revenue_trend(
        warehouse.master_records, warehouse.transactions, as_of
    )


def complaint_login_risk_flag(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag customers as high, medium or low risk from recent complaints and days since the last app login."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    return signals.flag_complaint_login_risk(
        warehouse.contacted_customers,
        warehouse.support_cases,
        warehouse.app_usage,
        as_of,
    )


def territory_hierarchy_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate customer counts, risk and value for each territory, including its descendants."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    return territories.roll_up(
        warehouse.raw["erp_territories"], warehouse.scored_customers
    )


def retention_ab_test(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare churn among at-risk customers by whether their planned outreach was completed."""
    return outreach.estimate_outreach_effect(Warehouse.open(spark, data_dir, as_of))


def campaign_effects(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare 90-day account closure rates between treatment and control for each randomised campaign."""
    raw = Warehouse.open(spark, data_dir, as_of).raw
    tables = (
        raw["erp_campaign_assignments"],
        raw["erp_account_closures"],
        raw["erp_customers"],
    )
    return campaigns.estimate_campaign_effects(*tables, as_of)


def worklist_follow_up(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each worklist customer's follow-up status: contacted, overdue, planned or overlooked."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    tasks = warehouse["stg_sf_tasks"]
    contacts = warehouse["stg_sf_contacts"]
    return follow_up.with_follow_up_status(
        warehouse.high_risk_customers, tasks, contacts, as_of
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 30-day and 90-day active app users."""
    return app_usage.estimate_active_users(
        Warehouse.open(spark, data_dir)["stg_app_sessions"]
    )


def most_used_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most used app feature."""
    warehouse = Warehouse.open(spark, data_dir)
    return app_usage.get_favourite_features(
        warehouse["stg_app_events"], warehouse.master_records
    )


def app_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage of each app feature by platform and payload source."""
    warehouse = Warehouse.open(spark, data_dir)
    return app_usage.aggregate_monthly_feature_usage(
        warehouse["stg_app_events"], warehouse["stg_app_sessions"]
    )
