"""Entry points that compute each warehouse model directly from a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.settings import AS_OF
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake
from holdfast.warehouse import customers, dimensions, profile, risk, staging
from holdfast.warehouse.models import Warehouse


def staging_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the eleven staging views and report their row and key counts."""
    views = staging.create_views(Extracts(spark, data_dir), Lake(spark, output_dir))
    return staging.summarize_keys(views)


def dim_customer_unified(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one master record per customer, resolved across the four source systems by e-mail."""
    return Warehouse.open(spark, data_dir, as_of).dim_customer_unified


def bridge_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every source identifier to its unified customer id."""
    return Warehouse.open(spark, data_dir).bridge_customer_ids


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return territories joined by name to per-region branch metrics."""
    return Warehouse.open(spark, data_dir).dim_geography


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their banking category."""
    return Warehouse.open(spark, data_dir).dim_product


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches from the manually maintained sheet, deduplicated by normalised name."""
    return dimensions.build_branch_dimension(
        Warehouse.open(spark, data_dir)["stg_branches"]
    )


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each invoice, joined to its customer."""
    return Warehouse.open(spark, data_dir).fct_transactions


def fct_support_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support cases with priority score and resolution time, joined to their customer."""
    return Warehouse.open(spark, data_dir).fct_support_cases


def fct_digital_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate app sessions and their events per user and day."""
    return Warehouse.open(spark, data_dir).fct_digital_engagement


def normalise_note_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format date strings in branch notes into dates."""
    return customers.parse_note_dates(
        Warehouse.open(spark, data_dir)["stg_customer_notes"]
    )


def customer_transaction_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return lifetime and recent transaction counts, amounts and recency per customer."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    metrics = profile.with_transactions(
        warehouse.master_records, warehouse.transactions, as_of
    )
    return metrics.selectExpr("unified_customer_id", *profile.TRANSACTION_COLUMNS)


def customer_support_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return total, open and high-priority case counts, resolution time and recency per customer."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    metrics = profile.with_support(
        warehouse.contacted_customers, warehouse.support_cases, as_of
    )
    return metrics.selectExpr("unified_customer_id", *profile.SUPPORT_COLUMNS)


def customer_engagement_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return lifetime and recent app usage per customer."""
    warehouse = Warehouse.open(spark, data_dir, as_of)
    metrics = profile.with_engagement(
        warehouse.master_records, warehouse.daily_engagement, as_of
    )
    return metrics.selectExpr("unified_customer_id", *profile.ENGAGEMENT_COLUMNS)


def customer_360(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return one row per customer covering identity, tenure, transactions, support, app usage and notes."""
    return Warehouse.open(spark, data_dir, as_of).customer_360


def customer_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's rule-based churn risk score, its four components, health score and segment."""
    scored = Warehouse.open(spark, data_dir, as_of).scored_customers
    return scored.selectExpr("unified_customer_id", *risk.SCORE_COLUMNS)


def customer_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the numeric churn feature table."""
    return Warehouse.open(spark, data_dir, as_of).customer_features


def agg_churn_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate risk, engagement and value metrics by five dimensions and overall."""
    return Warehouse.open(spark, data_dir, as_of).agg_churn_by_segment


def high_risk_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the retention worklist: at-risk customers with risk factors, an action and a priority."""
    return Warehouse.open(spark, data_dir, as_of).high_risk_customers
