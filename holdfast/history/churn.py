"""Observed customer churn: churn dates and monthly reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, aliased_columns
from holdfast.history.point_in_time import score_customers_as_of
from holdfast.operators.sets import aggregate_by_dimensions
from holdfast.warehouse.models import Warehouse

REPORT_DIMENSIONS = ("territory", "customer_group", "risk_segment")
ALL_CUSTOMERS = "All Customers"


def with_churn_date(customers: DataFrame, closures: DataFrame) -> DataFrame:
    """Add ``churn_date``: the earliest closure date for each ``erp_customer_id``, or null."""
    churn_dates = closures.groupBy(*aliased_columns(erp_customer_id="customer")).agg(
        *aliased_columns(churn_date="min(closed_date)")
    )
    return customers.join(churn_dates, "erp_customer_id", "left")


def get_churn_dates(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Return each customer's ``churn_date`` and any ``extra_cols``, based on their current master record."""
    customers = with_churn_date(
        warehouse.master_records, warehouse.raw["erp_account_closures"]
    )
    return customers.select("unified_customer_id", "churn_date", *extra_cols)


def build_monthly_report(warehouse: Warehouse, month_ends: Sequence[date]) -> DataFrame:
    """Report churn and lost value for the month after each of ``month_ends``, overall and by dimension.

    A month's opening cohort is the customers at the previous month end who have not yet churned. Risk segment
    and value are taken as of that date, so the report shows how well the segments predicted churn.
    """
    opening_snapshots = score_customers_as_of(warehouse, month_ends).selectExpr(
        "unified_customer_id",
        "date_add(as_of_date, 1) AS month",
        "risk_segment",
        "total_transaction_amount",
    )
    customers = opening_snapshots.join(
        get_churn_dates(warehouse, "territory", "customer_group"), "unified_customer_id"
    )
    customers = with_columns(
        customers.where("churn_date IS NULL OR churn_date >= month"),
        churned="churn_date <= last_day(month)",
    )
    report = aggregate_by_dimensions(
        customers,
        REPORT_DIMENSIONS,
        overall=True,
        within=["month"],
        opening_customers="count(*)",
        churned_customers="count_if(churned)",
        churn_rate="count_if(churned) / count(*)",
        lost_value="coalesce(sum(total_transaction_amount) FILTER (WHERE churned), 0)",
    )
    return with_columns(
        report,
        dimension_value=f"if(dimension = 'overall', '{ALL_CUSTOMERS}', dimension_value)",
    )
