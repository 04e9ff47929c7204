"""Early churn indicators per customer: declining revenue, recent complaints and login inactivity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.dates import days_before, midnight, elapsed_days
from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    case_when,
    aliased_columns,
)
from holdfast.functions.numbers import TOLERANCE
from holdfast.operators.joins import left_join_salting_nulls
from holdfast.warehouse.customers import join_by_email
from holdfast.warehouse.rules import NO_ACTIVITY_DAYS

QUARTER_DAYS = 90

# login_gap is null for customers who never logged in, so they meet neither login_gap condition.
RISK_FLAG_RULES = [
    ("login_gap > 30 AND complaints_last_90d >= 2", "HIGH_RISK"),
    ("login_gap > 14 OR complaints_last_90d >= 1", "MEDIUM_RISK"),
]


def compute_revenue_trend(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compare each customer's revenue in the last 90 days with the prior 90 days, and count active months."""
    current_start = days_before(as_of, QUARTER_DAYS)
    prior_start = days_before(as_of, 2 * QUARTER_DAYS)
    in_prior_period = (
        f"transaction_date >= {prior_start} AND transaction_date < {current_start}"
    )
    customer_revenue = transactions.groupBy("erp_customer_id").agg(
        *aliased_columns(
            active_months="count(DISTINCT trunc(transaction_date, 'month'))",
            revenue_last_90d=f"sum(if(transaction_date >= {current_start}, transaction_amount, NULL))",
            revenue_prior_90d=f"sum(if({in_prior_period}, transaction_amount, NULL))",
        )
    )
    # Offsetting invoices can sum to just above zero due to floating-point error, so only divide above TOLERANCE.
    growth_rate = "(revenue_last_90d - revenue_prior_90d) / revenue_prior_90d"
    return customers.join(customer_revenue, "erp_customer_id", "left").selectExpr(
        "unified_customer_id",
        "coalesce(active_months, 0) AS active_months",
        "revenue_last_90d",
        "revenue_prior_90d",
        f"if(revenue_prior_90d > {TOLERANCE}, {growth_rate}, 0) AS revenue_trend_90d",
    )


def flag_complaint_login_risk(
    customers: DataFrame, cases: DataFrame, app_usage: DataFrame, as_of: date
) -> DataFrame:
    """Flag customers by their recent complaints and the time since their last app login."""
    complaints = cases.groupBy("sf_contact_id").agg(
        *aliased_columns(
            total_complaints="count(*)",
            complaints_last_90d=f"count_if(created_at >= {midnight(as_of, QUARTER_DAYS)})",
            last_complaint_at="max(created_at)",
        )
    )
    joined = left_join_salting_nulls(
        join_by_email(customers, app_usage),
        complaints,
        "sf_contact_id",
        "erp_customer_id",
    )
    return with_columns(
        joined, login_gap=elapsed_days("last_app_login", midnight(as_of))
    ).selectExpr(
        "unified_customer_id",
        "coalesce(total_complaints, 0) AS total_complaints",
        "coalesce(complaints_last_90d, 0) AS complaints_last_90d",
        "last_complaint_at",
        "last_app_login",
        *aliased_exprs(
            days_since_last_login=f"coalesce(login_gap, {NO_ACTIVITY_DAYS})",
            risk_flag=case_when(RISK_FLAG_RULES, "LOW_RISK"),
        ),
    )
