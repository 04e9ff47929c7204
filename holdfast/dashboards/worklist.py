"""Views of the retention worklist for the outreach team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from holdfast.functions.numbers import format_dollars
from holdfast.operators.sets import aggregate_by_dimensions


def select_top_priority(worklist: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` customers by priority, with their ``priority_rank``.

    Each task keeps only its partition's top N, so the ranking window never sees more than ``limit`` rows.
    """
    priority_order = [
        desc("priority_score"),
        desc("lifetime_value"),
        asc("unified_customer_id"),
    ]
    top_customers = worklist.orderBy(*priority_order).limit(limit)
    return top_customers.withColumn(
        "priority_rank", row_number().over(Window.orderBy(*priority_order))
    )


def build_call_list(worklist: DataFrame, limit: int = 50) -> DataFrame:
    """Return the highest-priority customers to call, formatted for display."""
    return select_top_priority(worklist, limit).selectExpr(
        "priority_rank",
        "unified_customer_id",
        "customer_name",
        "email",
        "territory",
        "risk_category",
        "churn_risk_score AS risk_score",
        "priority_score",
        f"{format_dollars('lifetime_value')} AS lifetime_value_text",
        "risk_factors",
        "recommended_action",
        "days_since_last_transaction AS days_inactive",
        "ifnull(date_format(last_transaction_date, 'MMM dd, yyyy'), 'Never') AS last_activity",
    )


def select_urgent_complaints(worklist: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top-ranked customers with an open or high-priority case."""
    return select_top_priority(
        worklist.where("contains(risk_factors, 'complaint')"), limit
    ).selectExpr(
        "priority_rank",
        "unified_customer_id",
        "customer_name",
        "email",
        "territory",
        "risk_category",
        "churn_risk_score",
        "lifetime_value",
        "risk_factors",
        "priority_score",
    )


def summarise_workload(worklist: DataFrame) -> DataFrame:
    """Aggregate customer count and value at risk by risk category and by recommended action."""
    summary = aggregate_by_dimensions(
        worklist,
        ["risk_category", "recommended_action"],
        customer_count="count(*)",
        total_value_at_risk="sum(lifetime_value)",
        avg_risk_score="round(avg(churn_risk_score), 1)",
        avg_days_inactive="round(avg(days_since_last_transaction))",
    )
    return summary.withColumnsRenamed(
        {"dimension": "grouped_by", "dimension_value": "group_value"}
    )
