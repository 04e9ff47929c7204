"""KPIs and risk breakdowns for the executive dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    literal,
    literals,
    lookup,
    aliased_columns,
)
from holdfast.functions.numbers import format_dollars, percent
from holdfast.warehouse.rules import (
    AT_RISK_SCORE,
    HIGH_RISK_SCORE,
    RISK_SEGMENTS,
    TENURE_SEGMENTS,
)

HIGH_RISK = f"churn_risk_score >= {HIGH_RISK_SCORE}"
AT_RISK = f"churn_risk_score >= {AT_RISK_SCORE}"
VALUE_AT_RISK = f"coalesce(sum(total_transaction_amount) FILTER (WHERE {AT_RISK}), 0)"
DIGITAL_ADOPTION = percent("count_if(is_digitally_active)", "count(*)")

KPI_MEASURES = {
    "total_customers": "count(*)",
    "high_risk_customers": f"count_if({HIGH_RISK})",
    "medium_risk_customers": f"count_if({AT_RISK} AND NOT {HIGH_RISK})",
    "avg_risk_score": "round(avg(churn_risk_score), 1)",
    "at_risk_revenue": VALUE_AT_RISK,
    "digital_adoption_pct": f"round({DIGITAL_ADOPTION}, 1)",
}
CHARTED_DIMENSIONS = ("territory", "customer_group", "tenure_segment", "digital_status")
REPORT_FILTERS = ("territory", "customer_group", "risk_segment")


def _label_sort_order(labels: list[str]) -> str:
    return lookup(
        "dimension_value", {label: position for position, label in enumerate(labels, 1)}
    )


def compute_kpis(scored_customers: DataFrame) -> DataFrame:
    """Return one row with the six KPIs and the formatted text for their dashboard cards."""
    return with_columns(
        scored_customers.agg(*aliased_columns(**KPI_MEASURES)),
        at_risk_revenue_text=format_dollars("at_risk_revenue"),
        digital_adoption_text="format_number(digital_adoption_pct, 1) || '%'",
    )


def compute_risk_distribution(scored_customers: DataFrame, as_of: date) -> DataFrame:
    """Compute the distribution of customers and their value across risk segments."""
    segments = scored_customers.groupBy("risk_segment").agg(
        *aliased_columns(
            customer_count="count(*)",
            segment_value="sum(total_transaction_amount)",
            avg_score="round(avg(churn_risk_score), 1)",
            sort_order=f"min({RISK_SEGMENTS.position('churn_risk_score')})",
        )
    )
    return segments.selectExpr(
        "risk_segment",
        "'Current' AS period",
        f"{literal(as_of)} AS snapshot_date",
        "customer_count",
        f"round({percent('customer_count', 'sum(customer_count) OVER ()')}, 1) AS percentage",
        "segment_value",
        "avg_score",
        "sort_order",
    )


def compute_risk_by_dimension(segment_totals: DataFrame) -> DataFrame:
    """Compute data for the four risk bar charts. Tenure keeps its natural order; the rest are ranked by risk."""
    risk_rank = (
        "rank() OVER (PARTITION BY dimension ORDER BY round(avg_risk_score, 1) DESC)"
    )
    at_risk_pct = percent("high_risk_count + medium_risk_count", "customer_count")
    tenure_order = _label_sort_order(TENURE_SEGMENTS.labels)
    return segment_totals.where(
        f"dimension IN ({literals(CHARTED_DIMENSIONS)})"
    ).selectExpr(
        "dimension",
        "dimension_value",
        "customer_count",
        "round(avg_risk_score, 1) AS avg_risk_score",
        "round(avg_engagement_score, 1) AS avg_engagement_score",
        "total_value",
        "high_risk_count",
        "medium_risk_count",
        *aliased_exprs(
            high_risk_pct=f"round({percent('high_risk_count', 'customer_count')}, 1)",
            at_risk_pct=f"round({at_risk_pct}, 1)",
            sort_order=f"if(dimension = 'tenure_segment', {tenure_order}, {risk_rank})",
        ),
    )


def build_measures_cube(scored_customers: DataFrame) -> DataFrame:
    """Pre-aggregate the report measures for every filter combination, so a BI tool only needs a lookup."""
    active_filters = ", ".join(
        f"if(grouping({name}) = 0, {literal(name)}, NULL)" for name in REPORT_FILTERS
    )
    measures = {
        "total_customers": "count(*)",
        "high_risk_customers": f"count_if({HIGH_RISK})",
        "at_risk_customers": f"count_if({AT_RISK})",
        "value_at_risk": VALUE_AT_RISK,
        "avg_risk_score": "avg(churn_risk_score)",
        "digital_adoption_pct": DIGITAL_ADOPTION,
    }
    cube = scored_customers.cube(*REPORT_FILTERS).agg(
        *aliased_columns(filters=f"concat_ws(',', {active_filters})", **measures)
    )
    return cube.selectExpr(
        "if(filters = '', 'none', filters) AS sliced_by", *REPORT_FILTERS, *measures
    )
