"""Chart datasets comparing churn risk with app usage and account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import Bands, explode_rows, literal, aliased_columns
from holdfast.warehouse.rules import AT_RISK_SCORE, HIGH_RISK_SCORE

AVG_RISK = "round(avg(churn_risk_score), 1)"

# Chart band labels and their thresholds, as a score or days of inactivity.
RISK_BANDS = Bands(
    ">=",
    [
        (80, "80-100 (Critical)"),
        (60, "60-79 (High)"),
        (40, "40-59 (Medium)"),
        (20, "20-39 (Low)"),
    ],
    "0-19 (Minimal)",
)
ENGAGEMENT_BANDS = Bands(
    ">=",
    [
        (80, "Highly Engaged (80-100)"),
        (60, "Engaged (60-79)"),
        (40, "Moderate (40-59)"),
        (20, "Low Engagement (20-39)"),
    ],
    "Minimal (0-19)",
)
ACTIVITY_BANDS = Bands(
    "<=",
    [
        (7, "Active (< 7 days)"),
        (30, "Recent (7-30 days)"),
        (60, "Cooling (30-60 days)"),
        (90, "At Risk (60-90 days)"),
    ],
    "Inactive (90+ days)",
)
SCATTER_COLOURS = Bands(
    ">=", [(HIGH_RISK_SCORE, "High Risk"), (AT_RISK_SCORE, "Medium Risk")], "Low Risk"
)


def build_score_histograms(features: DataFrame) -> DataFrame:
    """Count customers in five risk score bands and five engagement health score bands."""
    charts = {
        "risk": (RISK_BANDS, "churn_risk_score"),
        "engagement": (ENGAGEMENT_BANDS, "engagement_health_score"),
    }
    band_rows_expr = explode_rows(
        {
            "chart": literal(chart),
            "band": bands.label(score_col),
            "band_order": bands.position(score_col),
        }
        for chart, (bands, score_col) in charts.items()
    )
    return (
        features.selectExpr("churn_risk_score", band_rows_expr)
        .groupBy("chart", "band", "band_order")
        .agg(*aliased_columns(customer_count="count(*)", avg_risk_score=AVG_RISK))
    )


def compare_app_users(features: DataFrame) -> DataFrame:
    """Return two summary rows: customers who used the app in the last 30 days, and all others."""

    def build_segment_aggs(segment: str, condition: str) -> dict[str, str]:
        filter_clause = f"FILTER (WHERE {condition})"
        return {
            "segment": literal(segment),
            "customers": f"count(*) {filter_clause}",
            "avg_risk_score": f"round(avg(churn_risk_score) {filter_clause}, 1)",
            "avg_engagement_score": f"round(avg(engagement_health_score) {filter_clause}, 1)",
            "total_sessions_30d": f"sum(sessions_last_30d) {filter_clause}",
            "avg_sessions_per_customer": f"round(avg(sessions_last_30d) {filter_clause}, 1)",
        }

    active_aggs = build_segment_aggs("Digital Active", "sessions_last_30d > 0")
    inactive_aggs = build_segment_aggs("Not Digital Active", "sessions_last_30d = 0")
    inactive_aggs.update(total_sessions_30d="0L", avg_sessions_per_customer="0D")
    return features.selectExpr(explode_rows([active_aggs, inactive_aggs]))


def summarise_by_activity_band(features: DataFrame) -> DataFrame:
    """Aggregate customer count, risk and value by transaction recency band."""
    days_col = "days_since_last_transaction"
    bands = aliased_columns(
        activity_status=ACTIVITY_BANDS.label(days_col),
        band_order=ACTIVITY_BANDS.position(days_col),
    )
    return features.groupBy(*bands).agg(
        *aliased_columns(
            customer_count="count(*)",
            avg_risk_score=AVG_RISK,
            total_value="sum(total_transaction_amount)",
        )
    )


def build_scatter_points(features: DataFrame) -> DataFrame:
    """Return one point per customer for the risk vs. engagement scatter plot, sized by value."""
    return features.selectExpr(
        "unified_customer_id",
        "churn_risk_score",
        "engagement_health_score",
        "total_transaction_amount AS customer_value",
        f"{SCATTER_COLOURS.label('churn_risk_score')} AS risk_category",
    )
