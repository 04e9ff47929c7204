"""Rule-based customer scores and the derived feature table, segment aggregates and worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    case_when,
    flag,
    literal,
    lookup,
)
from holdfast.functions.numbers import round_half_up
from holdfast.operators.sets import aggregate_by_dimensions
from holdfast.warehouse import rules

SCORE_COLUMNS = (
    *rules.RISK_POINTS,
    "churn_risk_score",
    "engagement_health_score",
    "risk_segment",
)
SEGMENT_DIMENSIONS = (
    "territory",
    "customer_group",
    "tenure_segment",
    "digital_status",
    "risk_segment",
)

DAYS_INACTIVE = f"coalesce(days_since_last_transaction, {rules.NO_ACTIVITY_DAYS})"
DAYS_SINCE_ENGAGEMENT = (
    f"coalesce(days_since_last_engagement, {rules.NO_ACTIVITY_DAYS})"
)

# Worklist risk factors and their SQL conditions, in display order.
RISK_FACTORS = {
    "Open complaint": "open_support_cases > 0",
    "High priority complaint": "high_priority_cases > 0",
    "Inactive 60+ days": f"{DAYS_INACTIVE} > 60",
    "Inactive 90+ days": f"{DAYS_INACTIVE} > 90",
    "New customer": f"tenure_days <= {rules.NEW_CUSTOMER_DAYS}",
    "Stopped using app": "total_digital_sessions > 0 AND sessions_last_30d = 0",
}
# Recommended actions by risk factor, most urgent first.
ACTIONS = {
    "Open complaint": "Resolve open complaint immediately",
    "Inactive 90+ days": "Proactive outreach - win back campaign",
    "Inactive 60+ days": "Check-in call from RM",
    "New customer": "Onboarding follow-up",
    "Stopped using app": "Re-engage with app promotion",
}
DEFAULT_ACTION = "Schedule relationship review"


def with_scores(customers_df: DataFrame) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to customer 360 rows. Risk ranges from 5 to 100, health from 0 to 100."""
    risk_exprs = {name: case_when(*rule) for name, rule in rules.RISK_POINTS.items()}
    health_exprs = (
        f"least({weight} * {column}, {cap})"
        for column, (weight, cap) in rules.HEALTH_POINTS.items()
    )
    scored_df = with_columns(
        with_columns(customers_df, **risk_exprs),
        churn_risk_score=" + ".join(risk_exprs),
        engagement_health_score=f"int({' + '.join(health_exprs)})",
    )
    return with_columns(
        scored_df, risk_segment=rules.RISK_SEGMENTS.label("churn_risk_score")
    )


def priority_score(risk_points_expr: str, value_expr: str) -> str:
    """Return SQL adding risk points (up to 60) to one point per 10,000 of customer value (capped at 40)."""
    return round_half_up(f"{risk_points_expr} + least({value_expr} / 10000, 40)", 1)


def build_feature_table(scored_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the numeric churn features for each customer, plus any ``passthrough_columns``."""
    # Integer tenths of a month reduce each ratio to a single division of integers, so ties round exactly.
    tenure_tenths = "rint(10 * tenure_months)"

    def monthly_rate_expr(count_column: str) -> str:
        return (
            f"if(tenure_months > 0, round(10 * {count_column} / {tenure_tenths}, 2), 0)"
        )

    trend_expr = f"round(12 * transactions_last_30d * {tenure_tenths} / (10 * total_transactions), 2)"
    inactivity_expr = rules.INACTIVITY_RISK.label("days_since_last_transaction")
    return scored_df.selectExpr(
        "unified_customer_id",
        "erp_customer_id",
        "email",
        f"{lookup('lower(gender)', rules.GENDER_CODES, 0)} AS gender_encoded",
        f"{lookup('lower(customer_type)', rules.CUSTOMER_TYPE_CODES, 0)} AS customer_type_encoded",
        f"{lookup('territory', rules.REGION_CODES, 0)} AS region_encoded",
        "tenure_days",
        "tenure_months",
        f"{rules.TENURE_RISK.label('tenure_days')} AS tenure_risk_score",
        "total_transactions",
        "total_transaction_amount",
        "avg_transaction_amount",
        f"{monthly_rate_expr('total_transactions')} AS transaction_frequency",
        "transactions_last_30d",
        "amount_last_30d",
        f"if(total_transactions = 0, 0, {trend_expr}) AS transaction_trend_ratio",
        f"{DAYS_INACTIVE} AS days_since_last_transaction",
        f"nvl2(days_since_last_transaction, {inactivity_expr}, {rules.NEVER_TRANSACTED_RISK}) "
        "AS inactivity_risk_score",
        "total_support_cases",
        "open_support_cases",
        "high_priority_cases",
        "avg_case_priority",
        f"{monthly_rate_expr('total_support_cases')} AS complaint_rate",
        f"{flag('open_support_cases > 0')} AS has_open_complaint",
        f"{flag('high_priority_cases > 0')} AS has_high_priority_complaint",
        "ifnull(avg_resolution_days, 0) AS avg_resolution_days",
        "total_digital_sessions",
        "total_digital_events",
        "avg_engagement_score",
        "engagement_days",
        "int(is_digitally_active) AS is_digitally_active",
        f"{monthly_rate_expr('total_digital_sessions')} AS app_usage_frequency",
        "sessions_last_30d",
        "events_last_30d",
        f"{DAYS_SINCE_ENGAGEMENT} AS days_since_last_engagement",
        "rm_note_count",
        f"{flag('rm_note_count > 0')} AS has_rm_attention",
        "engagement_health_score",
        "churn_risk_score",
        *passthrough_columns,
    )


def aggregate_by_segment(scored_df: DataFrame) -> DataFrame:
    """Aggregate risk, engagement and value by each of ``SEGMENT_DIMENSIONS`` and overall."""
    customers_df = with_columns(
        scored_df,
        digital_status="if(is_digitally_active, 'Digitally Active', 'Not Active')",
    )
    # An all-null placeholder row, ignored by every aggregate, preserves the overall row for empty input.
    placeholder_df = scored_df.sparkSession.sql("SELECT int(NULL) AS churn_risk_score")
    totals_df = aggregate_by_dimensions(
        customers_df.unionByName(placeholder_df, allowMissingColumns=True),
        SEGMENT_DIMENSIONS,
        overall=True,
        customer_count="count(churn_risk_score)",
        avg_risk_score="avg(churn_risk_score)",
        avg_engagement_score="avg(engagement_health_score)",
        total_value="sum(total_transaction_amount)",
        high_risk_count="count_if(risk_segment = 'High Risk')",
        medium_risk_count="count_if(risk_segment = 'Medium Risk')",
        low_risk_count="count_if(risk_segment = 'Low Risk')",
    )
    return with_columns(
        totals_df.where("customer_count > 0 OR dimension = 'overall'"),
        dimension_value="if(dimension = 'overall', 'All Customers', dimension_value)",
    )


def build_worklist(scored_df: DataFrame) -> DataFrame:
    """Return at-risk customers with their risk factors, recommended action and priority score."""
    factors_sql = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in RISK_FACTORS.items()
    )
    action_branches = (
        (RISK_FACTORS[factor], action) for factor, action in ACTIONS.items()
    )
    return scored_df.where(f"churn_risk_score >= {rules.AT_RISK_SCORE}").selectExpr(
        "unified_customer_id",
        "erp_customer_id",
        "customer_name",
        "email",
        "phone",
        "territory",
        "customer_group",
        "churn_risk_score",
        "engagement_health_score",
        f"if(churn_risk_score >= {rules.HIGH_RISK_SCORE}, 'Critical', 'High') AS risk_category",
        "total_transaction_amount AS lifetime_value",
        "avg_transaction_amount",
        f"concat_ws(', ', {factors_sql}) AS risk_factors",
        "last_transaction_date",
        "last_engagement_date",
        "last_case_date",
        *aliased_exprs(
            days_since_last_transaction=DAYS_INACTIVE,
            days_since_last_engagement=DAYS_SINCE_ENGAGEMENT,
            recommended_action=case_when(action_branches, DEFAULT_ACTION),
            priority_score=priority_score(
                "0.6D * churn_risk_score", "total_transaction_amount"
            ),
        ),
        "rm_note_count",
        "rm_last_note_date",
    )
