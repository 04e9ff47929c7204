"""Estimate the treatment effects of randomised retention campaigns.

Customers are analysed in their assigned arm whether or not they were reached (intention to treat), which
avoids selection bias. The effect on reached customers is the churn difference divided by the difference
in reach rates (the Wald estimator).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, flag, literal
from holdfast.history.churn import with_churn_date
from holdfast.insights.outreach import compare_groups
from holdfast.operators.dedupe import first_per_key

HORIZON_DAYS = 90
ALL_CAMPAIGNS = "All campaigns"


def select_participants(
    assignments: DataFrame, closures: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Return each customer's first enrolment per campaign, labelled with churn within the horizon.

    Excludes enrolments with no valid arm, with churn before assignment, or with a horizon after ``as_of``.
    """
    customer_assignments = assignments.where("customer IS NOT NULL").withColumnRenamed(
        "customer", "erp_customer_id"
    )
    enrolments = first_per_key(
        customer_assignments,
        ["campaign", "erp_customer_id"],
        "assigned_date, assignment_id",
    )
    outcomes = with_columns(
        with_churn_date(enrolments, closures),
        horizon=f"date_add(assigned_date, {horizon_days})",
    )
    eligible = outcomes.where(
        f"arm IN ('treatment', 'control') AND horizon <= {literal(as_of)}"
    )
    return eligible.where(
        "churn_date IS NULL OR churn_date >= assigned_date"
    ).selectExpr(
        "campaign",
        "erp_customer_id",
        "arm = 'treatment' AS treated",
        f"{flag('contacted_date < horizon')} AS reached",
        f"{flag('churn_date < horizon')} AS churn_label",
    )


def estimate_campaign_effects(
    assignments: DataFrame,
    closures: DataFrame,
    raw_customers: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Estimate the churn rate difference (treatment minus control), per campaign and pooled.

    Enrolments with no matching customer in ``raw_customers`` are excluded.
    """
    customer_ids = raw_customers.selectExpr("name AS erp_customer_id")
    participants = select_participants(assignments, closures, as_of, horizon_days).join(
        customer_ids, "erp_customer_id", "left_semi"
    )
    reach_difference = (
        "avg(reached) FILTER (WHERE treated) - avg(reached) FILTER (WHERE NOT treated)"
    )
    effects = compare_groups(
        participants, "campaign", ALL_CAMPAIGNS, reach_difference=reach_difference
    )
    return with_columns(
        effects, effect_on_reached="try_divide(churn_difference, reach_difference)"
    )
