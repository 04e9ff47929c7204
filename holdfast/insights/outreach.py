"""Estimate the effect of retention outreach on churn.

Customers with CRM tasks differ greatly from those without, so the cohort is limited to targeted customers:
those at risk at the campaign start, with a task due during the campaign. They count as treated if their
first such task was completed, and as controls otherwise. Risk is scored as of the start date, and the
comparison is stratified by risk segment.

The groups are still not randomised, so a placebo test repeats the comparison where no effect is possible:
within the control group, between tasks that were never started and the rest. If the placebo difference is
significant, the verdict is withheld. See ``campaigns`` for the analysis of randomised campaigns.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    case_when,
    literal,
    aliased_columns,
)
from holdfast.functions.keys import email_key
from holdfast.history.point_in_time import score_customers_as_of
from holdfast.insights.follow_up import IS_COMPLETED
from holdfast.ml.labels import recorded_labels
from holdfast.operators.dedupe import first_per_key
from holdfast.session import materialize
from holdfast.warehouse.models import Warehouse
from holdfast.warehouse.rules import AT_RISK_SCORE

CAMPAIGN_DAYS = 90
Z_95 = 1.959964
ALL_SEGMENTS = "All at risk"
VERDICT_WITHHELD = "withheld: the placebo differs too"


def build_study_groups(warehouse: Warehouse, start_date: date) -> DataFrame:
    """Return customers at risk on ``start_date`` with their churn label and first campaign task status."""
    task_order = "activity_date, task_id"
    due_tasks = warehouse["stg_sf_tasks"].where(
        f"activity_date BETWEEN {literal(start_date)} AND {literal(warehouse.as_of)}"
    )
    contacts = warehouse["stg_sf_contacts"].where("email IS NOT NULL")
    contacts = contacts.selectExpr(
        "contact_id", f"md5({email_key('email')}) AS unified_customer_id"
    )
    first_tasks = first_per_key(due_tasks, ["contact_id"], task_order).join(
        contacts, "contact_id"
    )
    return (
        score_customers_as_of(warehouse, [start_date])
        .where(f"churn_risk_score >= {AT_RISK_SCORE}")
        .join(recorded_labels(warehouse), "unified_customer_id")
        .join(
            first_per_key(first_tasks, ["unified_customer_id"], task_order),
            "unified_customer_id",
        )
        .selectExpr("unified_customer_id", "risk_segment", "task_status", "churn_label")
    )


def compare_groups(
    groups: DataFrame,
    stratum: str = "risk_segment",
    pooled_label: str = ALL_SEGMENTS,
    **extra_aggs: str,
) -> DataFrame:
    """Compute the churn rate difference (treated minus control) with a 95% CI, per ``stratum`` and pooled.

    The difference and any additional aggregates in ``extra_aggs`` are pooled with Mantel-Haenszel weights.
    Variances use the Agresti-Caffo adjustment, which adds one churned and one retained customer to each
    group, so that a small group with no churn does not have zero variance.
    """
    counts = {
        "treated_customers": "count_if(treated)",
        "treated_churned": "count_if(treated AND churn_label = 1)",
        "control_customers": "count_if(NOT treated)",
        "control_churned": "count_if(NOT treated AND churn_label = 1)",
    }

    def churn_rate_expr(arm: str) -> str:
        return f"try_divide({arm}_churned, {arm}_customers)"

    def variance_expr(arm: str) -> str:
        adjusted_rate = f"(({arm}_churned + 1) / ({arm}_customers + 2))"
        return f"{adjusted_rate} * (1 - {adjusted_rate}) / ({arm}_customers + 2)"

    stratum_stats = with_columns(
        groups.groupBy(stratum).agg(*aliased_columns(**counts, **extra_aggs)),
        weight="treated_customers / (treated_customers + control_customers) * control_customers",
        gap=f"{churn_rate_expr('treated')} - {churn_rate_expr('control')}",
        variance=f"{variance_expr('treated')} + {variance_expr('control')}",
    )
    pooled = stratum_stats.rollup(stratum).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in counts},
            **{
                name: f"try_divide(sum(weight * {name}), sum(weight))"
                for name in extra_aggs
            },
            churn_difference="try_divide(sum(weight * gap), sum(weight))",
            standard_error="try_divide(sqrt(sum(weight * weight * variance)), sum(weight))",
        )
    )
    ci_lower, ci_upper = (
        f"churn_difference {sign} {literal(Z_95)} * standard_error" for sign in "-+"
    )
    verdict_rules = [
        ("churn_difference IS NULL", "no comparison"),
        (f"{ci_upper} < 0", "lower churn"),
        (f"{ci_lower} > 0", "higher churn"),
    ]
    return pooled.selectExpr(
        f"coalesce({stratum}, {literal(pooled_label)}) AS {stratum}",
        *counts,
        *aliased_exprs(
            treated_churn_rate=churn_rate_expr("treated"),
            control_churn_rate=churn_rate_expr("control"),
            churn_difference="churn_difference",
            difference_low=ci_lower,
            difference_high=ci_upper,
            z_score="churn_difference / standard_error",
            verdict=case_when(verdict_rules, "no clear effect"),
        ),
        *extra_aggs,
    )


def compare_with_placebo_check(groups: DataFrame) -> DataFrame:
    """Compare churn by first task completion, withholding the verdict if the placebo test is significant."""
    placebo = with_columns(
        groups.where(f"NOT {IS_COMPLETED}"), treated="task_status <=> 'Not Started'"
    )
    placebo = compare_groups(placebo).selectExpr(
        "risk_segment",
        "churn_difference AS placebo_difference",
        "z_score AS placebo_z_score",
    )
    effects = compare_groups(with_columns(groups, treated=IS_COMPLETED)).join(
        placebo, "risk_segment", "left"
    )
    return with_columns(
        effects,
        verdict=f"if(abs(placebo_z_score) > {literal(Z_95)}, {literal(VERDICT_WITHHELD)}, verdict)",
    )


def estimate_outreach_effect(
    warehouse: Warehouse, campaign_days: int = CAMPAIGN_DAYS
) -> DataFrame:
    """Estimate the effect of outreach on churn over the last ``campaign_days`` days."""
    start_date = warehouse.as_of - timedelta(campaign_days)
    return compare_with_placebo_check(
        materialize(build_study_groups(warehouse, start_date))
    )
