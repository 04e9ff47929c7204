"""Track CRM follow-up activity for customers on the retention worklist."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.dates import days_before
from holdfast.functions.expressions import case_when, literal, aliased_columns
from holdfast.functions.keys import email_key
from holdfast.warehouse.rules import RECENT_DAYS

IS_COMPLETED = "task_status <=> 'Completed'"


def summarise_tasks_per_person(
    staged_tasks: DataFrame, staged_contacts: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate the last completed task date and the open and overdue task counts by contact email key."""
    as_of_sql = literal(as_of)
    contact_stats = staged_tasks.groupBy("contact_id").agg(
        *aliased_columns(
            last_contact_date=f"max(activity_date) FILTER (WHERE {IS_COMPLETED} AND activity_date <= {as_of_sql})",
            open_tasks=f"count_if(NOT {IS_COMPLETED})",
            overdue_tasks=f"count_if(NOT {IS_COMPLETED} AND activity_date < {as_of_sql})",
        )
    )
    return (
        contact_stats.join(staged_contacts, "contact_id")
        .groupBy(*aliased_columns(unified_customer_id=f"md5({email_key('email')})"))
        .agg(
            *aliased_columns(
                last_contact_date="max(last_contact_date)",
                open_tasks="sum(open_tasks)",
                overdue_tasks="sum(overdue_tasks)",
            )
        )
    )


def with_follow_up_status(
    worklist: DataFrame,
    staged_tasks: DataFrame,
    staged_contacts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Label each worklist customer as 'contacted' (in the last 30 days), 'overdue', 'planned' or 'overlooked'."""
    status_rules = [
        (f"last_contact_date >= {days_before(as_of, RECENT_DAYS)}", "contacted"),
        ("overdue_tasks > 0", "overdue"),
        ("open_tasks > 0", "planned"),
    ]
    task_summary = summarise_tasks_per_person(staged_tasks, staged_contacts, as_of)
    return worklist.join(task_summary, "unified_customer_id", "left").selectExpr(
        "unified_customer_id",
        "risk_category",
        "recommended_action",
        "priority_score",
        "lifetime_value",
        "last_contact_date",
        "coalesce(open_tasks, 0) AS open_tasks",
        "coalesce(overdue_tasks, 0) AS overdue_tasks",
        f"{case_when(status_rules, 'overlooked')} AS follow_up",
    )
