"""The customer 360 profile: identity plus transaction, support and engagement metrics.

Each fact is aggregated on its own key, computing lifetime and recent measures in one pass, and then
left-joined. Since those aggregates are unique on the join key, Spark eliminates any join whose
columns a query does not use, along with the scan of its source.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.dates import days_before, midnight, elapsed_days
from holdfast.functions.expressions import with_columns, literal, aliased_columns
from holdfast.operators.joins import left_join_salting_nulls
from holdfast.warehouse.customers import join_by_email
from holdfast.warehouse.rules import RECENT_DAYS, TENURE_SEGMENTS

IDENTITY_COLUMNS = (
    "unified_customer_id",
    "erp_customer_id",
    "sf_contact_id",
    "app_customer_email",
    "customer_name",
    "email",
    "phone",
    "gender",
    "customer_type",
    "customer_group",
    "territory",
    "lead_source",
    "tenure_days",
    "tenure_months",
    "tenure_segment",
)
TRANSACTION_COLUMNS = (
    "total_transactions",
    "total_transaction_amount",
    "avg_transaction_amount",
    "first_transaction_date",
    "last_transaction_date",
    "completed_transactions",
    "failed_transactions",
    "transactions_last_30d",
    "amount_last_30d",
    "days_since_last_transaction",
)
SUPPORT_COLUMNS = (
    "total_support_cases",
    "open_support_cases",
    "high_priority_cases",
    "avg_case_priority",
    "avg_resolution_days",
    "first_case_date",
    "last_case_date",
    "days_since_last_case",
)
ENGAGEMENT_COLUMNS = (
    "total_digital_sessions",
    "total_digital_events",
    "avg_engagement_score",
    "engagement_days",
    "first_engagement_date",
    "last_engagement_date",
    "sessions_last_30d",
    "events_last_30d",
    "days_since_last_engagement",
)

# Measures that stay null for a customer without activity; all others default to 0.
NULLABLE_MEASURES = {
    "first_transaction_date",
    "last_transaction_date",
    "avg_resolution_days",
    "first_case_date",
    "last_case_date",
    "first_engagement_date",
    "last_engagement_date",
}


def _zero_fill_exprs(measures: Mapping[str, str]) -> dict[str, str]:
    names = (name for name in measures if name not in NULLABLE_MEASURES)
    return {name: f"coalesce({name}, 0)" for name in names}


def with_tenure(customers: DataFrame) -> DataFrame:
    """Add tenure in 30-day months and the tenure segment."""
    return with_columns(
        customers,
        tenure_months="round(tenure_days / 30, 1)",
        tenure_segment=TENURE_SEGMENTS.label("tenure_days"),
    )


def with_transactions(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Add ``TRANSACTION_COLUMNS``. All statuses and post-dated invoices are included."""
    is_recent = f"transaction_date >= {days_before(as_of, RECENT_DAYS)}"
    measures = {
        "total_transactions": "count(*)",
        "total_transaction_amount": "sum(transaction_amount)",
        "avg_transaction_amount": "avg(transaction_amount)",
        "first_transaction_date": "min(transaction_date)",
        "last_transaction_date": "max(transaction_date)",
        "completed_transactions": "count_if(transaction_status = 'Completed')",
        "failed_transactions": "count_if(transaction_status = 'Failed')",
        "transactions_last_30d": f"count_if({is_recent})",
        "amount_last_30d": f"sum(transaction_amount) FILTER (WHERE {is_recent})",
    }
    per_customer = transactions.groupBy("erp_customer_id").agg(
        *aliased_columns(**measures)
    )
    return with_columns(
        customers.join(per_customer, "erp_customer_id", "left"),
        **_zero_fill_exprs(measures),
        days_since_last_transaction=f"datediff({literal(as_of)}, last_transaction_date)",
    )


def with_support(customers: DataFrame, cases: DataFrame, as_of: date) -> DataFrame:
    """Add ``SUPPORT_COLUMNS``. A case with no close timestamp counts as open, regardless of its status."""
    measures = {
        "total_support_cases": "count(*)",
        "open_support_cases": "count_if(NOT is_closed)",
        "high_priority_cases": "count_if(case_priority = 'High')",
        "avg_case_priority": "avg(priority_score)",
        "avg_resolution_days": "avg(resolution_days)",
        "first_case_date": "min(created_at)",
        "last_case_date": "max(created_at)",
    }
    per_contact = cases.groupBy("sf_contact_id").agg(*aliased_columns(**measures))
    return with_columns(
        left_join_salting_nulls(
            customers, per_contact, "sf_contact_id", spread_by="erp_customer_id"
        ),
        **_zero_fill_exprs(measures),
        days_since_last_case=elapsed_days("last_case_date", midnight(as_of)),
    )


def with_engagement(
    customers: DataFrame, daily_usage: DataFrame, as_of: date
) -> DataFrame:
    """Add ``ENGAGEMENT_COLUMNS`` from the daily engagement rows.

    Measures already in ``customers`` are not recomputed. Customers resolved from the raw tables
    already have their session measures, so risk scoring avoids scanning the large event table.
    """
    recent_filter = (
        f"FILTER (WHERE engagement_date >= {days_before(as_of, RECENT_DAYS)})"
    )
    measures = {
        "total_digital_sessions": "sum(session_count)",
        "total_digital_events": "sum(event_count)",
        "avg_engagement_score": "avg(engagement_score)",
        "engagement_days": "count(*)",
        "first_engagement_date": "min(engagement_date)",
        "last_engagement_date": "max(engagement_date)",
        "sessions_last_30d": f"sum(session_count) {recent_filter}",
        "events_last_30d": f"sum(event_count) {recent_filter}",
    }
    existing_columns = set(customers.columns)
    missing = {
        name: sql for name, sql in measures.items() if name not in existing_columns
    }
    per_email = daily_usage.groupBy(*aliased_columns(email_key="customer_email")).agg(
        *aliased_columns(**missing)
    )
    return with_columns(
        join_by_email(customers, per_email),
        **_zero_fill_exprs(missing),
        days_since_last_engagement=f"datediff({literal(as_of)}, last_engagement_date)",
    )


def customer_360(
    customers: DataFrame,
    transactions: DataFrame,
    cases: DataFrame,
    daily_usage: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build one profile row per customer, including customers with no activity."""
    # Join engagement first, while the customers are still partitioned by person key.
    profiles = with_engagement(with_tenure(customers), daily_usage, as_of)
    profiles = with_transactions(
        with_support(profiles, cases, as_of), transactions, as_of
    )
    return profiles.selectExpr(
        *IDENTITY_COLUMNS,
        *TRANSACTION_COLUMNS,
        *SUPPORT_COLUMNS,
        "total_app_sessions",
        "is_digitally_active",
        *ENGAGEMENT_COLUMNS,
        "note_count AS rm_note_count",
        "last_note_date AS rm_last_note_date",
        "primary_source",
    )
