"""The transaction, support case and daily engagement facts.

Each fact is first built on its source system's customer key and then joined to the unified customer.
Per-customer metrics aggregate the rows before that join, avoiding its row-level cost. Where the
join is needed, both sides read directly from a shuffle, which lets adaptive query execution (AQE)
split a skewed customer key across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.dates import utc_date, elapsed_days, elapsed_seconds
from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    lookup,
    aliased_columns,
)
from holdfast.functions.keys import email_key
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.dedupe import first_per_key
from holdfast.warehouse.customers import build_email_lookup
from holdfast.warehouse.rules import CASE_PRIORITY_SCORES

CUSTOMER_DAY_KEYS = ["customer_email", "engagement_date"]


def _date_part_columns(prefix: str) -> list[str]:
    """Return SQL expressions for the year, month and day of week (Sunday is 1) of ``<prefix>_date``."""
    parts = {"year": "year", "month": "month", "day_of_week": "dayofweek"}
    return [
        f"{function}({prefix}_date) AS {prefix}_{part}"
        for part, function in parts.items()
    ]


def transactions(staged_invoices: DataFrame) -> DataFrame:
    """Return the latest version of each invoice, removing duplicates caused by overlapping extracts."""
    latest = first_per_key(staged_invoices, ["transaction_id"], "modified_at DESC")
    return with_columns(
        latest.withColumnRenamed("customer_id", "erp_customer_id"),
        transaction_key="md5(transaction_id)",
        transaction_amount=finite_or_null("transaction_amount"),
    )


def build_transaction_fact(
    invoices: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the transaction fact. Invoices of unknown or duplicate customer records get a null unified id."""
    id_lookup = customers.selectExpr("erp_customer_id", "unified_customer_id")
    return invoices.join(id_lookup, "erp_customer_id", "left").selectExpr(
        "transaction_key",
        "unified_customer_id",
        "erp_customer_id",
        "transaction_id",
        "territory",
        "transaction_date",
        "due_date",
        *_date_part_columns("transaction"),
        "transaction_amount",
        "transaction_status",
        "created_at",
        *extra_columns,
    )


def support_cases(staged_cases: DataFrame) -> DataFrame:
    """Add a numeric priority score, resolution time in days and case date to each case."""
    return with_columns(
        staged_cases.withColumnRenamed("contact_id", "sf_contact_id"),
        priority_score=lookup("case_priority", CASE_PRIORITY_SCORES, 0),
        resolution_days=elapsed_days("created_at", "closed_at"),
        case_date=utc_date("created_at"),
    )


def build_support_case_fact(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the support case fact. Cases that match no customer's primary contact get a null unified id."""
    id_lookup = customers.selectExpr("sf_contact_id", "unified_customer_id")
    return cases.join(id_lookup, "sf_contact_id", "left").selectExpr(
        "md5(case_id) AS case_key",
        "unified_customer_id",
        "sf_contact_id",
        "case_id",
        "case_subject",
        "case_description",
        "case_type",
        "case_origin",
        "case_status",
        "case_priority",
        "is_closed",
        "priority_score",
        "closed_at",
        "resolution_days",
        "created_at",
        "case_date",
        "year(case_date) AS case_year",
        "month(case_date) AS case_month",
    )


def assign_session_days(staged_sessions: DataFrame) -> DataFrame:
    """Derive each session's e-mail key, UTC start date and duration."""
    return staged_sessions.selectExpr(
        "session_id",
        "device_type",
        *aliased_exprs(
            customer_email=email_key("customer_email"),
            engagement_date=utc_date("session_start_at"),
            duration_seconds=elapsed_seconds("session_start_at", "session_end_at"),
        ),
    )


def session_events(staged_events: DataFrame) -> DataFrame:
    """Select events that have a session id and drop their payload. Duplicates are not removed."""
    return staged_events.where("session_id IS NOT NULL").selectExpr(
        "event_id", "session_id", "event_type"
    )


def daily_engagement(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate app usage per e-mail key and day from :func:`assign_session_days` and :func:`session_events`.

    Events are attributed to their session's user and start date, regardless of their own timestamp or e-mail.
    """
    # Deduplication shuffles a session's events across partitions, so AQE can split a skewed session in this join.
    dated_events = events.distinct().join(sessions, "session_id")
    dated_events = dated_events.selectExpr(
        *CUSTOMER_DAY_KEYS, "event_type", "1 AS events"
    )
    # Pre-aggregate each customer day to one row per device type and one per event type, so both
    # distinct counts become plain counts.
    per_type = (
        sessions.unionByName(dated_events, allowMissingColumns=True)
        .groupBy(*CUSTOMER_DAY_KEYS, "device_type", "event_type")
        .agg(
            *aliased_columns(
                sessions="count(session_id)",
                ended_sessions="count(duration_seconds)",
                seconds="sum(duration_seconds)",
                events="sum(events)",
            )
        )
    )
    daily_usage = per_type.groupBy(*CUSTOMER_DAY_KEYS).agg(
        *aliased_columns(
            session_count="sum(sessions)",
            total_session_duration_seconds="sum(seconds)",
            avg_session_duration_seconds="try_divide(sum(seconds), sum(ended_sessions))",
            device_types_used="count(device_type)",
            event_count="coalesce(sum(events), 0)",
            unique_event_types="count(event_type)",
        )
    )
    minutes = "coalesce(total_session_duration_seconds, 0) / 60"
    return with_columns(
        daily_usage,
        engagement_score=f"10 * session_count + {minutes} + 2 * event_count",
    )


def build_engagement_fact(daily_usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the daily engagement fact. App users who match no customer get a null unified id."""
    id_lookup = build_email_lookup(customers).withColumnRenamed(
        "email_key", "customer_email"
    )
    user_key = "coalesce(unified_customer_id, customer_email)"
    return daily_usage.join(id_lookup, "customer_email", "left").selectExpr(
        f"md5({user_key} || ':' || string(engagement_date)) AS engagement_key",
        "unified_customer_id",
        *CUSTOMER_DAY_KEYS,
        *_date_part_columns("engagement"),
        "session_count",
        "total_session_duration_seconds",
        "avg_session_duration_seconds",
        "device_types_used",
        "event_count",
        "unique_event_types",
        "engagement_score",
    )
