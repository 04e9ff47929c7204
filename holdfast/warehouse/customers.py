"""Customer identity resolution across the four source systems by e-mail address.

Core banking is the system of record for customers. Every other source is reduced to one row per
e-mail key before it is joined, which prevents join fan-out and skew from very active customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.dates import (
    midnight,
    parse_date,
    detect_date_format,
    utc_date,
    elapsed_days,
)
from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    literal,
    aliased_columns,
)
from holdfast.functions.keys import email_key, person_key
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.sets import union_all
from holdfast.warehouse.rules import ACTIVE_DAYS, RECENT_DAYS

CORE_BANKING = "ERPNext"
CRM = "Salesforce"
APP = "Supabase"

DIMENSION_COLUMNS = (
    "unified_customer_id",
    "erp_customer_id",
    "sf_contact_id",
    "app_customer_email",
    "customer_name",
    "erp_name",
    "sf_name",
    "email",
    "phone",
    "gender",
    "customer_type",
    "customer_group",
    "territory",
    "lead_source",
    "total_app_sessions",
    "first_app_session",
    "last_app_session",
    "is_digitally_active",
    "note_count",
    "last_note_date",
    "tenure_days",
    "primary_source",
)


def with_person_key(customers: DataFrame) -> DataFrame:
    """Add ``person_key``, the partitioning and join key for customers."""
    return with_columns(customers, person_key=person_key("email", "erp_customer_id"))


def master_records(staged_customers: DataFrame) -> DataFrame:
    """Deduplicate core banking records that share an e-mail key, keeping the smallest id."""
    records = with_person_key(
        staged_customers.withColumnRenamed("customer_id", "erp_customer_id")
    )
    masters = first_per_key(records, ["person_key"], "erp_customer_id")
    return masters.selectExpr("md5(person_key) AS unified_customer_id", "*")


def build_email_lookup(customers: DataFrame) -> DataFrame:
    """Build a lookup from ``email_key`` to ``unified_customer_id``."""
    customers_with_email = customers.where("email IS NOT NULL")
    return customers_with_email.selectExpr(
        "person_key AS email_key", "unified_customer_id"
    )


def join_by_email(customers: DataFrame, per_email: DataFrame) -> DataFrame:
    """Left-join customers to a DataFrame with one row per ``email_key``.

    Joining on the person key reuses the customers' partitioning and avoids skew from null e-mail
    addresses, which would otherwise all hash to one partition.
    """
    condition = expr("person_key = email_key AND email IS NOT NULL")
    return customers.join(per_email, condition, "left").drop("email_key")


def with_contact(
    masters: DataFrame, staged_contacts: DataFrame, as_of: date
) -> DataFrame:
    """Join the matching CRM contact with the smallest id, as a fallback for name, phone and start date."""
    contacts = staged_contacts.where("email IS NOT NULL").selectExpr(
        f"{email_key('email')} AS email_key",
        "contact_id AS sf_contact_id",
        "full_name AS sf_name",
        "phone AS sf_phone",
        "created_at AS sf_created_at",
        "lead_source",
    )
    return with_columns(
        join_by_email(masters, first_per_key(contacts, ["email_key"], "sf_contact_id")),
        erp_name="customer_name",
        customer_name="coalesce(customer_name, sf_name)",
        phone="coalesce(mobile_phone, sf_phone)",
        tenure_days=elapsed_days(
            "coalesce(created_at, sf_created_at)", midnight(as_of)
        ),
        primary_source=literal(CORE_BANKING),
    )


def app_usage(staged_sessions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate session metrics per ``email_key``."""
    return staged_sessions.groupBy(
        *aliased_columns(email_key=email_key("customer_email"))
    ).agg(
        *aliased_columns(
            app_customer_email="min(customer_email)",
            total_app_sessions="count(*)",
            sessions_last_30d=f"count_if(session_start_at >= {midnight(as_of, RECENT_DAYS)})",
            first_app_session="min(session_start_at)",
            last_app_login="max(session_start_at)",
            last_app_session="max(session_end_at)",
        )
    )


def with_app_usage(customers: DataFrame, usage: DataFrame, as_of: date) -> DataFrame:
    """Join the :func:`app_usage` aggregates and derive engagement measures from them."""
    return with_columns(
        join_by_email(customers, usage),
        total_app_sessions="coalesce(total_app_sessions, 0)",
        total_digital_sessions="coalesce(total_app_sessions, 0)",
        sessions_last_30d="coalesce(sessions_last_30d, 0)",
        first_engagement_date=utc_date("first_app_session"),
        last_engagement_date=utc_date("last_app_login"),
        is_digitally_active=f"coalesce(last_app_session >= {midnight(as_of, ACTIVE_DAYS)}, false)",
    )


def parse_note_dates(staged_notes: DataFrame) -> DataFrame:
    """Parse each branch note's manually entered date, flagging missing or invalid values."""
    parsed = staged_notes.selectExpr(
        "note_id",
        "customer_email",
        *aliased_exprs(note_date_raw="note_date", note_date=parse_date("note_date")),
    )
    return with_columns(
        parsed, date_form=detect_date_format("note_date_raw", "note_date")
    )


def with_notes(customers: DataFrame, staged_notes: DataFrame) -> DataFrame:
    """Add the count and latest date of each customer's relationship manager notes."""
    notes = staged_notes.groupBy(
        *aliased_columns(email_key=email_key("customer_email"))
    ).agg(
        *aliased_columns(
            note_count="count(*)", last_note_date=f"max({parse_date('note_date')})"
        )
    )
    return with_columns(
        join_by_email(customers, notes), note_count="coalesce(note_count, 0)"
    )


def build_id_bridge(
    staged_customers: DataFrame, staged_contacts: DataFrame, staged_sessions: DataFrame
) -> DataFrame:
    """Map every core banking, CRM and app identifier to a unified id, including non-customers."""

    def select_bridge_columns(
        df: DataFrame, system: str, id_column: str, name_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            *aliased_exprs(
                source_system=literal(system),
                source_customer_id=id_column,
                unified_customer_id=f"md5({person_key('email', id_column)})",
                customer_name=name_expr,
                email="email",
                surrogate_key=f"md5({literal(system + ':')} || {id_column})",
            )
        )

    app_emails = staged_sessions.selectExpr("customer_email AS email").distinct()
    return union_all(
        [
            select_bridge_columns(
                staged_customers, CORE_BANKING, "customer_id", "customer_name"
            ),
            select_bridge_columns(staged_contacts, CRM, "contact_id", "full_name"),
            select_bridge_columns(app_emails, APP, "email", "string(NULL)"),
        ]
    )
