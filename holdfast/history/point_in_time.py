"""Customer features and scores for many past dates in one pass over the sources.

Each as-of date uses only rows from before that day, and customer matching is redone per date. To
avoid duplicating every source row per date, time is split into periods at the as-of dates and the
starts of their 30-day windows, and each source is pre-aggregated by key and period. Each key's
periods are collected into one small array, whose size is bounded by the number of dates. Rows are
exploded per date only after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.dates import midnight, utc_date, utc_midnight, elapsed_days
from holdfast.functions.expressions import (
    Bands,
    with_columns,
    flag,
    literal,
    literals,
    aliased_columns,
)
from holdfast.functions.keys import email_key
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.ordered import PRECEDING_ROWS_FRAME
from holdfast.warehouse.customers import join_by_email, with_notes, with_person_key
from holdfast.warehouse.models import Warehouse
from holdfast.warehouse.profile import with_tenure
from holdfast.warehouse.risk import DAYS_INACTIVE, build_feature_table, with_scores
from holdfast.warehouse.rules import ACTIVE_DAYS, RECENT_DAYS

# Predicates on a period `p`, where `p.until` is the exclusive end date.
PAST_PERIOD_FILTER = "p.until <= as_of_date"
RECENT_PERIOD_FILTER = (
    f"{PAST_PERIOD_FILTER} AND p.until > date_sub(as_of_date, {RECENT_DAYS})"
)

# Customer measures that are not computed for past dates.
UNTRACKED_MEASURES = (
    "avg_transaction_amount",
    "amount_last_30d",
    "avg_case_priority",
    "total_digital_events",
    "avg_engagement_score",
    "engagement_days",
    "events_last_30d",
)


def month_ends(end_date: date, count: int = 12) -> list[date]:
    """Return ``count`` dates in ascending order: the preceding month ends, then ``end_date``."""
    dates = [end_date]
    while len(dates) < count:
        dates.append(dates[-1].replace(day=1) - timedelta(1))
    return dates[::-1]


def month_to_date(end_date: date) -> list[date]:
    """Return every date from the start of the month through ``end_date``, inclusive."""
    return [end_date.replace(day=day) for day in range(1, end_date.day + 1)]


def _next_date_after(dates: Iterable[date], date_col: str) -> str:
    """Return a SQL expression for the first of ``dates`` after ``date_col``, or null if there is none."""
    return Bands("<", [(d, d) for d in sorted(dates)], None).label(date_col)


def _aggregate_periods(
    df: DataFrame, key: str, output_col: str, groups: dict[str, str], **measures: str
) -> DataFrame:
    """Return one row per ``key``, with its measures per group collected into the array ``output_col``."""
    aggregated = df.groupBy(key, *aliased_columns(**groups)).agg(
        *aliased_columns(**measures)
    )
    fields = ", ".join([*groups, *measures])
    return aggregated.groupBy(key).agg(
        *aliased_columns(**{output_col: f"collect_list(struct({fields}))"})
    )


def _primary_record_intervals(
    records: DataFrame, key: str, id_col: str, dates: Sequence[date]
) -> DataFrame:
    """Return candidate records with the interval ``[since, displaced)`` in which each has its key's lowest id."""
    existing = records.where(
        f"created_at IS NULL OR created_at < {midnight(dates[-1])}"
    )
    with_start_date = with_columns(
        with_columns(existing, day=utc_date("created_at")),
        since=f"coalesce({_next_date_after(dates, 'day')}, {literal(dates[0])})",
    )
    # Deduplicate first so the window processes at most one candidate per key and date.
    candidates = first_per_key(with_start_date, [key, "since"], id_col)
    valid_to = (
        f"min(since) OVER (PARTITION BY {key} ORDER BY {id_col} {PRECEDING_ROWS_FRAME})"
    )
    return with_columns(
        candidates, displaced=f"coalesce({valid_to}, {literal(date.max)})"
    )


def _sum_over_periods(
    periods: str, measure: str, condition: str = PAST_PERIOD_FILTER, zero: str = "0L"
) -> str:
    merge_expr = f"(total, p) -> if({condition}, total + p.{measure}, total)"
    return f"coalesce(aggregate({periods}, {zero}, {merge_expr}), {zero})"


def _max_over_past_periods(periods: str, measure: str = "latest") -> str:
    return f"array_max(filter({periods}, p -> {PAST_PERIOD_FILTER}).{measure})"


def _build_timelines(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Join each candidate primary customer record to its invoice, contact and session periods."""
    boundaries = {*dates, *(d - timedelta(RECENT_DAYS) for d in dates)}
    cutoff = midnight(dates[-1])

    invoices = _aggregate_periods(
        warehouse.transactions.where(f"transaction_date < {literal(dates[-1])}"),
        "erp_customer_id",
        "invoices",
        {"until": _next_date_after(boundaries, "transaction_date")},
        items="count(*)",
        amount="coalesce(sum(transaction_amount), 0)",
        latest="max(transaction_date)",
    )
    cases = _aggregate_periods(
        with_columns(
            warehouse.support_cases.where(f"created_at < {cutoff}"),
            closed_on=utc_date("closed_at"),
        ),
        "sf_contact_id",
        "cases",
        {
            "until": _next_date_after(dates, "case_date"),
            "closed_by": _next_date_after(dates, "closed_on"),
        },
        items="count(*)",
        urgent="count_if(case_priority = 'High')",
        resolution_days="sum(resolution_days)",
    )
    sessions = _aggregate_periods(
        with_columns(
            warehouse["stg_app_sessions"].where(f"session_start_at < {cutoff}"),
            email_key=email_key("customer_email"),
            day=utc_date("session_start_at"),
        ),
        "email_key",
        "sessions",
        {"until": _next_date_after(boundaries, "day")},
        items="count(*)",
        latest="max(session_end_at)",
        last_day="max(day)",
    )

    contacts = (
        warehouse["stg_sf_contacts"]
        .where("email IS NOT NULL")
        .selectExpr(
            "contact_id AS sf_contact_id",
            f"{email_key('email')} AS email_key",
            "created_at",
        )
        .join(cases, "sf_contact_id", "left")
    )
    contacts = (
        _primary_record_intervals(contacts, "email_key", "sf_contact_id", dates)
        .groupBy("email_key")
        .agg(
            *aliased_columns(
                contacts="collect_list(struct(since, displaced, created_at, cases))"
            )
        )
    )
    records = warehouse["stg_erp_customers"].selectExpr(
        "customer_id AS erp_customer_id",
        "email",
        "created_at",
        "gender",
        "customer_type",
        "territory",
    )
    records = with_person_key(records.join(invoices, "erp_customer_id", "left"))
    customers = _primary_record_intervals(
        records, "person_key", "erp_customer_id", dates
    )
    return join_by_email(join_by_email(customers, contacts), sessions)


def score_customers_as_of(warehouse: Warehouse, dates: Iterable[date]) -> DataFrame:
    """Compute measures and scores, with one row per ``as_of_date`` and customer existing on that date."""
    dates = sorted(set(dates))
    valid_dates = f"filter(array({literals(dates)}), d -> d >= since AND d < displaced)"
    customers = with_columns(
        _build_timelines(warehouse, dates), unified_customer_id="md5(person_key)"
    )
    snapshots = with_columns(
        customers.selectExpr("*", f"explode({valid_dates}) AS as_of_date"),
        contact="get(filter(contacts, c -> as_of_date >= c.since AND as_of_date < c.displaced), 0)",
    )
    open_case_filter = (
        f"{PAST_PERIOD_FILTER} AND (p.closed_by IS NULL OR p.closed_by > as_of_date)"
    )
    active_from = utc_midnight(f"date_sub(as_of_date, {ACTIVE_DAYS})")
    with_measures = with_columns(
        snapshots,
        tenure_days=elapsed_days(
            "coalesce(created_at, contact.created_at)", utc_midnight("as_of_date")
        ),
        total_transactions=_sum_over_periods("invoices", "items"),
        total_transaction_amount=_sum_over_periods("invoices", "amount", zero="0D"),
        transactions_last_30d=_sum_over_periods(
            "invoices", "items", RECENT_PERIOD_FILTER
        ),
        days_since_last_transaction=f"datediff(as_of_date, {_max_over_past_periods('invoices')})",
        total_support_cases=_sum_over_periods("contact.cases", "items"),
        open_support_cases=_sum_over_periods(
            "contact.cases", "items", open_case_filter
        ),
        high_priority_cases=_sum_over_periods("contact.cases", "urgent"),
        total_digital_sessions=_sum_over_periods("sessions", "items"),
        sessions_last_30d=_sum_over_periods("sessions", "items", RECENT_PERIOD_FILTER),
        is_digitally_active=f"coalesce({_max_over_past_periods('sessions')} >= {active_from}, false)",
    )
    return with_scores(with_measures)


def build_feature_table_as_of(warehouse: Warehouse, dates: Iterable[date]) -> DataFrame:
    """Build the feature table for each ``as_of_date``. Columns that no model reads are null.

    Only cases closed by the as-of date count towards resolution time. Branch notes use their current
    state and are not point-in-time.
    """
    closed_case_filter = f"{PAST_PERIOD_FILTER} AND p.closed_by <= as_of_date"
    closed_totals = (
        _sum_over_periods("contact.cases", measure, closed_case_filter)
        for measure in ("resolution_days", "items")
    )
    snapshots = with_columns(
        with_notes(
            with_tenure(score_customers_as_of(warehouse, dates)),
            warehouse["stg_customer_notes"],
        ),
        avg_resolution_days=f"try_divide({', '.join(closed_totals)})",
        days_since_last_engagement=f"datediff(as_of_date, {_max_over_past_periods('sessions', 'last_day')})",
        rm_note_count="note_count",
        **dict.fromkeys(UNTRACKED_MEASURES, "double(NULL)"),
    )
    return build_feature_table(snapshots, "as_of_date")


def get_features_as_of(warehouse: Warehouse, dates: Iterable[date]) -> DataFrame:
    """Return the feature store columns, using the same definitions as the feature table."""
    return score_customers_as_of(warehouse, dates).selectExpr(
        "as_of_date",
        "unified_customer_id",
        "tenure_days",
        "total_transactions",
        "total_transaction_amount",
        "transactions_last_30d",
        f"{DAYS_INACTIVE} AS days_since_last_transaction",
        "total_support_cases",
        f"{flag('open_support_cases > 0')} AS has_open_complaint",
        f"{flag('high_priority_cases > 0')} AS has_high_priority_complaint",
        "total_digital_sessions",
        "sessions_last_30d",
        "int(is_digitally_active) AS is_digitally_active",
        "engagement_health_score",
        "churn_risk_score",
    )
