"""Check whether each source has delivered new data since the last daily load."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame

from holdfast.functions.dates import MICROS_PER_SECOND, elapsed_micros
from holdfast.functions.expressions import aliased_exprs, case_when, literal
from holdfast.operators.sets import union_all
from holdfast.sources.extracts import RawTables

DAILY_LOAD_TIME = time(7, tzinfo=timezone.utc)

# Tasks and the branch sheets have no entry timestamp, so their freshness cannot be checked.
TIME_COLUMNS = {
    "erp_customers": "modified",
    "erp_items": "modified",
    "erp_territories": "modified",
    "erp_sales_invoices": "modified",
    "sf_contacts": "modified_date",
    "sf_cases": "created_date",
    "sb_app_sessions": "created_at",
    "sb_app_events": "created_at",
}


def get_load_time(day: date) -> datetime:
    """Return the scheduled extraction timestamp for ``day``."""
    return datetime.combine(day, DAILY_LOAD_TIME)


def check_freshness(raw: RawTables, checked_at: datetime) -> DataFrame:
    """Return each source's latest record timestamp and a status of 'fresh', 'stale' or 'empty'."""
    cutoff = literal(checked_at - timedelta(hours=24))
    stats_df = union_all(
        raw[table].selectExpr(
            *aliased_exprs(
                table_name=literal(table),
                time_column=literal(column),
                newest_at=f"max({column})",
                rows_last_24h=f"count_if({column} >= {cutoff})",
            )
        )
        for table, column in TIME_COLUMNS.items()
    )
    age_micros = elapsed_micros("newest_at", literal(checked_at))
    status = case_when(
        [("rows_last_24h > 0", "fresh"), ("newest_at IS NULL", "empty")], "stale"
    )
    return stats_df.selectExpr(
        "table_name",
        "time_column",
        "newest_at",
        f"{age_micros} / {3600 * MICROS_PER_SECOND} AS age_hours",
        "rows_last_24h",
        f"{status} AS status",
    )
