"""Streaming jobs over raw app events: ingestion, daily activity and sessionization."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from holdfast.functions.dates import (
    MICROS_PER_SECOND,
    elapsed_micros,
    utc_date,
    elapsed_seconds,
)
from holdfast.functions.expressions import with_columns, literals, aliased_columns
from holdfast.functions.keys import email_key
from holdfast.incremental.batched_table import (
    DELETED_COLUMN,
    BatchedTable,
    partition_by_month,
)
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.joins import semi_join
from holdfast.operators.ordered import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME
from holdfast.session import run_concurrently
from holdfast.sources.bronze import get_streamed_events_table, with_audit_columns
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES
from holdfast.streaming.arrivals import StreamJob

EVENTS = RAW_TABLES["sb_app_events"]
LATE_AFTER_SECONDS = 48 * 3600
SESSION_GAP_SECONDS = 30 * 60
# Partition for the few sessions that cross a month boundary.
MULTI_MONTH_PARTITION = 0


class DeduplicatedEvents:
    """An append-only table of events, deduplicated by event id.

    Duplicates are exact copies, so they share an ``event_date``. A batch is compared only with stored
    events from the same dates, and only the corresponding month partitions are read.
    """

    def __init__(self, table: BatchedTable):
        self.table = table

    @classmethod
    def at(cls, lake: Lake, name: str, schema: str) -> DeduplicatedEvents:
        """Open the table ``name`` with the columns of ``schema`` plus ``event_date``."""
        return cls(
            BatchedTable.at(
                lake,
                name,
                f"{schema}, event_date date",
                partition=partition_by_month("event_date"),
            )
        )

    def add(
        self, batch_number: int, events_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Append new events. Return them along with the existing events for the batch's dates."""
        dated_df = with_columns(events_df, event_date=utc_date("event_timestamp"))
        month_by_date = dict(
            dated_df.selectExpr("event_date", self.table.partition).distinct().collect()
        )
        date_filter = f"event_date IN ({literals(month_by_date or [None])})"
        existing_df = self.table.read(batch_number, set(month_by_date.values())).where(
            date_filter
        )
        new_df = first_per_key(dated_df, ["id"], "event_date").join(
            existing_df, "id", "left_anti"
        )
        return self.table.write(batch_number, new_df).drop(DELETED_COLUMN), existing_df

    def read(self) -> DataFrame:
        return self.table.read().drop("event_date")


class EventIngestion(StreamJob):
    """Ingests each event into a bronze table exactly once, however late it or a duplicate arrives."""

    name = "event_landing"
    source = EVENTS.name

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.landed = DeduplicatedEvents(get_streamed_events_table(lake))
        self.table = self.landed.table

    def merge(self, batch_number: int, batch_df: DataFrame) -> None:
        self.landed.add(
            batch_number,
            with_audit_columns(batch_df, EVENTS, datetime.now(timezone.utc)),
        )

    def read(self) -> DataFrame:
        return self.landed.read()


class DailyActivity(StreamJob):
    """Exact event counts per user and day. Events recorded over 48 hours late are quarantined.

    Lateness is computed from the event's own timestamps, so the result is independent of batch boundaries.
    """

    name = "daily_activity"
    source = EVENTS.name

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.late = DeduplicatedEvents.at(lake, "late_events", EVENTS.schema)
        self.counted = DeduplicatedEvents.at(
            lake,
            "daily_activity_events",
            "id string, session_id string, event_type string, event_timestamp timestamp, "
            "customer_email string",
        )
        self.table = BatchedTable.at(
            lake,
            "daily_activity",
            "customer_email string, activity_date date, event_count bigint, "
            "unique_event_types bigint, session_count bigint, first_event_at timestamp, "
            "last_event_at timestamp",
            ["customer_email", "activity_date"],
        )

    def merge(self, batch_number: int, batch_df: DataFrame) -> None:
        delay = elapsed_micros("event_timestamp", "created_at")
        is_late = f"({delay} > {LATE_AFTER_SECONDS * MICROS_PER_SECOND})"
        run_concurrently(
            self.lake.spark,
            lambda: self.late.add(batch_number, batch_df.where(is_late)),
            lambda: self._count(batch_number, batch_df.where(f"{is_late} IS NOT TRUE")),
        )

    def _count(self, batch_number: int, on_time_df: DataFrame) -> None:
        """Recompute each (user, day) that has new events, since distinct counts are not additive."""
        new_df, existing_df = self.counted.add(
            batch_number,
            with_columns(on_time_df, customer_email=email_key("user_email")),
        )
        affected_df = new_df.unionByName(
            semi_join(existing_df, new_df.select("customer_email", "event_date"))
        )
        daily_df = affected_df.groupBy(
            "customer_email", *aliased_columns(activity_date="event_date")
        ).agg(
            *aliased_columns(
                event_count="count(*)",
                unique_event_types="count(DISTINCT event_type)",
                session_count="count(DISTINCT session_id)",
                first_event_at="min(event_timestamp)",
                last_event_at="max(event_timestamp)",
            )
        )
        self.table.write(batch_number, daily_df)


class Sessions(StreamJob):
    """Sessionizes events per user, starting a new session after more than 30 minutes of inactivity.

    A user's events in the same 30-minute bucket always share a session, so they are pre-aggregated to
    one span per bucket. The per-user window then sorts only these spans and the stored sessions on
    nearby dates, regardless of how many events and older sessions the user has.
    """

    name = "sessions"
    source = EVENTS.name
    columns = ("id", "user_email", "event_timestamp")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.counted = DeduplicatedEvents.at(
            lake,
            "session_events",
            "id string, event_timestamp timestamp, customer_email string",
        )
        self.table = BatchedTable.at(
            lake,
            "sessions",
            "customer_email string, session_start timestamp, session_end timestamp, "
            "event_count bigint, duration_seconds bigint, month int",
            ["customer_email", "session_start", "month"],
            partition="month",
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def merge(self, batch_number: int, batch_df: DataFrame) -> None:
        new_df, _ = self.counted.add(
            batch_number, with_columns(batch_df, customer_email=email_key("user_email"))
        )
        time_bucket = f"floor(unix_seconds(event_timestamp) / {SESSION_GAP_SECONDS})"
        new_spans_df = new_df.groupBy(
            "customer_email", *aliased_columns(slot=time_bucket)
        ).agg(
            *aliased_columns(
                session_start="min(event_timestamp)",
                session_end="max(event_timestamp)",
                event_count="count(*)",
            )
        )
        spans_df = new_spans_df.unionByName(
            self._stored_near(batch_number, new_df), allowMissingColumns=True
        )
        self.table.write(
            batch_number,
            _merge_session_spans(with_columns(spans_df, is_stored="slot IS NULL")),
        )

    def _stored_near(self, batch_number: int, events_df: DataFrame) -> DataFrame:
        """Return stored sessions that overlap a date within the session gap of the same user's events."""
        bounds = (
            utc_date(f"event_timestamp {sign} INTERVAL {SESSION_GAP_SECONDS} SECONDS")
            for sign in "-+"
        )
        dates_df = events_df.selectExpr(
            "customer_email", f"explode(array({', '.join(bounds)})) AS day"
        )
        months = self.table.partitions_of(
            with_columns(dates_df, month=partition_by_month("day"))
        ) | {MULTI_MONTH_PARTITION}
        user_dates_df = dates_df.groupBy("customer_email").agg(
            *aliased_columns(days="collect_set(day)")
        )
        overlaps_date = f"exists(days, day -> day BETWEEN {utc_date('session_start')} AND {utc_date('session_end')})"
        stored_df = self.table.read(
            batch_number, months, matching=events_df.select("customer_email")
        )
        return (
            stored_df.join(user_dates_df, "customer_email")
            .where(overlaps_date)
            .drop("days")
        )


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    """Return upserts for sessions with a new span, and tombstones for the stored sessions they supersede."""
    window_spec = "PARTITION BY customer_email ORDER BY session_start, is_stored"
    gap = elapsed_micros(
        f"max(session_end) OVER ({window_spec} {PRECEDING_ROWS_FRAME})", "session_start"
    )
    flagged_df = with_columns(
        spans_df, opens=f"if({gap} <= {SESSION_GAP_SECONDS * MICROS_PER_SECOND}, 0, 1)"
    )
    numbered_df = with_columns(
        flagged_df, session_no=f"sum(opens) OVER ({window_spec} {CUMULATIVE_FRAME})"
    )
    sessions_df = numbered_df.groupBy("customer_email", "session_no").agg(
        *aliased_columns(
            first_event="min(session_start)",
            session_end="max(session_end)",
            event_count="sum(event_count)",
            stored_keys="collect_list(struct(session_start, month)) FILTER (WHERE is_stored)",
            is_unchanged="bool_and(is_stored)",
        )
    )
    start_month, end_month = (
        partition_by_month(utc_date(column))
        for column in ("first_event", "session_end")
    )
    key_expr = f"struct(first_event AS session_start, if({start_month} = {end_month}, {start_month}, {MULTI_MONTH_PARTITION}) AS month)"
    changed_df = with_columns(sessions_df.where("NOT is_unchanged"), key=key_expr)
    return changed_df.selectExpr(
        "*", "inline(array_union(array(key), stored_keys))"
    ).selectExpr(
        "*",
        f"{elapsed_seconds('first_event', 'session_end')} AS duration_seconds",
        f"struct(session_start, month) <> key AS {DELETED_COLUMN}",
    )
