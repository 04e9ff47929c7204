"""Merge incremental loads of invoices, sessions and events into the fact tables.

Facts are stored with the source system's customer key and joined to the unified customer at read time.
A merge therefore never reads the customer dimension, and existing rows reflect later identity changes.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.dates import utc_date
from holdfast.functions.expressions import with_columns
from holdfast.incremental.batched_table import (
    DELETED_COLUMN,
    BatchedTable,
    partition_by_month,
    partition_by_id_range,
)
from holdfast.operators.joins import semi_join, bitmap_prefilter
from holdfast.session import run_concurrently, spill
from holdfast.sources.lake import Lake
from holdfast.warehouse import facts
from holdfast.warehouse.facts import CUSTOMER_DAY_KEYS

TRANSACTION_SCHEMA = (
    "transaction_id string, transaction_key string, erp_customer_id string, territory string, "
    "transaction_date date, due_date date, transaction_amount double, transaction_status string, "
    "created_at timestamp, modified_at timestamp, inserted_in_load int, last_changed_in_load int"
)
TRACKING_COLUMNS = ("modified_at", "inserted_in_load", "last_changed_in_load")
SESSION_SCHEMA = (
    "session_id string, customer_email string, session_start_at timestamp, session_end_at timestamp, "
    "device_type string"
)
EVENT_SCHEMA = "event_id string, session_id string, event_type string"
ENGAGEMENT_SCHEMA = (
    "customer_email string, engagement_date date, session_count bigint, "
    "total_session_duration_seconds bigint, avg_session_duration_seconds double, device_types_used bigint, "
    "event_count bigint, unique_event_types bigint, engagement_score double"
)
SESSION_MONTH = partition_by_month(utc_date("session_start_at"))


class TransactionFact:
    """The transaction fact table, updated incrementally from numbered loads of staged invoices."""

    def __init__(self, lake: Lake, name: str = "fct_transactions"):
        partition = partition_by_id_range("transaction_id")
        self.table = BatchedTable.at(
            lake, name, TRANSACTION_SCHEMA, ["transaction_id"], partition
        )

    def merge(self, load_id: int, invoices: DataFrame) -> DataFrame:
        """Upsert and return new invoices and newer versions of existing ones, ignoring all other rows."""
        stored = self.table.look_up(invoices.select("transaction_id"), before=load_id)
        stored = stored.selectExpr(
            "transaction_id", "modified_at AS stored_at", "inserted_in_load"
        )
        joined = facts.transactions(invoices).join(stored, "transaction_id", "left")
        upserts = with_columns(
            joined.where("stored_at IS NULL OR modified_at > stored_at"),
            inserted_in_load=f"coalesce(inserted_in_load, {load_id})",
            last_changed_in_load=str(load_id),
        )
        return self.table.write(load_id, upserts)

    def read(self, customers: DataFrame) -> DataFrame:
        """Return the fact table joined to ``customers``, including the ``TRACKING_COLUMNS``."""
        return facts.build_transaction_fact(
            self.table.read(), customers, *TRACKING_COLUMNS
        )

    def loaded_until(self) -> datetime | None:
        """Return the high-water mark for the next load: the latest ``modified_at`` merged so far."""
        return (
            self.table.versions().selectExpr("max(modified_at)").toArrow()[0][0].as_py()
        )


class EngagementFact:
    """The daily engagement fact table, updated incrementally from numbered loads of sessions and events.

    Distinct counts are not additive, so the required columns of every session and event are stored, both
    partitioned by session month. Each load recomputes only the affected customer-days, however old they
    are, and reads only their partitions. Events that arrive before their session are buffered in a
    separate table.
    """

    def __init__(self, lake: Lake):
        monthly_table = partial(BatchedTable.at, lake, rebalance=False)
        self.sessions = monthly_table(
            "engagement_sessions", SESSION_SCHEMA, partition=SESSION_MONTH
        )
        self.events = monthly_table(
            "engagement_events", f"{EVENT_SCHEMA}, month int", partition="month"
        )
        self.waiting = BatchedTable.at(lake, "engagement_waiting_events", EVENT_SCHEMA)
        self.table = BatchedTable.at(
            lake, "fct_digital_engagement", ENGAGEMENT_SCHEMA, CUSTOMER_DAY_KEYS
        )

    def merge(self, load_id: int, sessions: DataFrame, events: DataFrame) -> None:
        """Merge one load of staged sessions and events. Rerunning it completes an interrupted merge."""
        existing = self.sessions.read(load_id, self.sessions.partitions_of(sessions))
        existing = bitmap_prefilter(existing, sessions.select("session_id"))
        new_sessions = self.sessions.write(
            load_id, sessions.join(existing, "session_id", "left_anti")
        )
        with_month = self._with_month(
            load_id, events.where("session_id IS NOT NULL"), new_sessions
        )
        newly_matched = self.waiting.read(before=load_id).join(
            _session_months(new_sessions), "session_id"
        )
        new_events, _ = run_concurrently(
            self.table.spark,
            lambda: self.events.write(
                load_id,
                with_month.where("month IS NOT NULL").unionByName(newly_matched),
            ),
            lambda: self.waiting.write(load_id, with_month.where("month IS NULL")),
        )

        affected_sessions = _session_months(new_sessions).unionByName(
            new_events.select("session_id", "month")
        )
        months = self.events.partitions_of(affected_sessions)
        day_sessions = facts.assign_session_days(new_sessions)
        day_sessions = day_sessions.unionByName(
            self._on_same_days(load_id, months, day_sessions, new_events)
        )
        # False positives from the bitmap prefilter are dropped by the subsequent join to sessions.
        old_events = bitmap_prefilter(
            self.events.read(load_id, months), day_sessions.select("session_id")
        )
        day_events = facts.session_events(new_events).unionByName(
            facts.session_events(old_events)
        )
        self.table.write(load_id, facts.daily_engagement(day_sessions, day_events))

    def read(self, customers: DataFrame) -> DataFrame:
        """Return the fact table joined to ``customers``."""
        return facts.build_engagement_fact(self.table.read(), customers)

    def _on_same_days(
        self, load_id: int, months: set[int], sessions: DataFrame, events: DataFrame
    ) -> DataFrame:
        """Return previously loaded sessions for the customer-days with new ``sessions`` or ``events``."""
        stored = facts.assign_session_days(self.sessions.read(load_id, months))
        ids = events.select("session_id")
        sessions_with_new_events = semi_join(bitmap_prefilter(stored, ids), ids)
        affected_days = sessions.unionByName(sessions_with_new_events).select(
            *CUSTOMER_DAY_KEYS
        )
        return spill(semi_join(bitmap_prefilter(stored, affected_days), affected_days))

    def _with_month(
        self, load_id: int, events: DataFrame, new_sessions: DataFrame
    ) -> DataFrame:
        """Add the session's ``month`` to each event, or null if it is unknown.

        The session is nearly always in the same load or in the partition for the event's own month. Only
        events that remain unmatched fall back to a scan of all stored session IDs.
        """
        event_months = self.sessions.partitions_of(
            events.selectExpr("event_at AS session_start_at")
        )
        candidates = bitmap_prefilter(
            self.sessions.read(load_id, event_months), events.select("session_id")
        )
        candidates = candidates.unionByName(new_sessions.drop(DELETED_COLUMN))
        with_month = spill(
            facts.session_events(events).join(
                _session_months(candidates), "session_id", "left"
            )
        )
        unmatched = with_month.where("month IS NULL").drop("month")
        if unmatched.isEmpty():
            return with_month
        fallback_sessions = bitmap_prefilter(
            self.sessions.read(load_id), unmatched.select("session_id")
        )
        fallback_events = unmatched.join(
            _session_months(fallback_sessions), "session_id", "left"
        )
        return with_month.where("month IS NOT NULL").unionByName(spill(fallback_events))


def _session_months(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr("session_id", f"{SESSION_MONTH} AS month")
