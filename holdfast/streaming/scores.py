"""Streaming jobs that update rule-based scores and model predictions from invoices and sessions.

Customer attributes that the stream does not affect are persisted once as a baseline. Each micro-batch
then rescores only the affected customers, using the same functions as the batch models.

Scores are valid for a single ``as_of`` date, so each date has its own baseline and scores. Ingested data is
stored as date-independent state, so a new date is initialised from that state without reprocessing the inbox.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.functions.dates import days_before, utc_date
from holdfast.functions.expressions import with_columns, literal, aliased_columns
from holdfast.functions.keys import email_key
from holdfast.incremental.batched_table import (
    DELETED_COLUMN,
    BatchedTable,
    partition_by_id_range,
)
from holdfast.incremental.facts import TransactionFact
from holdfast.ml.model import ChurnModel
from holdfast.ml.predictions import with_prediction
from holdfast.sources.extracts import empty_table_sql
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES
from holdfast.streaming.arrivals import StreamJob
from holdfast.warehouse import customers, profile, risk
from holdfast.warehouse.models import Warehouse
from holdfast.warehouse.rules import RECENT_DAYS
from holdfast.warehouse.staging import stage

# Daily session measures per user: name -> (data type, aggregate SQL, function to roll up across days).
DAILY_USAGE = {
    "app_customer_email": ("string", "min(customer_email)", "min"),
    "total_app_sessions": ("bigint", "count(*)", "sum"),
    "first_app_session": ("timestamp", "min(session_start_at)", "min"),
    "last_app_login": ("timestamp", "max(session_start_at)", "max"),
    "last_app_session": ("timestamp", "max(session_end_at)", "max"),
}
USER_BUCKETS = 32


def _baseline(lake: Lake, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    if lake.has("live", name):
        return lake.read("live", name)
    return lake.overwrite("live", name, build())


def _rescore_if_stale(
    scores: BatchedTable, upstream: BatchedTable, score_all: Callable[[], DataFrame]
) -> None:
    """Run a full rescore if no scores exist yet, or if batches were ingested while scoring another date."""
    scored_batch_id = scores.last_batch()
    latest_batch_id = upstream.last_batch() or 0
    if scored_batch_id is None or scored_batch_id < latest_batch_id:
        scores.write(latest_batch_id, score_all())


class LiveRiskScores(StreamJob):
    """Update each customer's rule-based scores from a stream of raw invoices."""

    name = "risk_scores"
    source = "erp_sales_invoices"

    def __init__(self, warehouse: Warehouse, lake: Lake):
        super().__init__(lake)
        self.as_of = warehouse.as_of
        table_name = f"{self.name}_{self.as_of:%Y%m%d}"
        # Invoices are looked up by transaction id and by customer, so store one table per access pattern.
        self.invoices = TransactionFact(lake, f"{self.name}_invoices")
        self.by_customer = BatchedTable.at(
            lake,
            f"{self.name}_invoices_by_customer",
            "transaction_id string, erp_customer_id string, transaction_date date, "
            "transaction_amount double, transaction_status string",
            ["transaction_id", "erp_customer_id"],
            partition_by_id_range("erp_customer_id"),
        )
        self.table = BatchedTable.at(
            lake,
            table_name,
            "unified_customer_id string, total_transactions bigint, "
            "total_transaction_amount double, transactions_last_30d bigint, "
            "last_transaction_date date, churn_risk_score int, engagement_health_score int, "
            "risk_segment string",
            ["unified_customer_id"],
        )
        self.baseline = _baseline(
            lake,
            f"{table_name}_baseline",
            lambda: _build_non_transaction_inputs(warehouse),
        )
        _rescore_if_stale(
            self.table,
            self.by_customer,
            lambda: self._score(self.baseline, self.by_customer.read()),
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        upserts = self.invoices.merge(
            batch_id, stage({self.source: batch_df}, "stg_erp_transactions")
        )
        previous = self.invoices.table.look_up(
            upserts.select("transaction_id"), before=batch_id
        )
        # When an invoice is reassigned, delete its row under the previous customer.
        deletes = previous.join(
            upserts, ["transaction_id", "erp_customer_id"], "left_anti"
        )
        changes = upserts.unionByName(
            with_columns(deletes, **{DELETED_COLUMN: "true"})
        ).where("erp_customer_id IS NOT NULL")

        affected_ids = self.by_customer.write(batch_id, changes).select(
            "erp_customer_id"
        )
        affected_customers = self.baseline.join(
            affected_ids.distinct(), "erp_customer_id", "left_semi"
        )
        self.table.write(
            batch_id,
            self._score(affected_customers, self.by_customer.look_up(affected_ids)),
        )

    def _score(self, baseline: DataFrame, transactions: DataFrame) -> DataFrame:
        return risk.with_scores(
            profile.with_transactions(baseline, transactions, self.as_of)
        )


class LivePredictions(StreamJob):
    """Append to a log of model predictions whenever a customer has new app sessions."""

    name = "predictions"
    source = "sb_app_sessions"

    def __init__(self, warehouse: Warehouse, lake: Lake, model: ChurnModel):
        super().__init__(lake)
        self.as_of, self.model = warehouse.as_of, model
        table_name = f"{self.name}_{self.as_of:%Y%m%d}"
        measures_ddl = ", ".join(
            f"{name} {data_type}" for name, (data_type, _, _) in DAILY_USAGE.items()
        )
        self.usage = BatchedTable.at(
            lake,
            f"{self.name}_usage",
            f"email_key string, day date, {measures_ddl}",
            partition=f"pmod(hash(email_key), {USER_BUCKETS})",
        )
        # Each batch's scores are retained in a separate directory; reads return the latest row per customer.
        self.table = BatchedTable.at(
            lake,
            table_name,
            "unified_customer_id string, total_digital_sessions bigint, sessions_last_30d bigint, "
            "rule_based_risk_score int, churn_probability double, ml_risk_tier string",
            ["unified_customer_id"],
        )
        self.baseline = _baseline(
            lake,
            f"{table_name}_baseline",
            lambda: _build_profiles_without_app_usage(warehouse, lake),
        )
        _rescore_if_stale(
            self.table, self.usage, lambda: self._score(self.usage.read())
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        staged = stage({self.source: batch_df}, "stg_app_sessions")
        daily_usage = staged.groupBy(
            *aliased_columns(
                email_key=email_key("customer_email"), day=utc_date("session_start_at")
            )
        )
        daily_usage = daily_usage.agg(
            *aliased_columns(**{name: sql for name, (_, sql, _) in DAILY_USAGE.items()})
        )
        affected_keys = self.usage.write(batch_id, daily_usage).select("email_key")
        self.table.write(batch_id, self._score(self.usage.look_up(affected_keys)))

    def _score(self, daily_usage: DataFrame) -> DataFrame:
        recent_sessions = f"sum(total_app_sessions) FILTER (WHERE day >= {days_before(self.as_of, RECENT_DAYS)})"
        rollups = {
            name: f"{rollup_func}({name})"
            for name, (_, _, rollup_func) in DAILY_USAGE.items()
        }
        usage = daily_usage.groupBy("email_key").agg(
            *aliased_columns(**rollups, sessions_last_30d=recent_sessions)
        )
        profiles = with_columns(
            customers.with_app_usage(self.baseline, usage, self.as_of).where(
                "first_app_session IS NOT NULL"
            ),
            days_since_last_engagement=f"datediff({literal(self.as_of)}, last_engagement_date)",
        )
        features = risk.build_feature_table(risk.with_scores(profiles))
        log_columns = (
            "unified_customer_id",
            "total_digital_sessions",
            "sessions_last_30d",
            "churn_risk_score",
        )
        return with_prediction(self.model.with_probability(features, keep=log_columns))


def _build_non_transaction_inputs(warehouse: Warehouse) -> DataFrame:
    """Select each customer's rule-based scoring inputs that do not depend on transactions."""
    return warehouse.customer_360.selectExpr(
        "unified_customer_id",
        "erp_customer_id",
        "tenure_days",
        "total_support_cases",
        "open_support_cases",
        "high_priority_cases",
        "total_digital_sessions",
        "sessions_last_30d",
        "is_digitally_active",
    )


def _build_profiles_without_app_usage(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Build customer 360 profiles using empty app session and event tables."""
    non_app_tables = (
        "erp_customers",
        "erp_sales_invoices",
        "sf_contacts",
        "sf_cases",
        "gs_customer_notes",
    )
    raw = {name: warehouse.raw[name] for name in non_app_tables}
    for name in ("sb_app_sessions", "sb_app_events"):
        raw[name] = lake.spark.sql(empty_table_sql(RAW_TABLES[name].schema))
    profiles = customers.with_person_key(Warehouse(raw, warehouse.as_of).customer_360)
    return profiles.drop(*DAILY_USAGE, "sessions_last_30d")
