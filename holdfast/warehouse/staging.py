"""Staging views that standardize the column names of raw tables without filtering rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_exprs, literal
from holdfast.operators.sets import union_all
from holdfast.session import map_concurrently
from holdfast.sources.bronze import BronzeTables
from holdfast.sources.extracts import Extracts, RawTables
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES


@dataclass(frozen=True)
class StagingView:
    """A projection of one raw table; its first column is its key."""

    table: str
    columns: Sequence[str]
    derived_count: str = "NULL"

    @property
    def key(self) -> str:
        return self.columns[0].split()[-1]

    def select_list(self, df: DataFrame) -> list[str]:
        """Return the view and lineage expressions; ``ingested_at`` is null if the extract was never ingested."""
        is_ingested = "_ingested_at" in df.columns
        lineage_exprs = aliased_exprs(
            source_system=literal(RAW_TABLES[self.table].source_system),
            ingested_at="_ingested_at" if is_ingested else "timestamp(NULL)",
        )
        return [*self.columns, *lineage_exprs]


VIEWS = {
    "stg_erp_customers": StagingView(
        "erp_customers",
        [
            "name AS customer_id",
            "customer_name",
            "customer_type",
            "customer_group",
            "territory",
            "gender",
            "email_id AS email",
            "mobile_no AS mobile_phone",
            "website",
            "creation AS created_at",
            "modified AS modified_at",
        ],
    ),
    "stg_erp_products": StagingView(
        "erp_items",
        [
            "name AS product_id",
            "item_code",
            "item_name AS product_name",
            "item_group AS product_group",
            "creation AS created_at",
            "modified AS modified_at",
        ],
    ),
    "stg_erp_territories": StagingView(
        "erp_territories",
        [
            "name AS territory_code",
            "name AS territory_name",
            "creation AS created_at",
            "modified AS modified_at",
        ],
    ),
    "stg_erp_transactions": StagingView(
        "erp_sales_invoices",
        [
            "name AS transaction_id",
            "customer AS customer_id",
            "territory",
            "posting_date AS transaction_date",
            "due_date",
            "grand_total AS transaction_amount",
            "status AS transaction_status",
            "creation AS created_at",
            "modified AS modified_at",
        ],
    ),
    "stg_sf_contacts": StagingView(
        "sf_contacts",
        [
            "sf_contact_id AS contact_id",
            "first_name",
            "last_name",
            "ifnull(first_name, '') || ' ' || ifnull(last_name, '') AS full_name",
            "email",
            "phone",
            "description",
            "lead_source",
            "created_date AS created_at",
            "modified_date AS modified_at",
        ],
        derived_count="count(DISTINCT full_name)",
    ),
    "stg_sf_cases": StagingView(
        "sf_cases",
        [
            "sf_case_id AS case_id",
            "sf_contact_id AS contact_id",
            "subject AS case_subject",
            "description AS case_description",
            "type AS case_type",
            "status AS case_status",
            "priority AS case_priority",
            "origin AS case_origin",
            "closed_date IS NOT NULL AS is_closed",
            "closed_date AS closed_at",
            "created_date AS created_at",
        ],
        derived_count="count_if(is_closed)",
    ),
    "stg_sf_tasks": StagingView(
        "sf_tasks",
        [
            "sf_task_id AS task_id",
            "sf_contact_id AS contact_id",
            "subject AS task_subject",
            "description AS task_description",
            "status AS task_status",
            "priority AS task_priority",
            "activity_date",
        ],
    ),
    "stg_app_sessions": StagingView(
        "sb_app_sessions",
        [
            "id AS session_id",
            "user_email AS customer_email",
            "session_start AS session_start_at",
            "session_end AS session_end_at",
            "device_type",
            "app_version",
            "platform",
            "created_at",
        ],
    ),
    "stg_app_events": StagingView(
        "sb_app_events",
        [
            "id AS event_id",
            "session_id",
            "user_email AS customer_email",
            "event_type",
            "event_timestamp AS event_at",
            "event_data",
            "created_at",
        ],
    ),
    "stg_branches": StagingView("gs_branches", list(RAW_TABLES["gs_branches"].types)),
    "stg_customer_notes": StagingView(
        "gs_customer_notes", list(RAW_TABLES["gs_customer_notes"].types)
    ),
}


def stage(raw_tables: RawTables, name: str) -> DataFrame:
    """Return the named staging view as a DataFrame."""
    view = VIEWS[name]
    raw_df = raw_tables[view.table]
    return raw_df.selectExpr(*view.select_list(raw_df))


def create_views(
    raw_tables: Extracts | BronzeTables, lake: Lake
) -> dict[str, DataFrame]:
    """Create or replace all views in the lake's staging namespace.

    Extracts are first validated against their schemas; bronze tables were validated on ingestion.
    """

    def create_view(name: str) -> DataFrame:
        view = VIEWS[name]
        if isinstance(raw_tables, Extracts):
            raw_tables.check(view.table)
        columns = ", ".join(view.select_list(raw_tables[view.table]))
        return lake.replace_view(
            "staging", name, f"SELECT {columns} FROM {raw_tables.relation(view.table)}"
        )

    lake.namespace("staging")
    return dict(zip(VIEWS, map_concurrently(lake.spark, create_view, VIEWS)))


def summarize_keys(views: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, null keys and distinct keys in each staging view."""

    def summarize_view(name: str) -> DataFrame:
        view = VIEWS[name]
        return views[name].selectExpr(
            *aliased_exprs(
                view_name=literal(name),
                key_column=literal(view.key),
                row_count="count(*)",
                null_keys=f"count(*) - count({view.key})",
                distinct_keys=f"count(DISTINCT {view.key})",
                derived_count=f"bigint({view.derived_count})",
            )
        )

    return union_all(summarize_view(name) for name in views)
