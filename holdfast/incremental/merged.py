"""Customer records and the three fact tables of an incrementally loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.incremental.batched_table import BatchedTable
from holdfast.incremental.customers import CustomerTable
from holdfast.incremental.facts import EngagementFact, TransactionFact
from holdfast.incremental.journal import LoadJournal, Load
from holdfast.session import run_concurrently
from holdfast.sources.extracts import empty_table_sql
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES
from holdfast.warehouse.staging import VIEWS, stage

# Raw tables that are loaded by upsert, mapped to their key column.
UPSERT_KEYS = {"sf_contacts": "sf_contact_id", "sf_cases": "sf_case_id"}


class MergedTables:
    """The merged state of all loads since the lake's last full build. Also exposes raw tables by name.

    Readers see only fully merged loads.
    """

    def __init__(self, lake: Lake):
        # A full build supersedes all earlier loads, so loads are stored in a separate directory per build.
        build_version = lake.version("silver", "fct_transactions")
        self.lake = Lake(
            lake.spark, lake.path("merged", f"since-build-{build_version}")
        )
        self.journal = LoadJournal.at(self.lake, "warehouse")
        self.customers = CustomerTable(self.lake)
        self.transactions, self.engagement = TransactionFact(self.lake), EngagementFact(
            self.lake
        )
        self.keyed = {
            name: BatchedTable.at(self.lake, name, RAW_TABLES[name].schema, [key])
            for name, key in UPSERT_KEYS.items()
        }
        self.before = self.journal.merged() + 1

    @property
    def is_empty(self) -> bool:
        return self.before == 1

    def merge(self, load: Load) -> None:
        """Merge a load into every affected table."""

        def stage_view(view: str) -> DataFrame:
            table = VIEWS[view].table
            empty_fallback = {
                table: self.lake.spark.sql(empty_table_sql(RAW_TABLES[table].schema))
            }
            return stage(empty_fallback | dict(load.tables), view)

        def merge_customers() -> None:
            extract, changes = (
                load.tables.get(name)
                for name in ("erp_customers", "erp_customer_changes")
            )
            if extract is not None or changes is not None:
                self.customers.apply(load.number, changes, extract)

        def upsert_keyed_tables() -> None:
            for name in self.keyed.keys() & load.tables.keys():
                self.keyed[name].write(load.number, load.tables[name])

        def merge_invoices() -> None:
            if "erp_sales_invoices" in load.tables:
                self.transactions.merge(load.number, stage_view("stg_erp_transactions"))

        def merge_engagement() -> None:
            if load.tables.keys() & {"sb_app_sessions", "sb_app_events"}:
                self.engagement.merge(
                    load.number,
                    stage_view("stg_app_sessions"),
                    stage_view("stg_app_events"),
                )

        run_concurrently(
            self.lake.spark,
            merge_customers,
            upsert_keyed_tables,
            merge_invoices,
            merge_engagement,
        )
        self.before = load.number + 1

    def __getitem__(self, name: str) -> DataFrame:
        """Return the current snapshot of a raw table, as it would appear in a full extract."""
        if name == "erp_customers":
            return self.customers.read(self.before).drop("last_change_id")
        if name in self.keyed:
            return self.keyed[name].read(self.before)
        ingested = self.journal.delivered(name, self.before)
        return (
            ingested.dropDuplicates(["id"]) if name == "sb_app_sessions" else ingested
        )
