"""The silver and gold models wired together as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from holdfast.incremental.merged import MergedTables
from holdfast.session import spill
from holdfast.settings import AS_OF
from holdfast.sources import files
from holdfast.sources.bronze import BronzeTables
from holdfast.sources.extracts import Extracts, RawTables
from holdfast.sources.lake import Lake
from holdfast.warehouse import customers, dimensions, facts, profile, risk, staging

# The models that a build stores, with their layer in the lake.
TABLE_LAYERS = {
    "dim_customer_unified": "silver",
    "bridge_customer_ids": "silver",
    "dim_geography": "silver",
    "dim_product": "silver",
    "fct_transactions": "silver",
    "fct_support_cases": "silver",
    "fct_digital_engagement": "silver",
    "customer_360": "gold",
    "customer_features": "gold",
    "agg_churn_by_segment": "gold",
    "high_risk_customers": "gold",
}
# The models whose rows change with the business date.
DATED_MODELS = (
    "dim_customer_unified",
    *(table for table, layer in TABLE_LAYERS.items() if layer == "gold"),
)
BUILT_AT = "built_at"

ModelBuilder = Callable[["Warehouse"], DataFrame]


def table_backed_property(
    table: str, adapt: Callable[[DataFrame], DataFrame] = lambda rows: rows
):
    """A cached property that is read if it or ``table`` is stored, and is computed if not."""

    def decorate(build: ModelBuilder) -> cached_property:
        @wraps(build)
        def read_or_build(warehouse: Warehouse) -> DataFrame:
            if build.__name__ in warehouse.stored:
                return warehouse.stored[build.__name__]
            if table in warehouse.stored:
                return adapt(warehouse.stored[table])
            return build(warehouse)

        return cached_property(read_or_build)

    return decorate


@dataclass
class Warehouse:
    """All models over one set of raw tables.

    With nothing in ``stored``, each model is a single plan down to the raw tables, which Spark
    prunes to the columns and sources that a query uses. Tables in ``stored`` replace their part of
    the plan, which is how a build makes gold from the silver tables it has just written.
    """

    raw: RawTables
    as_of: date = AS_OF
    stored: Mapping[str, DataFrame] = field(default_factory=dict)
    _staged: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_of: date | None = None
    ) -> Warehouse:
        """The models over a folder of Parquet extracts, or over the lake with that root.

        Without ``as_of``, a lake is opened for the date that its gold tables were built for.
        """
        if not any(
            files.exists(spark, f"{data_dir}/{layer}") for layer in ("bronze", "gold")
        ):
            return cls(Extracts(spark, data_dir), as_of or AS_OF)
        lake = Lake(spark, data_dir)
        return cls.in_lake(
            lake, as_of or lake.business_date("gold", "customer_360") or AS_OF
        )

    @classmethod
    def in_lake(cls, lake: Lake, as_of: date) -> Warehouse:
        """The models that the lake holds; the rest come from its merged loads or its bronze tables.

        A stored table that depends on the date but was built for another is not used, and so computed afresh.
        """
        has_loads = (
            files.exists(lake.spark, lake.path("merged", ""))
            and not MergedTables(lake).is_empty
        )
        base = (
            cls.over_merged(MergedTables(lake), as_of)
            if has_loads
            else cls(BronzeTables(lake), as_of)
        )

        def is_current(table: str) -> bool:
            if table in DATED_MODELS:
                return lake.business_date(TABLE_LAYERS[table], table) == as_of
            return not has_loads and lake.has(TABLE_LAYERS[table], table)

        current = filter(is_current, TABLE_LAYERS)
        return base.with_stored(
            {
                table: lake.read(TABLE_LAYERS[table], table).drop(BUILT_AT)
                for table in current
            }
        )

    @classmethod
    def over_merged(cls, merged: MergedTables, as_of: date) -> Warehouse:
        """The models over facts that are kept current load by load."""
        stored = {
            "transactions": merged.transactions.table.read(merged.before),
            "daily_engagement": merged.engagement.table.read(merged.before),
            "app_usage": customers.app_usage(
                merged.engagement.sessions.read(merged.before), as_of
            ),
        }
        return cls(merged, as_of, stored)

    def with_stored(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        return Warehouse(self.raw, self.as_of, {**self.stored, **tables})

    def with_customers_resolved_once(self) -> Warehouse:
        """The same models over a stored copy of who is who, for a job that reads many of them."""
        if "dim_customer_unified" in self.stored:
            return self
        resolved = spill(self.contacted_customers)
        return self.with_stored(
            {"master_records": resolved, "contacted_customers": resolved}
        )

    def __getitem__(self, name: str) -> DataFrame:
        """A staging view or model by name."""
        if name not in staging.VIEWS:
            return getattr(self, name)
        if name not in self._staged:
            self._staged[name] = staging.stage(self.raw, name)
        return self._staged[name]

    @table_backed_property("dim_customer_unified", customers.with_person_key)
    def master_records(self) -> DataFrame:
        """Each customer's leading core banking record."""
        return customers.master_records(self["stg_erp_customers"])

    @table_backed_property("dim_customer_unified", customers.with_person_key)
    def contacted_customers(self) -> DataFrame:
        """The master records with their CRM contact."""
        return customers.with_contact(
            self.master_records, self["stg_sf_contacts"], self.as_of
        )

    @table_backed_property("app_usage")
    def app_usage(self) -> DataFrame:
        """Session totals per e-mail key."""
        return customers.app_usage(self["stg_app_sessions"], self.as_of)

    @table_backed_property("dim_customer_unified", customers.with_person_key)
    def resolved_customers(self) -> DataFrame:
        """The master records with their contact, app usage and notes."""
        with_usage = customers.with_app_usage(
            self.contacted_customers, self.app_usage, self.as_of
        )
        return customers.with_notes(with_usage, self["stg_customer_notes"])

    @table_backed_property("fct_transactions")
    def transactions(self) -> DataFrame:
        """Transactions by ``erp_customer_id``."""
        return facts.transactions(self["stg_erp_transactions"])

    @table_backed_property("fct_support_cases")
    def support_cases(self) -> DataFrame:
        """Support cases by ``sf_contact_id``."""
        return facts.support_cases(self["stg_sf_cases"])

    @table_backed_property("fct_digital_engagement")
    def daily_engagement(self) -> DataFrame:
        """Daily app use by ``customer_email``."""
        sessions = facts.assign_session_days(self["stg_app_sessions"])
        return facts.daily_engagement(
            sessions, facts.session_events(self["stg_app_events"])
        )

    @table_backed_property("dim_customer_unified")
    def dim_customer_unified(self) -> DataFrame:
        return self.resolved_customers.selectExpr(*customers.DIMENSION_COLUMNS)

    @table_backed_property("bridge_customer_ids")
    def bridge_customer_ids(self) -> DataFrame:
        return customers.build_id_bridge(
            self["stg_erp_customers"], self["stg_sf_contacts"], self["stg_app_sessions"]
        )

    @table_backed_property("dim_geography")
    def dim_geography(self) -> DataFrame:
        return dimensions.build_geography_dimension(
            self["stg_erp_territories"], self["stg_branches"]
        )

    @table_backed_property("dim_product")
    def dim_product(self) -> DataFrame:
        return dimensions.build_product_dimension(self["stg_erp_products"])

    @table_backed_property("fct_transactions")
    def fct_transactions(self) -> DataFrame:
        return facts.build_transaction_fact(self.transactions, self.master_records)

    @table_backed_property("fct_support_cases")
    def fct_support_cases(self) -> DataFrame:
        return facts.build_support_case_fact(
            self.support_cases, self.contacted_customers
        )

    @table_backed_property("fct_digital_engagement")
    def fct_digital_engagement(self) -> DataFrame:
        return facts.build_engagement_fact(self.daily_engagement, self.master_records)

    @table_backed_property("customer_360")
    def customer_360(self) -> DataFrame:
        activity = self.transactions, self.support_cases, self.daily_engagement
        return profile.customer_360(self.resolved_customers, *activity, self.as_of)

    @cached_property
    def scored_customers(self) -> DataFrame:
        """The 360-degree rows with their rule-based scores; every gold table projects these."""
        return risk.with_scores(self.customer_360)

    @table_backed_property("customer_features")
    def customer_features(self) -> DataFrame:
        return risk.build_feature_table(self.scored_customers)

    @table_backed_property("agg_churn_by_segment")
    def agg_churn_by_segment(self) -> DataFrame:
        return risk.aggregate_by_segment(self.scored_customers)

    @table_backed_property("high_risk_customers")
    def high_risk_customers(self) -> DataFrame:
        return risk.build_worklist(self.scored_customers)
