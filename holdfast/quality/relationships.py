"""Foreign key tests between raw tables, and from the fact tables to the customer dimension."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_columns
from holdfast.operators.sets import create_literal_df, union_all
from holdfast.sources.schemas import RAW_TABLES
from holdfast.warehouse.models import Warehouse


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("erp_sales_invoices", "customer", "erp_customers", "name"),
    ForeignKey("erp_customers", "territory", "erp_territories", "name"),
    ForeignKey("erp_territories", "parent_territory", "erp_territories", "name"),
    ForeignKey("sf_cases", "sf_contact_id", "sf_contacts", "sf_contact_id"),
    ForeignKey("sf_tasks", "sf_contact_id", "sf_contacts", "sf_contact_id"),
    ForeignKey("sb_app_events", "session_id", "sb_app_sessions", "id"),
    ForeignKey("gs_customer_notes", "branch_id", "gs_branches", "branch_id"),
    ForeignKey(
        "fct_transactions", "erp_customer_id", "dim_customer_unified", "erp_customer_id"
    ),
    ForeignKey(
        "fct_support_cases", "sf_contact_id", "dim_customer_unified", "sf_contact_id"
    ),
)


def check_foreign_keys(
    warehouse: Warehouse, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows and distinct values with no matching parent row, ignoring nulls.

    Child and parent keys are unioned and aggregated instead of joined, so hot keys are partially
    aggregated before the shuffle and duplicate parent keys cause no fan-out.
    """

    def select_key_values(
        key_id: int, table: str, column: str, is_child: bool
    ) -> DataFrame:
        df = warehouse.raw[table] if table in RAW_TABLES else warehouse[table]
        return df.where(f"{column} IS NOT NULL").selectExpr(
            f"{key_id} AS key_id", f"{column} AS value", f"{is_child} AS is_child"
        )

    child_dfs = (
        select_key_values(i, key.child_table, key.child_column, True)
        for i, key in enumerate(keys)
    )
    parent_dfs = (
        select_key_values(i, key.parent_table, key.parent_column, False)
        for i, key in enumerate(keys)
    )
    value_counts_df = (
        union_all([*child_dfs, *parent_dfs])
        .groupBy("key_id", "value")
        .agg(
            *aliased_columns(
                children="count_if(is_child)", orphaned="bool_and(is_child)"
            )
        )
    )
    count_exprs = {
        "checked_rows": "sum(children)",
        "orphan_rows": "sum(if(orphaned, children, 0))",
        "orphan_values": "count_if(orphaned)",
    }
    totals_df = value_counts_df.groupBy("key_id").agg(*aliased_columns(**count_exprs))
    key_definitions = ({"key_id": i, **key._asdict()} for i, key in enumerate(keys))
    return (
        create_literal_df(totals_df.sparkSession, key_definitions)
        .join(totals_df, "key_id", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "child_table",
            "child_column",
            "parent_table",
            *count_exprs,
            "if(orphan_rows = 0, 'pass', 'fail') AS status",
        )
    )
