"""Measure how much data links to a unified customer, and recover orphaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    explode_rows,
    literal,
    aliased_columns,
)
from holdfast.functions.numbers import percent
from holdfast.operators.sets import union_all
from holdfast.warehouse.customers import APP, CORE_BANKING, CRM
from holdfast.warehouse.models import Warehouse

FACTS = ("fct_transactions", "fct_support_cases", "fct_digital_engagement")
SUBJECTS = (CORE_BANKING, CRM, APP, *FACTS)


def compute_link_coverage(warehouse: Warehouse) -> DataFrame:
    """Count linked and orphaned rows for each source system's identifiers and each fact table."""

    def tag_with_subject(df: DataFrame, subject: str) -> DataFrame:
        return df.selectExpr(f"{subject} AS subject", "unified_customer_id")

    tagged = union_all(
        [
            tag_with_subject(warehouse.master_records, "'customer'"),
            tag_with_subject(warehouse.bridge_customer_ids, "source_system"),
            *(tag_with_subject(warehouse[fact], literal(fact)) for fact in FACTS),
        ]
    )
    counts_by_id = tagged.groupBy("unified_customer_id").agg(
        *aliased_columns(
            is_customer="bool_or(subject = 'customer')",
            **{
                subject: f"count_if(subject = {literal(subject)})"
                for subject in SUBJECTS
            },
        )
    )

    def build_coverage_row(subject: str) -> dict[str, str]:
        total = f"coalesce(sum({subject}), 0)"
        linked = f"coalesce(sum({subject}) FILTER (WHERE is_customer), 0)"
        return {
            "subject": literal(subject),
            "row_count": total,
            "linked_rows": linked,
            "orphan_rows": f"{total} - {linked}",
            "linked_customers": f"count_if(is_customer AND {subject} > 0)",
            "linked_pct": percent(linked, total),
        }

    return counts_by_id.selectExpr(
        explode_rows(build_coverage_row(subject) for subject in SUBJECTS)
    )


def compute_totals_via_bridge(warehouse: Warehouse) -> DataFrame:
    """Aggregate each customer's transactions and cases over all their records, including non-primary ones.

    The ``recovered_`` columns hold the portion that the fact tables do not link to a customer.
    """
    join_keys = ["source_system", "source_customer_id"]

    def select_measures(
        df: DataFrame, system: str, id_col: str, **values: str
    ) -> DataFrame:
        values = {"items": "1", "amount": "double(NULL)", "leads": "false", **values}
        return df.selectExpr(
            *aliased_exprs(
                source_system=literal(system), source_customer_id=id_col, **values
            )
        )

    # Flag primary records in the union instead of joining on the unified id. This keeps every
    # join key unique, even when many records share one e-mail address.
    customers = warehouse.contacted_customers
    record_measures = union_all(
        [
            select_measures(
                warehouse.transactions,
                CORE_BANKING,
                "erp_customer_id",
                amount="transaction_amount",
            ),
            select_measures(warehouse.support_cases, CRM, "sf_contact_id"),
            select_measures(
                warehouse.master_records,
                CORE_BANKING,
                "erp_customer_id",
                items="0",
                leads="true",
            ),
            select_measures(customers, CRM, "sf_contact_id", items="0", leads="true"),
        ]
    )
    record_measures = record_measures.groupBy(*join_keys).agg(
        *aliased_columns(
            items="sum(items)", amount="sum(amount)", leads="bool_or(leads)"
        )
    )

    def sum_for_system(column: str, system: str, condition: str = "true") -> str:
        predicate = f"source_system = {literal(system)} AND {condition}"
        return f"coalesce(sum({column}) FILTER (WHERE {predicate}), 0)"

    measures = {
        "total_transactions": sum_for_system("items", CORE_BANKING),
        "total_transaction_amount": sum_for_system("amount", CORE_BANKING),
        "total_support_cases": sum_for_system("items", CRM),
        "recovered_transactions": sum_for_system("items", CORE_BANKING, "NOT leads"),
        "recovered_amount": sum_for_system("amount", CORE_BANKING, "NOT leads"),
        "recovered_cases": sum_for_system("items", CRM, "NOT leads"),
    }
    bridge = warehouse.bridge_customer_ids.where(f"source_system <> {literal(APP)}")
    return (
        record_measures.join(bridge, join_keys)
        .groupBy("unified_customer_id")
        .agg(*aliased_columns(is_customer="bool_or(leads)", **measures))
        .where("is_customer")
        .drop("is_customer")
    )
