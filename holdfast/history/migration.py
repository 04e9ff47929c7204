"""Customer migration between risk segments over time.

Transition counts reveal offsetting moves to higher and lower risk that leave segment sizes unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, literal, aliased_columns
from holdfast.history.point_in_time import score_customers_as_of
from holdfast.warehouse.models import Warehouse

NEW_CUSTOMER = "New customer"


def compute_segment_migration(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Aggregate customer count and value by previous and current segment for each date after the first."""
    # A customer has one row per date, and those rows are already partitioned by person key.
    previous_segment = (
        "lag(risk_segment) OVER (PARTITION BY person_key ORDER BY as_of_date)"
    )
    customers = with_columns(
        score_customers_as_of(warehouse, dates),
        from_segment=f"coalesce({previous_segment}, {literal(NEW_CUSTOMER)})",
        to_segment="risk_segment",
    )
    transitions = (
        customers.where(f"as_of_date > {literal(min(dates))}")
        .groupBy("as_of_date", "from_segment", "to_segment")
        .agg(
            *aliased_columns(
                customer_count="count(*)", total_value="sum(total_transaction_amount)"
            )
        )
    )
    from_segment_total = (
        "sum(customer_count) OVER (PARTITION BY as_of_date, from_segment)"
    )
    return with_columns(
        transitions, share_of_from_segment=f"customer_count / {from_segment_total}"
    )
