"""Roll up customer counts, risk and value through the territory hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_columns
from holdfast.operators.graphs import ancestor_closure
from holdfast.warehouse.rules import HIGH_RISK_SCORE


def roll_up(territories: DataFrame, scored_customers: DataFrame) -> DataFrame:
    """Return totals for each raw territory, including its descendants at any depth.

    Customers are pre-aggregated per territory, so only those totals are joined to the closure table.
    """
    closure = ancestor_closure(
        territories.selectExpr("name AS node", "parent_territory AS parent")
    )
    direct_totals = scored_customers.groupBy(*aliased_columns(node="territory")).agg(
        *aliased_columns(
            customers="count(*)",
            high_risk=f"count_if(churn_risk_score >= {HIGH_RISK_SCORE})",
            value="sum(total_transaction_amount)",
            risk="sum(churn_risk_score)",
        )
    )
    measures = {
        "descendant_count": "count(*) - 1",
        "direct_customers": "coalesce(sum(customers) FILTER (WHERE node = ancestor), 0)",
        "customer_count": "coalesce(sum(customers), 0)",
        "high_risk_count": "coalesce(sum(high_risk), 0)",
        "total_value": "coalesce(sum(value), 0)",
        "avg_risk_score": "sum(risk) / sum(customers)",
    }
    subtrees = closure.join(direct_totals, "node", "left").groupBy(
        *aliased_columns(name="ancestor")
    )
    depths = closure.groupBy(*aliased_columns(name="node")).agg(
        *aliased_columns(depth="int(count(*) - 1)")
    )
    return (
        territories.join(depths, "name")
        .join(subtrees.agg(*aliased_columns(**measures)), "name")
        .selectExpr("name AS territory", "parent_territory", "depth", *measures)
    )
