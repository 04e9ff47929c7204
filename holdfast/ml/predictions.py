"""Build the predictions table and the retention worklist from churn probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import (
    Bands,
    aliased_exprs,
    with_columns,
    flag,
    literals,
    lookup,
)
from holdfast.ml.labels import with_rule_label
from holdfast.warehouse.models import Warehouse
from holdfast.warehouse.risk import priority_score

PREDICTS_CHURN = "churn_probability > 0.5"
RISK_TIERS = Bands(">=", [(0.7, "Critical"), (0.5, "High"), (0.3, "Medium")], "Low")

PREDICTION_COLUMNS = (
    "unified_customer_id",
    "erp_customer_id",
    "email",
    "churn_prediction",
    "churn_probability",
    "rule_based_risk_score",
    "engagement_health_score",
    "ml_risk_tier",
)
# Feature table columns needed to build a prediction, in addition to the probability.
CUSTOMER_COLUMNS = (
    "unified_customer_id",
    "erp_customer_id",
    "email",
    "churn_risk_score",
    "engagement_health_score",
)

# Recommended retention action for each risk tier included in the worklist.
TIER_ACTIONS = {
    "Critical": "Immediate outreach required - assign senior RM",
    "High": "Schedule retention call within 48 hours",
    "Medium": "Include in proactive engagement campaign",
}
WORKLIST_VIEW = "high_risk_ml_customers"
CONTACT_COLUMNS = ("customer_name", "phone", "territory", "customer_group")
WORKLIST_FILTER = f"ml_risk_tier IN ({literals(TIER_ACTIONS)})"
WORKLIST_COLUMNS = (
    "unified_customer_id",
    "erp_customer_id",
    "email",
    *CONTACT_COLUMNS,
    "churn_probability",
    "ml_risk_tier",
    "rule_based_risk_score",
    "engagement_health_score",
    *aliased_exprs(
        recommended_action=lookup("ml_risk_tier", TIER_ACTIONS),
        priority_score=priority_score(
            "60 * churn_probability", "ifnull(total_transaction_amount, 0)"
        ),
    ),
)


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the remaining ``PREDICTION_COLUMNS`` to feature rows that have a ``churn_probability``."""
    return with_columns(
        scored_df,
        churn_prediction=flag(PREDICTS_CHURN),
        rule_based_risk_score="churn_risk_score",
        ml_risk_tier=RISK_TIERS.label("churn_probability"),
    )


def predict_with_rules(features_df: DataFrame) -> DataFrame:
    """Predict churn from the behaviour rules alone, as a baseline until a model has been trained."""
    return with_prediction(with_rule_label(features_df))


def load_predictions_or_baseline(
    spark: SparkSession, predictions_dir: str | None, warehouse: Warehouse
) -> DataFrame:
    """Read predictions from ``predictions_dir`` if given, otherwise fall back to :func:`predict_with_rules`."""
    if predictions_dir:
        return spark.read.parquet(predictions_dir)
    return predict_with_rules(warehouse.customer_features)


def publish_worklist(predictions_df: DataFrame) -> DataFrame:
    """Create or replace the worklist temp view from predictions that include customer 360 columns."""
    worklist_df = predictions_df.where(WORKLIST_FILTER).selectExpr(*WORKLIST_COLUMNS)
    worklist_df.createOrReplaceTempView(WORKLIST_VIEW)
    return worklist_df


def worklist_sql(predictions_table: str, customer_360_table: str) -> str:
    """Build the worklist query over two stored tables, for use in a persistent view."""
    customer_columns = ", ".join(
        ("unified_customer_id", *CONTACT_COLUMNS, "total_transaction_amount")
    )
    return (
        f"SELECT {', '.join(WORKLIST_COLUMNS)} FROM {predictions_table} "
        f"LEFT JOIN (SELECT {customer_columns} FROM {customer_360_table}) USING (unified_customer_id) "
        f"WHERE {WORKLIST_FILTER}"
    )
