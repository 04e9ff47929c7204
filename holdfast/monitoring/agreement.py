"""Agreement between model-based and rule-based risk levels."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.expressions import Bands, explode_rows, with_columns, literal
from holdfast.warehouse.rules import AT_RISK_SCORE, HIGH_RISK_SCORE

MODEL_LEVELS = Bands(">=", [(0.5, "High"), (0.3, "Medium")], "Low")
RULE_LEVELS = Bands(">=", [(HIGH_RISK_SCORE, "High"), (AT_RISK_SCORE, "Medium")], "Low")

AGREEMENT_COUNT = "count_if(rule_tier = ml_tier)"
AGREEMENT_RATE = f"try_divide({AGREEMENT_COUNT}, count(*))"


def with_risk_levels(predictions: DataFrame) -> DataFrame:
    """Add ``rule_tier`` and ``ml_tier``, both on the same three-level scale."""
    return with_columns(
        predictions,
        rule_tier=RULE_LEVELS.label("rule_based_risk_score"),
        ml_tier=MODEL_LEVELS.label("churn_probability"),
    )


def agreement_matrix(predictions: DataFrame) -> DataFrame:
    """Count customers for all nine combinations of rule and model risk level."""
    cells = (
        {
            "rule_tier": literal(rule_tier),
            "ml_tier": literal(ml_tier),
            "customer_count": f"count_if(rule_tier = {literal(rule_tier)} AND ml_tier = {literal(ml_tier)})",
            "agrees": literal(rule_tier == ml_tier),
            "agreement_rate": AGREEMENT_RATE,
        }
        for rule_tier, ml_tier in product(RULE_LEVELS.labels, MODEL_LEVELS.labels)
    )
    return with_risk_levels(predictions).selectExpr(explode_rows(cells))


def get_top_disagreements(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the customers with mismatched levels and the largest gap between probability and rule score."""
    mismatched_df = with_risk_levels(predictions).where("rule_tier <> ml_tier")
    gaps_df = mismatched_df.selectExpr(
        "unified_customer_id",
        "rule_based_risk_score",
        "rule_tier",
        "churn_probability",
        "ml_tier",
        "abs(churn_probability - rule_based_risk_score / 100) AS gap",
    )
    return gaps_df.orderBy(desc("gap"), "unified_customer_id").limit(limit)
