"""Recorded and rule-based churn labels, and the stratified train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    with_columns,
    case_when,
    flag,
    lookup,
    aliased_columns,
)
from holdfast.operators.ordered import with_running_totals
from holdfast.settings import SEED
from holdfast.warehouse.customers import master_records
from holdfast.warehouse.models import Warehouse

# The bank stores the relationship status in the customer's `website` field.
OUTCOME_LABELS = {"churned": 1, "active": 0, "at_risk": 0}
CHURN_LABEL = f"{lookup('website', OUTCOME_LABELS)} AS churn_label"

# Percentage points added to the churn probability. Only the first match in each list applies.
BEHAVIOUR_RULES = (
    [
        ("days_since_last_transaction > 90", 40),
        ("days_since_last_transaction > 60", 25),
        ("days_since_last_transaction > 30", 12),
    ],
    [("has_open_complaint = 1", 30)],
    [("has_high_priority_complaint = 1", 20)],
    [("total_support_cases > 3", 12)],
    [("is_digitally_active = 0 AND total_digital_sessions > 0", 25)],
    [("sessions_last_30d = 0 AND total_digital_sessions > 5", 18)],
    [("engagement_health_score < 30", 20), ("engagement_health_score < 50", 10)],
    [("tenure_days < 90", 12)],
    [("transactions_last_30d = 0 AND total_transactions > 0", 18)],
    [("churn_risk_score > 70", 15)],
)
MAX_RULE_POINTS = 95
NOISE = 0.08

TEST_FRACTION = 0.2
NUM_FOLDS = 5


def recorded_labels(warehouse: Warehouse) -> DataFrame:
    """Return ``churn_label`` for each customer whose master record has a recorded outcome."""
    customers_df = master_records(warehouse["stg_erp_customers"])
    return customers_df.selectExpr("unified_customer_id", CHURN_LABEL).where(
        "churn_label IS NOT NULL"
    )


def with_recorded_label(customers_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Left join ``churn_label`` on ``erp_customer_id``. The label is null if no outcome is recorded."""
    labels_df = warehouse["stg_erp_customers"].selectExpr(
        "customer_id AS erp_customer_id", CHURN_LABEL
    )
    return customers_df.join(labels_df, "erp_customer_id", "left")


def compute_class_balance(labels_df: DataFrame) -> DataFrame:
    """Compute the count, proportion and balanced class weight for each label."""
    total = "sum(customer_count) OVER ()"
    return with_columns(
        labels_df.groupBy("churn_label").agg(
            *aliased_columns(customer_count="count(*)")
        ),
        share=f"customer_count / {total}",
        class_weight=f"{total} / (2 * customer_count)",
    )


def with_rule_label(features_df: DataFrame) -> DataFrame:
    """Add ``rule_probability``, a noisy ``churn_probability`` and a ``rule_label`` sampled from it.

    Random values are derived from the customer's MD5 id, so they are deterministic across runs and clusters.
    """

    def build_uniform_sql(position: int) -> str:
        return f"(double(conv(substr(unified_customer_id, {position}, 8), 16, 10)) / {16**8 - 1})"

    points = " + ".join(case_when(rule, 0) for rule in BEHAVIOUR_RULES)
    scored_df = with_columns(
        features_df, rule_probability=f"least({points}, {MAX_RULE_POINTS}) / 100"
    )
    noisy_probability = (
        f"rule_probability + {2 * NOISE}D * {build_uniform_sql(1)} - {NOISE}D"
    )
    noisy_df = with_columns(
        scored_df, churn_probability=f"least(greatest({noisy_probability}, 0), 1)"
    )
    return with_columns(
        noisy_df, rule_label=flag(f"{build_uniform_sql(9)} < churn_probability")
    )


def with_split(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a stratified ``split`` ('train' or 'test') and, for training rows, a 1-based ``fold``.

    Within each label, customers are ranked by a hash of their id and assigned by rank. Unlike
    random sampling, this keeps the proportions exact to within one customer.
    """
    hashed_df = with_columns(
        labelled_df, lot=f"xxhash64({seed}, unified_customer_id)", seen="1"
    )
    ranked_df = with_running_totals(
        hashed_df, ["churn_label"], ["lot", "unified_customer_id"], "seen"
    )
    is_test = f"seen_so_far <= round({TEST_FRACTION} * seen_total)"
    return ranked_df.selectExpr(
        *labelled_df.columns,
        f"if({is_test}, 'test', 'train') AS split",
        f"if({is_test}, NULL, int(seen_so_far % {NUM_FOLDS}) + 1) AS fold",
    )
