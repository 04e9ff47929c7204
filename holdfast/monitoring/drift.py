"""Feature drift detection, and retraining when model-rule agreement drops."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    explode_rows,
    with_columns,
    literal,
    lookup,
    aliased_columns,
)
from holdfast.ml.dataset import Dataset
from holdfast.ml.exploration import KEY_FEATURES
from holdfast.ml.labels import with_split
from holdfast.ml.model import ModelStore
from holdfast.ml.scoring import fit_forest
from holdfast.monitoring.agreement import AGREEMENT_RATE, with_risk_levels
from holdfast.monitoring.reports import DRIFT_THRESHOLD
from holdfast.operators import distribution as stats
from holdfast.operators.ordered import with_running_totals
from holdfast.sources.lake import Lake

RETRAINING_DECISIONS_TABLE = ("ml", "retraining_decisions")


def compute_feature_drift(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute statistics of the key features for each date, and their drift from the previous date.

    ``max_cdf_gap`` is the exact Kolmogorov-Smirnov distance. Each date's value counts are also
    emitted under the next date, so one running total yields both cumulative distributions.
    """
    keys = ["as_of_date", "feature"]
    counts_df = (
        stats.melt(history, ["as_of_date"], KEY_FEATURES)
        .dropna()
        .groupBy(*keys, "value")
        .count()
    )
    next_date_sql = lookup("as_of_date", dict(pairwise([*sorted(dates), None])))
    row_exprs = [
        {"as_of_date": "as_of_date", "weight": "count", "former": "0L"},
        {"as_of_date": f"date({next_date_sql})", "weight": "0L", "former": "count"},
    ]
    sums = {
        "weight": "sum(weight)",
        "mass": "value * sum(weight)",
        "former": "sum(former)",
        "former_mass": "value * sum(former)",
    }
    paired_df = counts_df.selectExpr("feature", "value", explode_rows(row_exprs)).where(
        "as_of_date IS NOT NULL"
    )
    cumulative_df = with_running_totals(
        paired_df.groupBy(*keys, "value").agg(*aliased_columns(**sums)),
        keys,
        ["value"],
        *sums,
    )
    # Values seen only on the previous date count towards the KS distance, but not this date's statistics.
    current_df = with_columns(
        cumulative_df.where("weight_total > 0"), value="if(weight > 0, value, NULL)"
    )
    return current_df.groupBy(*keys).agg(
        *aliased_columns(
            value_count=stats.VALUE_COUNT,
            mean=stats.MEAN,
            std=stats.SAMPLE_STD,
            min_value="min(value)",
            max_value="max(value)",
            median=stats.percentile(0.5),
            mean_change=f"{stats.MEAN} - try_divide(sum(former_mass), sum(former))",
            max_cdf_gap="max(abs(weight_so_far / weight_total - try_divide(former_so_far, former_total)))",
        )
    )


def retrain_on_drift(
    scored_df: DataFrame,
    store: ModelStore,
    lake: Lake,
    as_of: date,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Fit and save a new forest if the model-rule agreement rate is below ``threshold``.

    ``scored_df`` holds the model inputs and current predictions for all customers. The decision is
    recorded either way. Returns each customer's old and new probability.
    """
    agreement_rate = with_risk_levels(scored_df).selectExpr(AGREEMENT_RATE).first()[0]
    should_retrain = agreement_rate is not None and agreement_rate < threshold
    customers_df = with_columns(scored_df, old_probability="churn_probability")
    passthrough_cols = "unified_customer_id", "churn_label", "old_probability"
    if should_retrain:
        dataset = Dataset.prepare(scored_df)
        model = fit_forest(dataset)
        store.save(model)
        customers_df = model.with_probability(customers_df, keep=passthrough_cols)
        splits_df = dataset.rows
    else:
        splits_df = with_split(
            scored_df.select("unified_customer_id", "churn_label").dropna()
        )

    decision_exprs = aliased_exprs(
        agreement_rate=f"double({literal(agreement_rate)})",
        retrained=literal(should_retrain),
    )
    decision_df = lake.spark.range(0, 1, 1, 1).selectExpr(
        f"{literal(as_of)} AS decided_on", *decision_exprs
    )
    lake.replace_dates(*RETRAINING_DECISIONS_TABLE, decision_df, "decided_on")
    splits_df = splits_df.select("unified_customer_id", "split")
    return customers_df.join(splits_df, "unified_customer_id", "left").selectExpr(
        "unified_customer_id",
        "churn_label",
        "split",
        "old_probability",
        "churn_probability AS new_probability",
        *decision_exprs,
    )
