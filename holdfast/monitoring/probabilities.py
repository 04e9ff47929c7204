"""The distribution of the predicted churn probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    literal,
    aliased_columns,
)
from holdfast.functions.numbers import percent, round_half_up
from holdfast.ml.predictions import PREDICTS_CHURN, RISK_TIERS
from holdfast.monitoring.agreement import RULE_LEVELS, with_risk_levels
from holdfast.operators import distribution as stats
from holdfast.operators.joins import salted_join
from holdfast.session import materialize

PERCENTILES = (25, 50, 75, 90, 95)


def compute_statistics(predictions: DataFrame) -> DataFrame:
    """Return one row with the predicted churn rate, exact percentiles and a linear fit on the rule score."""
    distribution_df = stats.compute_distribution(
        with_columns(
            predictions,
            value="churn_probability",
            score="double(rule_based_risk_score)",
        ),
        [],
        churners=f"count_if({PREDICTS_CHURN})",
        scores="sum(score)",
        squared_scores="sum(score * score)",
    )
    mean_score = "try_divide(sum(scores), sum(weight))"
    comoment = "sum(scores * (value - mass_total / weight_total))"
    slope = f"try_divide({comoment}, sum(squared_scores) - sum(scores) * {mean_score})"
    return distribution_df.selectExpr(
        *aliased_exprs(
            total_customers=stats.VALUE_COUNT,
            predicted_churners="coalesce(sum(churners), 0)",
            predicted_churn_rate="try_divide(sum(churners), sum(weight))",
            mean_prob=stats.MEAN,
            std_prob=stats.SAMPLE_STD,
            min_prob="min(value)",
            max_prob="max(value)",
            **{f"p{pct}": stats.percentile(pct / 100) for pct in PERCENTILES},
            trend_slope=slope,
            trend_intercept=f"{stats.MEAN} - {slope} * {mean_score}",
        )
    )


def compute_histogram(predictions: DataFrame, bins: int = 50) -> DataFrame:
    """Count customers in equal-width bins from the min to the max probability, including empty bins."""
    values_df = materialize(predictions.selectExpr("churn_probability AS value"))
    low, high = values_df.selectExpr("min(value)", "max(value)").first()
    n_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    def edge_sql(bin_idx: str) -> str:
        return f"({literal(low)} + ({bin_idx}) * {literal(high - low)} / {bins})"

    # Floating-point division can be off by one bin for values on an edge, so correct against the edges.
    estimated_df = with_columns(
        values_df,
        guess=f"floor((value - {literal(low)}) / {literal(high - low)} * {bins})",
    )
    bin_sql = f"guess + int(value >= {edge_sql('guess + 1')}) - int(value < {edge_sql('guess')})"
    counts_df = estimated_df.groupBy(
        *aliased_columns(id=f"least({bin_sql}, {bins - 1})")
    ).count()
    return (
        values_df.sparkSession.range(0, n_output_bins, 1, 1)
        .join(counts_df, "id", "left")
        .selectExpr(
            "int(id) AS bin",
            *aliased_exprs(
                bin_low=edge_sql("id"),
                bin_high=edge_sql("id + 1"),
                customer_count="coalesce(count, 0)",
            ),
        )
    )


def compute_cdf(predictions: DataFrame) -> DataFrame:
    """Return each customer with the count and share of customers at or below their probability."""
    values_df = materialize(
        predictions.selectExpr("unified_customer_id", "churn_probability AS value")
    )
    return salted_join(
        values_df,
        stats.compute_distribution(values_df, []),
        ["value"],
        "unified_customer_id",
    ).selectExpr(
        "unified_customer_id",
        "value AS churn_probability",
        "weight_so_far AS customers_at_or_below",
        "weight_so_far / weight_total AS cumulative_share",
    )


def summarize_tiers(predictions: DataFrame) -> DataFrame:
    """Aggregate customer counts, probabilities, scores and the rule-level breakdown by risk tier."""

    def rule_level_pct_sql(level: str) -> str:
        return f"round({percent(f'count_if(rule_tier = {literal(level)})', 'count(*)')}, 1)"

    agg_exprs = {
        **{
            f"{agg}_prob": round_half_up(f"{agg}(churn_probability)", 4)
            for agg in ("avg", "min", "max")
        },
        "avg_rule_score": "round(avg(rule_based_risk_score), 1)",
        "avg_engagement": "round(avg(engagement_health_score), 1)",
        **{
            f"pct_rule_{level.lower()}_risk": rule_level_pct_sql(level)
            for level in RULE_LEVELS.labels
        },
    }
    by_tier = with_risk_levels(predictions).groupBy(
        "ml_risk_tier",
        *aliased_columns(tier_order=RISK_TIERS.position("churn_probability")),
    )
    return by_tier.agg(
        *aliased_columns(customer_count="count(*)", **agg_exprs)
    ).selectExpr(
        "ml_risk_tier",
        "tier_order",
        "customer_count",
        f"round({percent('customer_count', 'sum(customer_count) OVER ()')}, 1) AS customer_pct",
        *agg_exprs,
    )
