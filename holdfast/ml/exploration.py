"""Feature profiling: summary statistics, quantiles, histograms, box plots and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, literals, aliased_columns
from holdfast.functions.numbers import TOLERANCE, percent
from holdfast.ml.features import IQR_MULTIPLIER
from holdfast.operators import distribution as stats
from holdfast.operators.correlation import pairwise_correlations
from holdfast.operators.sets import create_literal_df
from holdfast.session import materialize

KEY_FEATURES = (
    "tenure_days",
    "total_transactions",
    "days_since_last_transaction",
    "total_support_cases",
    "total_digital_sessions",
    "engagement_health_score",
    "churn_risk_score",
)
HISTOGRAM_FEATURES = (*KEY_FEATURES, "transactions_last_30d", "sessions_last_30d")
BOXPLOT_FEATURES = (*KEY_FEATURES, "avg_resolution_days")

PERCENTILES = (25, 50, 75, 90, 95)
# The sketch's rank error is 1 / SKETCH_ACCURACY, a quarter of the 0.1% guaranteed to callers.
SKETCH_ACCURACY = 4000


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")]


def _reindex_by_feature(feature_names: Sequence[str], stats_df: DataFrame) -> DataFrame:
    features = create_literal_df(
        stats_df.sparkSession, ({"feature": name} for name in feature_names)
    )
    return features.join(stats_df, "feature", "left")


def summary(features: DataFrame) -> DataFrame:
    """Compute missing counts, mean, standard deviation, range and exact quartiles per numeric column."""
    numeric_columns = get_numeric_columns(features)
    distribution = stats.compute_distribution(
        stats.melt(features, [], numeric_columns), ["feature"]
    )
    stats_df = distribution.groupBy("feature").agg(
        *aliased_columns(
            value_count=stats.VALUE_COUNT,
            missing_count=stats.MISSING_COUNT,
            missing_pct=percent(stats.MISSING_COUNT, "sum(row_count)"),
            mean=stats.MEAN,
            std=stats.SAMPLE_STD,
            min_value="min(value)",
            p25=stats.percentile(0.25),
            median=stats.percentile(0.5),
            p75=stats.percentile(0.75),
            max_value="max(value)",
        )
    )
    return _reindex_by_feature(numeric_columns, stats_df).fillna(
        0, ["value_count", "missing_count"]
    )


def approximate_quantiles(features: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of every numeric column in one pass, within a rank error of 0.1%."""
    numeric_columns = get_numeric_columns(features)
    fractions = literals(percentile / 100 for percentile in PERCENTILES)
    quantiles_expr = f"approx_percentile(value, array({fractions}), {SKETCH_ACCURACY})"
    by_feature = stats.melt(features, [], numeric_columns).groupBy("feature")
    stats_df = by_feature.agg(
        *aliased_columns(value_count="count(value)", estimates=quantiles_expr)
    )
    return (
        _reindex_by_feature(numeric_columns, stats_df)
        .selectExpr(
            "*", f"posexplode(array({literals(PERCENTILES)})) AS (place, percentile)"
        )
        .selectExpr(
            "feature",
            "percentile",
            "coalesce(value_count, 0) AS value_count",
            "estimates[place] AS estimate",
        )
    )


def histograms(labelled: DataFrame, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms per label, using the same bins for both labels."""
    values = stats.melt(labelled, ["churn_label"], HISTOGRAM_FEATURES).dropna()
    counts = materialize(values.groupBy("feature", "churn_label", "value").count())
    ranges = counts.groupBy("feature").agg(
        *aliased_columns(low="min(value)", span="max(value) - min(value)")
    )
    binned = with_columns(
        counts.join(ranges, "feature"),
        bin=f"int(if(span = 0, 0, least(floor({bins} * (value - low) / span), {bins - 1})))",
    )
    edges = aliased_columns(
        bin_low=f"low + bin * span / {bins}",
        bin_high=f"low + (bin + 1) * span / {bins}",
    )
    return binned.groupBy("feature", "churn_label", "bin", *edges).agg(
        *aliased_columns(customer_count="sum(count)")
    )


def compute_boxplot_stats(labelled: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and label."""
    keys = ["feature", "churn_label"]
    distribution = stats.compute_distribution(
        stats.melt(labelled, ["churn_label"], BOXPLOT_FEATURES).dropna(), keys
    )
    fence_margin = f"({IQR_MULTIPLIER}D * (q3 - q1) + {TOLERANCE})"
    is_inlier = f"value BETWEEN q1 - {fence_margin} AND q3 + {fence_margin}"
    return (
        distribution.join(stats.compute_quartiles(distribution, keys), keys)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                value_count=stats.VALUE_COUNT,
                **{name: f"min({name})" for name in ("q1", "median", "q3")},
                whisker_low=f"min(if({is_inlier}, value, NULL))",
                whisker_high=f"max(if({is_inlier}, value, NULL))",
                outlier_count=f"sum(if({is_inlier}, 0, weight))",
            )
        )
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, over rows where both are non-null."""
    pairs = pairwise_correlations(df, sorted(get_numeric_columns(df)))
    return pairs.withColumnsRenamed({"column_a": "feature_a", "column_b": "feature_b"})
