"""Feature engineering and preprocessing for the churn model.

Training and scoring share this code and the fitted parameters, so both see the same inputs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    explode_rows,
    with_columns,
    flag,
    literal,
    literals,
    aliased_columns,
)
from holdfast.functions.numbers import TOLERANCE, finite_or_null
from holdfast.operators.distribution import (
    compute_distribution,
    melt,
    compute_quartiles,
)
from holdfast.operators.ordered import with_running_totals
from holdfast.warehouse.profile import with_tenure
from holdfast.warehouse.rules import REGIONS, TENURE_SEGMENTS

ENGINEERED_FEATURES = {
    "inactivity_complaint_risk": "inactivity_risk_score * has_open_complaint",
    "tenure_engagement_ratio": "try_divide(tenure_days, engagement_health_score + 1)",
    "digital_transaction_ratio": "try_divide(total_digital_sessions, total_transactions + 1)",
    "recent_activity_score": "2 * transactions_last_30d + sessions_last_30d",
    "avg_sessions_per_month": "try_divide(30 * total_digital_sessions, tenure_days + 30)",
    "avg_transactions_per_month": "try_divide(30 * total_transactions, tenure_days + 30)",
    "combined_risk": "tenure_risk_score + inactivity_risk_score + 30 * has_open_complaint "
    "+ 20 * has_high_priority_complaint",
    "engagement_decline": flag("total_digital_sessions > 5 AND sessions_last_30d = 0"),
    "transaction_decline": flag("total_transactions > 3 AND transactions_last_30d = 0"),
    "high_inactivity": flag("days_since_last_transaction > 60"),
    "complaint_severity": "total_support_cases + 5 * has_open_complaint "
    "+ 10 * has_high_priority_complaint",
    "overall_risk_flag": flag(
        "churn_risk_score > 60 OR engagement_health_score < 40 OR days_since_last_transaction > 60"
    ),
}

# Model inputs read directly from the feature table. They precede the engineered features.
TABLE_INPUTS = (
    "gender_encoded",
    "customer_type_encoded",
    "region_encoded",
    "tenure_days",
    "tenure_risk_score",
    "total_transactions",
    "transaction_frequency",
    "transactions_last_30d",
    "days_since_last_transaction",
    "inactivity_risk_score",
    "total_support_cases",
    "complaint_rate",
    "has_open_complaint",
    "has_high_priority_complaint",
    "avg_resolution_days",
    "total_digital_sessions",
    "app_usage_frequency",
    "is_digitally_active",
    "sessions_last_30d",
    "days_since_last_engagement",
    "has_rm_attention",
    "engagement_health_score",
    "churn_risk_score",
)
MODEL_INPUTS = (*TABLE_INPUTS, *ENGINEERED_FEATURES)

# The long-tailed inputs, whose outliers are capped.
CAPPED_INPUTS = (
    "tenure_days",
    "total_transactions",
    "days_since_last_transaction",
    "total_support_cases",
    "total_digital_sessions",
    "avg_resolution_days",
    "tenure_engagement_ratio",
    "digital_transaction_ratio",
)
IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.5, 0.75)

# Two fitted values per input: (lower fence, upper fence) or (median, IQR).
FittedParams = Mapping[str, Sequence[float]]


def with_engineered_features(features_df: DataFrame) -> DataFrame:
    """Add the twelve interaction and decline features to rows of the feature table."""
    return with_columns(features_df, **ENGINEERED_FEATURES)


def one_hot_encode_buckets(customers_df: DataFrame) -> DataFrame:
    """One-hot encode each customer's region and tenure bucket for linear models."""
    regions = {
        f"geo_{name}": f"territory IN ({literals(territories)})"
        for name, territories in REGIONS.items()
    }
    segments = {
        f"tenure_{segment.lower().replace('-', '_')}": f"tenure_segment = {literal(segment)}"
        for segment in TENURE_SEGMENTS.labels
    }
    buckets = {"is_new_customer": "tenure_months <= 2", **regions, **segments}
    flag_exprs = (f"{flag(condition)} AS {name}" for name, condition in buckets.items())
    return with_tenure(customers_df).selectExpr("unified_customer_id", *flag_exprs)


def _compute_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float, float]]:
    """Compute exact quartiles for each column in the order given, skipping columns with no values."""
    ranked_df = compute_distribution(melt(df, [], columns), ["feature"])
    quartiles = {
        name: tuple(values)
        for name, *values in compute_quartiles(ranked_df, ["feature"])
        .dropna()
        .collect()
    }
    return {name: quartiles[name] for name in columns if name in quartiles}


def fit_fences(df: DataFrame) -> FittedParams:
    """Compute Tukey's fences (lower and upper outlier bounds) for ``CAPPED_INPUTS``."""
    return {
        name: (q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))
        for name, (q1, _, q3) in _compute_quartiles(df, CAPPED_INPUTS).items()
    }


def _capped_value_sql(name: str, fences: FittedParams) -> str:
    if name not in fences:
        return f"double({name})"
    low, high = map(literal, fences[name])
    return f"CASE WHEN {name} < {low} THEN {low} WHEN {name} > {high} THEN {high} ELSE {name} END"


def _is_outlier_sql(name: str, fences: FittedParams) -> str:
    return f"abs({_capped_value_sql(name, fences)} - {name}) > {TOLERANCE}"


def cap_outliers(df: DataFrame, fences: FittedParams) -> DataFrame:
    """Cap outliers at their fences and add ``capped_count``, the number of values capped per row."""
    return with_columns(
        df,
        capped_count=" + ".join(
            flag(_is_outlier_sql(name, fences)) for name in CAPPED_INPUTS
        ),
        **{name: _capped_value_sql(name, fences) for name in CAPPED_INPUTS},
    )


def summarize_outliers(df: DataFrame, fences: FittedParams) -> DataFrame:
    """Return the fences and outlier count for each capped feature."""

    def build_summary_row(name: str) -> dict[str, str]:
        low, high = (
            f"double({literal(fence)})" for fence in fences.get(name, (None, None))
        )
        outlier_count = f"count_if({_is_outlier_sql(name, fences)})"
        return {
            "feature": literal(name),
            "low_fence": low,
            "high_fence": high,
            "capped_values": outlier_count,
        }

    return df.selectExpr(
        explode_rows(build_summary_row(name) for name in CAPPED_INPUTS)
    )


def fill_missing_values(df: DataFrame) -> DataFrame:
    """Cast every model input to double and replace null, NaN and infinite values with 0."""
    return with_columns(
        df,
        **{
            name: f"coalesce({finite_or_null(f'double({name})')}, 0)"
            for name in MODEL_INPUTS
        },
    )


def fit_scaling(imputed_df: DataFrame) -> FittedParams:
    """Compute the median and interquartile range (IQR) of every model input. An IQR of 0 becomes 1."""
    return RankedInputs.of(imputed_df).scaling({})


@dataclass(frozen=True)
class RankedInputs:
    """Order statistics that determine each model input's quartiles after capping and imputation.

    Capping preserves order, so values can be ranked before the fences are known. Imputation inserts a 0
    for each missing value, so the value at rank ``r`` becomes 0 clamped to the interval between the
    non-missing values at ranks ``r - missing_count`` and ``r``.
    """

    rows: DataFrame
    #: Per input, the row count and the interval bounds for the ranks on either side of each quartile.
    bounds: Mapping[str, tuple[int, Sequence[Sequence[float | None]]]]

    @classmethod
    def of(cls, df: DataFrame) -> RankedInputs:
        def value_at(rank: str) -> str:
            return f"min(if({rank} BETWEEN 0 AND weight_so_far - 1, value, NULL))"

        uncapped = {
            name: finite_or_null(f"double({name})")
            for name in MODEL_INPUTS
            if name not in CAPPED_INPUTS
        }
        counts = melt(with_columns(df, **uncapped), [], MODEL_INPUTS).groupBy(
            "feature", "value"
        )
        counts = counts.agg(*aliased_columns(seen="count(*)", weight="count(value)"))
        ranked_df = with_running_totals(
            counts, ["feature"], ["value"], "weight", "seen"
        )
        ranks = (
            f"{round_fn}({q}D * (seen_total - 1))"
            for q in QUARTILES
            for round_fn in ("floor", "ceil")
        )
        pairs = (
            f"array({value_at(f'{rank} - seen_total + weight_total')}, {value_at(rank)})"
            for rank in ranks
        )
        bounds_df = ranked_df.groupBy("feature").agg(
            *aliased_columns(size="sum(seen)", pairs=f"array({', '.join(pairs)})")
        )
        return cls(
            df, {row.feature: (row.size, row.pairs) for row in bounds_df.collect()}
        )

    def scaling(self, fences: FittedParams) -> FittedParams:
        """Return what :func:`fit_scaling` gives after :func:`cap_outliers` and :func:`fill_missing_values`."""
        if not all(math.isfinite(fence) for pair in fences.values() for fence in pair):
            # Capping at non-finite fences can introduce new missing values.
            return fit_scaling(fill_missing_values(cap_outliers(self.rows, fences)))

        def compute_median_and_iqr(name: str) -> tuple[float, float]:
            (row_count, pairs), (low, high) = self.bounds[name], fences.get(
                name, (-math.inf, math.inf)
            )

            def cap(value: float | None, default: float) -> float:
                return (
                    default
                    if value is None
                    else max(low, value if value <= high else high)
                )

            rank_values = [
                min(max(0.0, cap(lower, -math.inf)), cap(upper, math.inf))
                for lower, upper in pairs
            ]
            q1, median, q3 = (
                below + q * (row_count - 1) % 1 * (above - below)
                for q, (below, above) in zip(QUARTILES, batched(rank_values, 2))
            )
            return median, q3 - q1 or 1.0

        return {
            name: compute_median_and_iqr(name)
            for name in MODEL_INPUTS
            if name in self.bounds
        }


def scale_features(imputed_df: DataFrame, scaling: FittedParams) -> DataFrame:
    """Apply robust scaling: centre each input on its median and divide by its IQR."""
    scaled_exprs = {
        name: f"({name} - {literal(median)}) / {literal(iqr)}"
        for name, (median, iqr) in scaling.items()
    }
    return with_columns(imputed_df, **scaled_exprs)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted capping and scaling parameters that prepare features for a classifier."""

    fences: FittedParams
    scaling: FittedParams

    def vector(self) -> str:
        """Build a SQL array of the capped, imputed and scaled ``MODEL_INPUTS`` of an engineered row."""

        def build_feature_sql(name: str) -> str:
            median, iqr = map(literal, self.scaling[name])
            return f"(coalesce({finite_or_null(_capped_value_sql(name, self.fences))}, 0) - {median}) / {iqr}"

        return f"array({', '.join(map(build_feature_sql, MODEL_INPUTS))})"
