"""Monitoring reports, alert thresholds and report history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.expressions import (
    Bands,
    aliased_exprs,
    explode_rows,
    with_columns,
    literal,
    aliased_columns,
)
from holdfast.ml.predictions import RISK_TIERS
from holdfast.monitoring.agreement import AGREEMENT_COUNT, with_risk_levels
from holdfast.operators import distribution as stats
from holdfast.sources.lake import Lake

log = logging.getLogger(__name__)

HISTORY_TABLE = ("ml", "model_monitoring_history")
DRIFT_THRESHOLD = 0.60


class Metric(NamedTuple):
    """A monitored metric: its SQL over a report, breach comparison, thresholds and recommended action."""

    sql: str
    comparison: str
    limits: dict[str, float]
    advice: str


def _fraction_sql(count_sql: str) -> str:
    return f"try_divide({count_sql}, total_customers_scored)"


METRICS = {
    "critical_risk_pct": Metric(
        _fraction_sql("critical_risk_count"),
        ">",
        {"ALERT": 0.15, "RECOMMENDATION": 0.10},
        "Have relationship managers call the critical tier today.",
    ),
    "high_risk_pct": Metric(
        _fraction_sql("high_risk_count"),
        ">",
        {"ALERT": 0.25},
        "Plan retention calls for the high tier and look for a common cause.",
    ),
    "at_risk_pct": Metric(
        _fraction_sql("critical_risk_count + high_risk_count + medium_risk_count"),
        ">",
        {"WARNING": 0.50, "RECOMMENDATION": 0.40},
        "Check that the retention team can cope with the length of the worklist.",
    ),
    "mean_churn_probability": Metric(
        "if(total_customers_scored > 0, mean_churn_probability, NULL)",
        ">",
        {"WARNING": 0.50, "RECOMMENDATION": 0.40},
        "Risk is high across the board; start a broad engagement campaign.",
    ),
    "ml_rule_agreement_rate": Metric(
        "ml_rule_agreement_rate",
        "<",
        {"ALERT": DRIFT_THRESHOLD, "RECOMMENDATION": 0.70},
        "Model and rules have drifted apart; review the disagreements and retrain.",
    ),
}

TIER_COUNTS = {f"{tier.lower()}_risk_count": tier for tier in RISK_TIERS.labels}
TREND_STATES = {
    "high_risk_state": (
        "high_risk_pct",
        Bands(">=", [(0.30, "CRITICAL"), (0.20, "WARNING")], "OK"),
    ),
    "probability_state": (
        "mean_churn_probability",
        Bands(">=", [(0.5, "CRITICAL"), (0.4, "WARNING")], "OK"),
    ),
    "agreement_state": (
        "ml_rule_agreement_rate",
        Bands("<", [(DRIFT_THRESHOLD, "CRITICAL"), (0.70, "WARNING")], "OK"),
    ),
}


def report(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute probability statistics, tier counts and model-rule agreement, overall or by ``keys``."""
    values_df = with_columns(with_risk_levels(predictions), value="churn_probability")
    stat_exprs = {
        "mean": stats.MEAN,
        "std": stats.SAMPLE_STD,
        "median": stats.percentile(0.5),
        "p90": stats.percentile(0.9),
    }
    tier_count_exprs = {
        name: f"sum(weight) FILTER (WHERE {RISK_TIERS.holds('value', tier)})"
        for name, tier in TIER_COUNTS.items()
    }
    agg_exprs = {
        f"{name}_churn_probability": sql for name, sql in stat_exprs.items()
    } | tier_count_exprs
    return (
        stats.compute_distribution(values_df, keys, agreeing=AGREEMENT_COUNT)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                total_customers_scored=stats.VALUE_COUNT,
                **{name: f"coalesce({sql}, 0)" for name, sql in agg_exprs.items()},
                ml_rule_agreement_rate="try_divide(sum(agreeing), sum(row_count))",
            )
        )
    )


def check_thresholds(report_df: DataFrame) -> DataFrame:
    """Check a single report against every threshold in ``METRICS``, with advice for each breach."""

    def build_check(name: str, level: str) -> dict[str, str]:
        metric = METRICS[name]
        threshold = literal(metric.limits[level])
        fired = f"coalesce({metric.sql} {metric.comparison} {threshold}, false)"
        return {
            "level": literal(level),
            "metric": literal(name),
            "metric_value": metric.sql,
            "threshold": threshold,
            "fired": fired,
            "message": f"if({fired}, {literal(metric.advice)}, NULL)",
        }

    checks = (
        build_check(name, level)
        for name, metric in METRICS.items()
        for level in metric.limits
    )
    return report_df.selectExpr(explode_rows(checks))


def record(reports_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert reports into the history table by ``report_date`` and return the full history."""
    return lake.replace_dates(*HISTORY_TABLE, reports_df, "report_date")


def monitor(predictions: DataFrame, lake: Lake, report_date: date) -> DataFrame:
    """Save the report for a predictions table, log any threshold breaches and return the report."""
    report_df = report(predictions).selectExpr(
        f"{literal(report_date)} AS report_date", "*"
    )
    stored_df = record(report_df, lake).where(f"report_date = {literal(report_date)}")
    for row in check_thresholds(stored_df).where("fired").collect():
        details = row.level, row.metric, row.metric_value, row.threshold, row.message
        log.warning("%s: %s is %.3f against a limit of %.2f. %s", *details)
    return stored_df


def trend(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest reports with their deltas and alert states. ``history`` has at most one row per day."""

    def delta_sql(column: str) -> str:
        return f"{column} - lag({column}) OVER (ORDER BY report_date)"

    state_exprs = {
        name: bands.label(METRICS[metric].sql)
        for name, (metric, bands) in TREND_STATES.items()
    }
    trend_df = history.selectExpr(
        "report_date",
        "total_customers_scored",
        "mean_churn_probability",
        *TIER_COUNTS,
        "ml_rule_agreement_rate",
        *aliased_exprs(
            mean_probability_change=delta_sql("mean_churn_probability"),
            agreement_change=delta_sql("ml_rule_agreement_rate"),
            **state_exprs,
        ),
    )
    return trend_df.orderBy(desc("report_date")).limit(limit)
