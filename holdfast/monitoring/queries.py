"""Monitoring queries over a directory of extracts or a data lake.

Predictions are loaded from ``predictions_dir``. If it is omitted, the queries fall back to the
rule-based predictions, which are the baseline for any model.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import literal
from holdfast.history.point_in_time import (
    build_feature_table_as_of,
    get_features_as_of,
    month_ends,
)
from holdfast.ml.dataset import build_model_inputs
from holdfast.ml.predictions import predict_with_rules, load_predictions_or_baseline
from holdfast.monitoring import agreement, drift, probabilities, reports
from holdfast.monitoring.runs import ScoringRuns
from holdfast.session import spill
from holdfast.settings import AS_OF
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse


def probability_stats(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return summary statistics of the probabilities and their trend line against the rule score."""
    return probabilities.compute_statistics(
        _load_predictions(spark, data_dir, predictions_dir, as_of)
    )


def probability_histogram(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return a 50-bin histogram of the churn probabilities."""
    return probabilities.compute_histogram(
        _load_predictions(spark, data_dir, predictions_dir, as_of)
    )


def probability_cdf(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the exact empirical CDF at each customer's churn probability."""
    return probabilities.compute_cdf(
        _load_predictions(spark, data_dir, predictions_dir, as_of)
    )


def scoring_tier_summary(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the customer count, probabilities and rule scores for each risk tier."""
    return probabilities.summarize_tiers(
        _load_predictions(spark, data_dir, predictions_dir, as_of)
    )


def agreement_matrix(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cross-tabulate rule and model risk levels.

    Also registers the top ten disagreements as the temp view ``disagreement_examples``.
    """
    predictions = _load_predictions(spark, data_dir, predictions_dir, as_of)
    agreement.get_top_disagreements(predictions).createOrReplaceTempView(
        "disagreement_examples"
    )
    return agreement.agreement_matrix(predictions)


def disagreement_examples(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the ten customers with the largest disagreement between the model and the rules."""
    return agreement.get_top_disagreements(
        _load_predictions(spark, data_dir, predictions_dir, as_of)
    )


def model_monitoring(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Upsert the daily monitoring report into the history table and return the report."""
    predictions = _load_predictions(spark, data_dir, predictions_dir, as_of)
    return reports.monitor(predictions, Lake(spark, output_dir), as_of)


def monitoring_alerts(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check the daily report against the alert, warning and recommendation thresholds."""
    return reports.check_thresholds(
        reports.report(_load_predictions(spark, data_dir, predictions_dir, as_of))
    )


def monitoring_history_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill twelve month-end reports and return the trend over the latest ten reports."""
    features = get_features_as_of(
        Warehouse.open(spark, data_dir, as_of), month_ends(as_of)
    )
    predictions = predict_with_rules(features).withColumnRenamed(
        "as_of_date", "report_date"
    )
    history = reports.record(
        reports.report(predictions, ["report_date"]), Lake(spark, output_dir)
    )
    return reports.trend(history)


def feature_drift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the drift in the seven key features between consecutive month ends."""
    dates = month_ends(as_of)
    return drift.compute_feature_drift(
        get_features_as_of(Warehouse.open(spark, data_dir, as_of), dates), dates
    )


def _load_predictions(
    spark: SparkSession, data_dir: str, predictions_dir: str | None, as_of: date
) -> DataFrame:
    return load_predictions_or_baseline(
        spark, predictions_dir, Warehouse.open(spark, data_dir, as_of)
    )
