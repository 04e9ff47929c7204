"""Daily scoring runs: dated predictions, one report per date, and retraining on drift."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, literal
from holdfast.ml.dataset import build_model_inputs
from holdfast.ml.model import ChurnModel, ModelStore
from holdfast.ml.scoring import (
    PREDICTION_HISTORY_TABLE,
    fit_forest_on_all,
    store_predictions,
)
from holdfast.monitoring import reports
from holdfast.operators.sets import create_literal_df
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse

RUNS_TABLE = ("ml", "scoring_runs")


@dataclass(frozen=True)
class ScoringRuns:
    """Idempotent scoring runs for a lake. Rerunning a date never duplicates predictions, reports or models."""

    lake: Lake
    models: ModelStore
    drift_limit: float = reports.DRIFT_THRESHOLD

    def score(self, warehouse: Warehouse, features: DataFrame | None = None) -> None:
        """Score ``features`` (default: the warehouse's features) for the warehouse's as-of date.

        A forest is trained first if no model exists, or if the model-rule agreement rate in the latest
        report before that date is below ``drift_limit``. The decision is recorded.
        """
        score_date = warehouse.as_of
        inputs = build_model_inputs(warehouse, features)
        if score_date in self.lake.stored_dates(*RUNS_TABLE, "score_date"):
            run = self._on(RUNS_TABLE, score_date).first()
            model = self.models.load(up_to=run.model_version)
            trained = run.trained
        else:
            agreement_rate = self._agreement_before(score_date)
            has_drifted = (
                agreement_rate is not None and agreement_rate < self.drift_limit
            )
            model = self._model_for(score_date, inputs, has_drifted)
            trained = model.trained_for == score_date
            decision = {
                "score_date": score_date,
                "trained": trained,
                "model_version": len(self.models.saved()),
            }
            decision = create_literal_df(self.lake.spark, [decision])
            decision = with_columns(
                decision, previous_agreement_rate=f"double({literal(agreement_rate)})"
            )
            self.lake.replace_dates(*RUNS_TABLE, decision, "score_date")
        store_predictions(model, inputs, self.lake, score_date, newly_trained=trained)

    def monitor(self, score_date: date) -> DataFrame:
        """Save and return the monitoring report for the predictions stored for ``score_date``."""
        return reports.monitor(
            self._on(PREDICTION_HISTORY_TABLE, score_date), self.lake, score_date
        )

    def trend(self) -> DataFrame:
        """Return the mean probability, tier counts and total customer count for each ``score_date``."""
        metric_cols = (
            "mean_churn_probability",
            *reports.TIER_COUNTS,
            "total_customers_scored",
        )
        return self.lake.read(*reports.HISTORY_TABLE).selectExpr(
            "report_date AS score_date", *metric_cols
        )

    def history(self) -> DataFrame:
        """Return the predictions for all dates, with each run's model version and agreement rate."""
        rates_df = self.lake.read(*reports.HISTORY_TABLE).selectExpr(
            "report_date AS score_date", "ml_rule_agreement_rate AS agreement_rate"
        )
        runs_df = self.lake.read(*RUNS_TABLE).join(rates_df, "score_date", "left")
        predictions = self.lake.read(*PREDICTION_HISTORY_TABLE)
        return predictions.join(runs_df, "score_date").select(
            "score_date",
            "unified_customer_id",
            "churn_probability",
            "churn_prediction",
            "ml_risk_tier",
            "rule_based_risk_score",
            "model_version",
            "trained",
            "agreement_rate",
        )

    def _model_for(
        self, score_date: date, inputs: DataFrame, has_drifted: bool
    ) -> ChurnModel:
        model = self.models.load()
        # Reuse a model already trained for this date: its run stopped before recording the decision.
        if model is None or (has_drifted and model.trained_for != score_date):
            model = replace(fit_forest_on_all(inputs), trained_for=score_date)
            self.models.save(model)
        return model

    def _agreement_before(self, score_date: date) -> float | None:
        prior_dates = [
            day
            for day in self.lake.stored_dates(*reports.HISTORY_TABLE, "report_date")
            if day < score_date
        ]
        if not prior_dates:
            return None
        return (
            self._on(reports.HISTORY_TABLE, max(prior_dates), "report_date")
            .first()
            .ml_rule_agreement_rate
        )

    def _on(
        self, table: tuple[str, str], day: date, date_col: str = "score_date"
    ) -> DataFrame:
        return self.lake.read(*table).where(f"{date_col} = {literal(day)}")
