"""The daily pipeline from raw extracts to stored predictions and a monitoring report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, literal
from holdfast.ml.model import ModelStore
from holdfast.ml.scoring import PREDICTIONS_TABLE, publish_worklist
from holdfast.monitoring.reports import HISTORY_TABLE
from holdfast.monitoring.runs import ScoringRuns
from holdfast.plans.build import build_warehouse
from holdfast.sources import files
from holdfast.sources.bronze import BronzeTables, failures, ingest
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingestion", "warehouse", "scoring", "monitoring")


class IngestionFailed(RuntimeError):
    """At least one extract failed to load. The rest were ingested, and the next run retries the stage."""


@dataclass(frozen=True)
class DailyRefresh:
    """A pipeline run for one day. Each stage is idempotent and reads only what earlier stages stored.

    A failed stage is not marked as finished, and later stages do not run. Scoring first retrains the
    model if the latest report showed drift.
    """

    extracts: Extracts
    lake: Lake
    models: ModelStore
    as_of: date

    def finished_stages(self) -> list[str]:
        return [
            stage
            for stage in STAGES
            if files.exists(self.lake.spark, self._marker(stage))
        ]

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including ``until``, and return those that ran."""
        actions = dict(
            zip(STAGES, (self._ingest, self._build, self._score, self._monitor))
        )
        finished = self.finished_stages()
        pending = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if stage not in finished
        ]
        for stage in pending:
            log.info("Running the %s stage for %s.", stage, self.as_of)
            actions[stage]()
            files.write_text(
                self.lake.spark,
                self._marker(stage),
                datetime.now(timezone.utc).isoformat(),
            )
        return pending

    def outcome(self) -> DataFrame:
        """Return each customer's scores, recommended action and prediction from the stored tables."""
        report_count = (
            self.lake.read(*HISTORY_TABLE)
            .where(f"report_date = {literal(self.as_of)}")
            .count()
        )
        join_key = "unified_customer_id"
        actions_df = self.lake.read("gold", "high_risk_customers").select(
            join_key, "recommended_action"
        )
        predictions_df = self.lake.read(*PREDICTIONS_TABLE).select(
            join_key, "churn_probability", "ml_risk_tier"
        )
        scores_df = self.lake.read("gold", "customer_features").select(
            join_key,
            "churn_risk_score",
            "engagement_health_score",
            "total_transaction_amount",
        )
        joined_df = scores_df.join(actions_df, join_key, "left").join(
            predictions_df, join_key, "left"
        )
        return with_columns(joined_df, history_rows=f"bigint({report_count})")

    def _marker(self, stage: str) -> str:
        return self.lake.path("_runs", f"{self.as_of}/{stage}")

    def _ingest(self) -> None:
        if errors := failures(ingest(self.extracts, self.lake, self.as_of)):
            raise IngestionFailed(
                "; ".join(f"{table}: {cause}" for table, cause in errors.items())
            )

    def _build(self) -> None:
        build_warehouse(BronzeTables(self.lake), self.lake, self.as_of)

    def _score(self) -> None:
        warehouse = Warehouse.in_lake(self.lake, self.as_of)
        ScoringRuns(self.lake, self.models).score(warehouse)
        publish_worklist(warehouse, self.lake)

    def _monitor(self) -> None:
        ScoringRuns(self.lake, self.models).monitor(self.as_of)
