"""Run the retention jobs: python -m holdfast COMMAND --help."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from holdfast.catalogue import discover_queries
from holdfast.history import stores
from holdfast.history.point_in_time import month_ends, month_to_date
from holdfast.incremental.customer_history import CustomerHistory
from holdfast.incremental.customers import CustomerDimension
from holdfast.incremental.journal import LoadJournal, Load
from holdfast.ml import scoring, training
from holdfast.ml.dataset import Dataset, build_model_inputs
from holdfast.ml.model import ModelStore
from holdfast.monitoring import drift, reports
from holdfast.monitoring.runs import ScoringRuns
from holdfast.plans.build import build_warehouse
from holdfast.plans.loads import apply_incremental_load
from holdfast.plans.refresh import STAGES, DailyRefresh, IngestionFailed
from holdfast.quality import column_tests, freshness, relationships
from holdfast.session import build_session
from holdfast.sources import bronze, crm, exports
from holdfast.sources.extracts import Extracts
from holdfast.sources.formats import READERS, WRITERS
from holdfast.sources.lake import Lake
from holdfast.streaming import events, scores
from holdfast.warehouse.models import Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
TODAY = datetime.now(timezone.utc).date()
EVENT_STREAMS = {
    "land-events": events.EventIngestion,
    "daily-activity": events.DailyActivity,
    "sessions": events.Sessions,
}

OPTIONS = {
    "--extracts": {
        "required": True,
        "help": "folder with a <table>.<format> file or folder per table",
    },
    "--format": {
        "choices": READERS,
        "default": "parquet",
        "help": "file format of the extracts",
    },
    "--lake": {"required": True, "help": "root folder of the stored tables"},
    "--name": {
        "default": "bank",
        "help": "prefix of the lake's namespaces in the catalog",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "business date; by default today or the lake's",
    },
    "--models": {"help": "folder of the model versions; by default inside the lake"},
    "--predictions": {"help": "Parquet predictions table; by default the lake's"},
    "--data": {
        "required": True,
        "help": "folder of Parquet extracts, or the root of a lake",
    },
    "--output": {
        "help": "root folder for the tables that the query stores; by default a scratch folder"
    },
    "--records": {
        "required": True,
        "help": "folder with Contact, Case and Task folders of JSON lines",
    },
    "--to": {"help": "new folder for the result, in place of printing its first rows"},
    "--strict": {
        "action": "store_true",
        "help": "build nothing on top of a model that fails a test",
    },
    "--until": {"choices": STAGES, "default": STAGES[-1], "help": "last stage to run"},
    "--recompute": {
        "action": "store_true",
        "help": "also replace dates that are already stored",
    },
    "--inbox": {"required": True, "help": "folder into which Parquet files arrive"},
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "see the command 'queries'",
    },
    "job": {"choices": [*EVENT_STREAMS, "risk-scores", "predictions"]},
    "export_format": {"choices": WRITERS},
    "folder": {"help": "new folder for the exported files"},
}
EXTRACT_OPTIONS = ("--extracts", "--format")
LAKE_OPTIONS = ("--lake", "--name", "--as-of")


class Commands:
    """CLI handlers, one method per command. A truthy return value means the run's checks failed."""

    ARGUMENTS = {
        "refresh": (*EXTRACT_OPTIONS, *LAKE_OPTIONS, "--models", "--until"),
        "ingest": (*EXTRACT_OPTIONS, *LAKE_OPTIONS),
        "flatten": ("--records", *LAKE_OPTIONS),
        "preview": LAKE_OPTIONS,
        "build": (*LAKE_OPTIONS, "--strict"),
        "test": LAKE_OPTIONS,
        "train": (*LAKE_OPTIONS, "--models"),
        "score": (*LAKE_OPTIONS, "--models"),
        "monitor": (*LAKE_OPTIONS, "--predictions"),
        "trend": LAKE_OPTIONS,
        "retrain": (*LAKE_OPTIONS, "--models", "--predictions"),
        "backfill": (*LAKE_OPTIONS, "--recompute"),
        "merge": (*EXTRACT_OPTIONS, *LAKE_OPTIONS),
        "changes": (*EXTRACT_OPTIONS, *LAKE_OPTIONS),
        "stream": ("job", *LAKE_OPTIONS, "--inbox", "--models", "--once"),
        "export": ("export_format", "folder", *EXTRACT_OPTIONS),
        "query": (
            "query",
            "--data",
            "--as-of",
            "--output",
            "--models",
            "--predictions",
            "--to",
        ),
        "queries": (),
    }

    def __init__(self, options: Namespace):
        self.options = options

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def as_of(self) -> date:
        return self.options.as_of or TODAY

    @property
    def extracts(self) -> Extracts:
        return Extracts(self.spark, self.options.extracts, self.options.format)

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake, self.options.name)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.in_lake(self.lake, self.as_of)

    @property
    def models(self) -> ModelStore:
        return ModelStore.of(self.lake, self.options.models)

    @property
    def predictions(self) -> DataFrame:
        return self.spark.read.parquet(
            self.options.predictions or self.lake.location(*scoring.PREDICTIONS_TABLE)
        )

    def refresh(self) -> bool:
        """Ingest, build, score (retraining on drift) and monitor; resumes an interrupted run."""
        try:
            DailyRefresh(self.extracts, self.lake, self.models, self.as_of).run(
                self.options.until
            )
        except IngestionFailed as error:
            log.error(
                "Nothing was built, since extracts could not be landed. %s", error
            )
            return True
        return False

    def ingest(self) -> bool:
        """Ingest the extracts into bronze tables."""
        return bool(
            bronze.failures(_show(bronze.ingest(self.extracts, self.lake, self.as_of)))
        )

    def flatten(self) -> None:
        """Flatten saved CRM API records into typed contact, case and task tables."""
        api_types = (entity.api_type for entity in crm.ENTITIES)
        records = {
            api_type: self.spark.read.text(f"{self.options.records}/{api_type}")
            for api_type in api_types
        }
        _show(crm.ingest_records(records, self.lake).groupBy("entity").count())

    def preview(self) -> None:
        """List the bronze tables with their first rows."""
        for name, df in bronze.BronzeTables(self.lake).preview().items():
            print(name)
            df.show()

    def build(self) -> bool:
        """Build and test the silver and gold tables from bronze."""
        lake = self.lake
        result = build_warehouse(
            bronze.BronzeTables(lake), lake, self.as_of, self.options.strict
        )
        _show(result.test_results.where("status <> 'pass'"))
        return bool(result.skipped)

    def test(self) -> bool:
        """Run freshness, foreign key and column checks, and store the failing rows."""
        warehouse = self.warehouse
        _show(
            freshness.check_freshness(
                warehouse.raw, freshness.get_load_time(warehouse.as_of)
            )
        )
        _show(relationships.check_foreign_keys(warehouse))
        results = _show(
            column_tests.summarize_test_results(
                column_tests.store_failures(warehouse, self.lake)
            )
        )
        return bool(column_tests.get_failed_models(results))

    def train(self) -> None:
        """Compare, tune and ensemble classifiers, and save the best as a new model version."""
        print(
            training.train(
                Dataset.prepare(build_model_inputs(self.warehouse)), self.models
            ).name
        )

    def score(self) -> None:
        """Score every customer with the latest model."""
        scoring.score_customers(self.warehouse, self.models, self.lake)

    def monitor(self) -> None:
        """Add a prediction monitoring report to the history, and show its threshold checks and the trend."""
        _show(
            reports.check_thresholds(
                reports.monitor(self.predictions, self.lake, self.as_of)
            )
        )
        _show(reports.trend(self.lake.read(*reports.HISTORY_TABLE)))

    def trend(self) -> None:
        """Show the mean probability and the size of each risk tier for every scoring date."""
        _show(
            ScoringRuns(self.lake, ModelStore.of(self.lake))
            .trend()
            .orderBy("score_date", ascending=False)
        )

    def retrain(self) -> None:
        """Train and save a new model if the predictions have drifted from the rule-based scores."""
        predictions = self.predictions.select(
            "unified_customer_id", "churn_probability", "rule_based_risk_score"
        )
        inputs = build_model_inputs(self.warehouse).join(
            predictions, "unified_customer_id"
        )
        drift.retrain_on_drift(inputs, self.models, self.lake, self.as_of)
        _show(self.lake.read(*drift.RETRAINING_DECISIONS_TABLE))

    def backfill(self) -> None:
        """Backfill the feature store for twelve month ends and the dashboard history for the month to date."""
        warehouse = Warehouse(self.warehouse.raw, self.as_of)
        stores.backfill_features(
            warehouse, self.lake, month_ends(warehouse.as_of), self.options.recompute
        )
        stores.record_daily_metrics(
            warehouse, self.lake, month_to_date(warehouse.as_of)
        )

    def merge(self) -> None:
        """Merge an incremental load of any raw tables, including the change feed, and update the gold tables."""
        apply_incremental_load(self.lake, self.extracts.present(), self.as_of)

    def changes(self) -> None:
        """Apply a change feed batch to the customer history and dimension, and show counts by merge action."""
        bronze_tables = bronze.BronzeTables(self.lake)
        feed = self.extracts["erp_customer_changes"]
        dimension = CustomerDimension(self.lake)
        history = CustomerHistory(self.lake)
        history.start(bronze_tables["erp_customers"])
        dimension.start(bronze_tables["erp_customers"], bronze_tables["sf_contacts"])

        def merge_changes(load: Load) -> None:
            (changes,) = load.tables.values()
            history.take(changes)
            batch = dimension.take(changes, bronze_tables["sf_contacts"])
            _show(dimension.table.changes(batch).groupBy("merge_action").count())

        LoadJournal.at(self.lake, "change_feed").take(
            {"erp_customer_changes": feed}, merge_changes
        )

    def stream(self) -> None:
        """Run a streaming job on files arriving in the input directory."""
        if self.options.job == "risk-scores":
            job = scores.LiveRiskScores(self.warehouse, self.lake)
        elif self.options.job == "predictions":
            model = self.models.load() or scoring.train_fallback(
                build_model_inputs(self.warehouse), self.models
            )
            job = scores.LivePredictions(self.warehouse, self.lake, model)
        else:
            job = EVENT_STREAMS[self.options.job](self.lake)
        if self.options.once:
            job.drain(self.options.inbox)
        else:
            job.writer(self.options.inbox).start().awaitTermination()

    def export(self) -> None:
        """Write the extracts as CSV or JSON and show the control totals of the files."""
        target = self.options.folder, self.options.export_format
        _show(
            exports.profile_columns(
                self.spark, exports.export_tables(self.spark, self.extracts, *target)
            )
        )

    def query(self) -> None:
        """Run a built-in query, ignoring options it does not accept."""
        query = discover_queries()[self.options.query]
        stored_date = Lake(self.spark, self.options.data).business_date(
            "gold", "customer_360"
        )
        all_kwargs = {
            "as_of": self.options.as_of or stored_date or TODAY,
            "output_dir": self.options.output,
            "model_dir": self.options.models,
            "predictions_dir": self.options.predictions,
        }
        query_kwargs = {
            name: all_kwargs[name]
            for name in inspect.signature(query).parameters
            if name in all_kwargs
        }
        result = query(self.spark, self.options.data, **query_kwargs)
        if self.options.to:
            result.write.parquet(self.options.to)
        else:
            _show(result)

    def queries(self) -> None:
        """List the built-in queries."""
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _show(df: DataFrame) -> DataFrame:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
    return df


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, option_names in Commands.ARGUMENTS.items():
        subparser = subparsers.add_parser(name, help=getattr(Commands, name).__doc__)
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    return 1 if getattr(Commands(options), options.command)() else 0
