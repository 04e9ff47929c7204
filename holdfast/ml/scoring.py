"""Batch scoring of all customers with the saved model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_exprs, with_columns, literal
from holdfast.ml import predictions
from holdfast.ml.dataset import Dataset, build_model_inputs
from holdfast.ml.model import ChurnModel, ModelStore
from holdfast.ml.selection import CANDIDATE_LEARNERS
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse

PREDICTIONS_TABLE = ("ml", "churn_predictions")
PREDICTION_HISTORY_TABLE = ("ml", "churn_prediction_history")
FOREST_MODEL_NAME = "Random Forest"


def fit_forest(dataset: Dataset) -> ChurnModel:
    """Fit the fallback random forest, without model selection or tuning."""
    return ChurnModel(
        FOREST_MODEL_NAME,
        dataset.preparation,
        CANDIDATE_LEARNERS[FOREST_MODEL_NAME].fit(dataset.training),
    )


def fit_forest_on_all(features_df: DataFrame) -> ChurnModel:
    """Fit a forest on all labelled customers, using every core since partitioning does not affect the trees."""
    parallelism = features_df.sparkSession.sparkContext.defaultParallelism
    return fit_forest(Dataset.prepare(features_df, hold_out=False, tasks=parallelism))


def train_fallback(features_df: DataFrame, store: ModelStore) -> ChurnModel:
    """Fit and save a forest on all labelled customers."""
    model = fit_forest_on_all(features_df)
    store.save(model)
    return model


def score_customers(warehouse: Warehouse, store: ModelStore, lake: Lake) -> DataFrame:
    """Write predictions for all customers, replace the worklist view, and return the predictions.

    If no model can be loaded from the store, a fallback is trained and saved first.
    """
    features_df = warehouse.customer_features
    model = store.load()
    if newly_trained := model is None:
        features_df = build_model_inputs(warehouse)
        model = train_fallback(features_df, store)
    predictions_df = store_predictions(
        model, features_df, lake, warehouse.as_of, newly_trained
    )
    publish_worklist(warehouse, lake)
    return predictions_df


def store_predictions(
    model: ChurnModel,
    features_df: DataFrame,
    lake: Lake,
    as_of: date,
    newly_trained: bool,
) -> DataFrame:
    """Overwrite the predictions table and the history rows for ``as_of``, and return the predictions."""
    model_source = "Newly trained" if newly_trained else "Loaded from file"
    scored_df = model.with_probability(features_df, keep=predictions.CUSTOMER_COLUMNS)
    scored_df = predictions.with_prediction(scored_df).selectExpr(
        *predictions.PREDICTION_COLUMNS,
        *aliased_exprs(
            model_name=literal(model.name),
            model_source=literal(model_source),
            scored_at="now()",
        ),
    )
    predictions_df = lake.overwrite(*PREDICTIONS_TABLE, scored_df, as_of)
    lake.replace_dates(
        *PREDICTION_HISTORY_TABLE,
        with_columns(predictions_df, score_date=literal(as_of)),
        "score_date",
    )
    return predictions_df


def publish_worklist(warehouse: Warehouse, lake: Lake) -> None:
    """Replace the session and lake views that join the current predictions to contact details."""
    contacts_df = warehouse.customer_360.selectExpr(
        "unified_customer_id", *predictions.CONTACT_COLUMNS, "total_transaction_amount"
    )
    predictions.publish_worklist(
        lake.read(*PREDICTIONS_TABLE).join(contacts_df, "unified_customer_id", "left")
    )
    if lake.has("gold", "customer_360"):
        query = predictions.worklist_sql(
            lake.relation(*PREDICTIONS_TABLE), lake.relation("gold", "customer_360")
        )
        lake.replace_view("ml", predictions.WORKLIST_VIEW, query)
