"""Forecast account closures from point-in-time features.

The main model's label is the bank's currently recorded status, which reflects the same behaviour as its
features. This model is trained on a past snapshot against subsequent closures and tested on a later date,
so its score is a true out-of-time forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    explode_rows,
    with_columns,
    flag,
    literal,
    lookup,
)
from holdfast.history.churn import get_churn_dates
from holdfast.history.point_in_time import build_feature_table_as_of
from holdfast.ml.dataset import Dataset
from holdfast.ml.evaluation import metrics
from holdfast.ml.features import TABLE_INPUTS, with_engineered_features
from holdfast.ml.model import ModelStore
from holdfast.ml.predictions import PREDICTS_CHURN
from holdfast.ml.scoring import fit_forest
from holdfast.session import spill
from holdfast.warehouse.models import Warehouse

HORIZON_DAYS = 90


def train_early_warning_model(
    warehouse: Warehouse,
    store: ModelStore,
    train_date: date,
    test_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit and save a random forest on closures within ``horizon_days`` of ``train_date``; score both dates.

    Returns the customers who had not yet churned as of each date, with that date's ROC AUC for the model
    and for the rule-based score.
    """
    if train_date + timedelta(horizon_days) > test_date:
        raise ValueError(
            "The training horizon must end by the test date, or the model would know the future."
        )
    customers = build_feature_table_as_of(warehouse, [train_date, test_date]).join(
        get_churn_dates(warehouse), "unified_customer_id"
    )
    customers = customers.where(
        "churn_date IS NULL OR churn_date >= as_of_date"
    ).selectExpr(
        "as_of_date",
        "unified_customer_id",
        f"if(as_of_date = {literal(train_date)}, 'train', 'test') AS split",
        f"{flag(f'churn_date < date_add(as_of_date, {horizon_days})')} AS churn_label",
        *TABLE_INPUTS,
    )
    customers = spill(customers)
    model = fit_forest(
        Dataset.prepare(
            with_engineered_features(customers.where("split = 'train'")), hold_out=False
        )
    )
    store.save(model)

    scored = spill(
        model.with_probability(
            customers, keep=[*customers.columns[:4], "churn_risk_score"]
        )
    )
    score_exprs = {
        "model_auc": "churn_probability",
        "rule_auc": "double(churn_risk_score)",
    }
    unpivot_expr = explode_rows(
        {"ranking": literal(name), "churn_probability": sql}
        for name, sql in score_exprs.items()
    )
    metric_rows = metrics(
        scored.selectExpr("split", "churn_label", unpivot_expr), ["ranking", "split"]
    ).collect()

    def build_auc_expr(ranking: str) -> str:
        auc_by_split = {
            row.split: row.roc_auc for row in metric_rows if row.ranking == ranking
        }
        return f"double({lookup('split', auc_by_split)})"

    predictions = with_columns(scored, churn_prediction=flag(PREDICTS_CHURN))
    return predictions.selectExpr(
        "*", *aliased_exprs(**{name: build_auc_expr(name) for name in score_exprs})
    )
