"""Tests for the schemas, keys and invariants of built-in queries that fit models, using small learners."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from holdfast.history.point_in_time import build_feature_table_as_of
from holdfast.ml.features import TABLE_INPUTS
from holdfast.session import spill
from holdfast.settings import AS_OF
from holdfast.sources.extracts import Extracts
from holdfast.sql_definitions import load_sql_definition
from holdfast.warehouse.models import Warehouse
from tests.comparison import assert_same_rows, roc_auc, run_sql

ID_COLUMN = "unified_customer_id"
LABEL_SCHEMA = f"{ID_COLUMN} string, churn_label int, split string"
PREDICTION_SCHEMA = "churn_probability double, churn_prediction int"


@pytest.fixture(scope="module")
def labels(sample_dir):
    return (
        run_sql(load_sql_definition("recorded_labels"), sample_dir)
        .drop_null()
        .to_pandas()
    )


def compute_auc(scored_df, score_column="churn_probability") -> float:
    return roc_auc(scored_df["churn_label"], scored_df[score_column])


def test_point_in_time_features_match_historical_snapshot(spark, awkward_dir):
    as_of = AS_OF - timedelta(30)
    cutoff = f"TIMESTAMP '{as_of} 00:00:00Z'"
    raw = Extracts(spark, awkward_dir).present()
    invoices = raw["erp_sales_invoices"].selectExpr(
        "*", "max(modified) OVER (PARTITION BY name) AS last"
    )
    cases = raw["sf_cases"].where(f"created_date < {cutoff}")
    snapshot = raw | {
        "erp_customers": raw["erp_customers"].where(
            f"creation IS NULL OR creation < {cutoff}"
        ),
        "sf_contacts": raw["sf_contacts"].where(f"created_date < {cutoff}"),
        "sf_cases": cases.selectExpr(
            "* EXCEPT (closed_date)",
            f"if(closed_date < {cutoff}, closed_date, NULL) closed_date",
        ),
        "sb_app_sessions": raw["sb_app_sessions"].where(f"session_start < {cutoff}"),
        "erp_sales_invoices": invoices.where(
            f"modified = last AND posting_date < '{as_of}'"
        ),
    }
    actual = spill(build_feature_table_as_of(Warehouse(raw), [as_of, AS_OF])).where(
        f"as_of_date = '{as_of}'"
    )
    expected = Warehouse(snapshot, as_of).customer_features
    assert_same_rows(
        actual.select(ID_COLUMN, *TABLE_INPUTS),
        expected.select(ID_COLUMN, *TABLE_INPUTS),
    )
