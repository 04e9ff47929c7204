"""Test the physical plan properties that queries need to scale to large, skewed data."""

import re

import pytest

from holdfast.catalogue import discover_queries
from holdfast.functions.expressions import with_columns, literal
from holdfast.insights.app_usage import aggregate_monthly_feature_usage
from holdfast.ml.predictions import predict_with_rules
from holdfast.monitoring.probabilities import compute_cdf
from holdfast.operators.joins import semi_join
from holdfast.session import materialize
from holdfast.warehouse import facts
from holdfast.warehouse.models import Warehouse
from tests.comparison import get_query_plan

QUERIES = discover_queries()
pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def plan(spark, sample_dir, configured):
    with configured({"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_query_plan(QUERIES[name](spark, sample_dir))


def test_risk_scores_scan_each_source_once_and_skip_events_and_notes(plan):
    scanned = sorted(re.findall(r"(\w+)\.parquet\]", plan("customer_risk_scores")))
    assert scanned == [
        "erp_customers",
        "erp_sales_invoices",
        "sb_app_sessions",
        "sf_cases",
        "sf_contacts",
    ]


def test_customer_360_prunes_free_text_and_payload_columns(plan):
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan("customer_360")))
    assert not re.search("description|note_text|event_data", read_schemas)


def test_partial_deduplication_runs_before_shuffle(plan):
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan("fct_transactions"))) == 2


def test_worklist_top50_uses_top_k_without_single_partition_shuffle(plan):
    plan_text = plan("worklist_top50")
    assert "TakeOrderedAndProject" in plan_text and "SinglePartition" not in plan_text


def test_segment_totals_are_aggregated_in_single_pass(plan):
    plan_text = plan("agg_churn_by_segment")
    assert (
        plan_text.count("Expand") == 1
        and plan_text.count("erp_sales_invoices.parquet") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_features",
        "fct_digital_engagement",
        "data_tests",
        "app_feature_usage",
        "duplicate_customers",
    ],
)
def test_no_cartesian_joins_broadcasts_python_udfs_or_single_partition_shuffles(
    plan, name
):
    assert not re.search("Cartesian|Broadcast|EvalPython|SinglePartition", plan(name))


@pytest.fixture
def skewed(configured):
    """Yield a function that assigns a hot key to half of the rows, with AQE skew thresholds lowered to match."""
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    with configured(settings):
        yield lambda df, column, hot_key: with_columns(
            df.repartition(8),
            **{column: f"if(hash(*) > 0, {literal(hot_key)}, {column})"},
        )


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    return Warehouse.open(spark, sample_dir)


@pytest.fixture
def skewed_invoices(warehouse, skewed):
    return skewed(warehouse["stg_erp_transactions"], "customer_id", "hot")


def has_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in get_query_plan(df)


def test_transaction_fact_uses_skew_join_for_hot_customer(warehouse, skewed_invoices):
    assert has_skew_join(
        facts.build_transaction_fact(
            facts.transactions(skewed_invoices), warehouse.master_records
        )
    )


def test_support_case_fact_uses_skew_join_for_hot_contact(warehouse, skewed):
    cases_df = skewed(warehouse.support_cases, "sf_contact_id", "hot")
    assert has_skew_join(
        facts.build_support_case_fact(cases_df, warehouse.contacted_customers)
    )


def test_engagement_fact_uses_skew_join_for_hot_user(warehouse, skewed):
    daily_df = skewed(warehouse.daily_engagement, "customer_email", "hot")
    assert has_skew_join(
        facts.build_engagement_fact(
            daily_df, materialize(warehouse.master_records.repartition(2))
        )
    )


def test_cdf_distributes_tied_probabilities_across_partitions(warehouse, skewed):
    predictions_df = skewed(
        predict_with_rules(warehouse.customer_features), "churn_probability", 0.0
    )
    cdf_rows = (
        compute_cdf(predictions_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in cdf_rows if row.churn_probability == 0}) == 8


@pytest.mark.parametrize("session", ["hot", None])
def test_feature_usage_needs_no_skew_join_for_hot_or_null_session(
    warehouse, skewed, session
):
    events_df = skewed(warehouse["stg_app_events"], "session_id", session)
    events_df = with_columns(
        events_df,
        customer_email="if(session_id = 'hot', 'one@mail.test', customer_email)",
    )
    assert not has_skew_join(
        aggregate_monthly_feature_usage(events_df, warehouse["stg_app_sessions"])
    )


def test_semi_join_uses_skew_join_when_grouped_by_join_key(skewed_invoices):
    keys_df = skewed_invoices.selectExpr("customer_id AS erp_customer_id")
    matched_df = semi_join(facts.transactions(skewed_invoices), keys_df)
    assert has_skew_join(
        matched_df.groupBy("erp_customer_id").agg({"transaction_key": "max"})
    )
