"""Test a few customers end to end, from raw tables to the worklist, against hand-computed results."""

from datetime import timedelta
from hashlib import md5

import pytest

from holdfast.dashboards import queries as dashboards
from holdfast.settings import AS_OF
from holdfast.warehouse.models import Warehouse
from tests.comparison import index_by_key
from tests.made_up_tables import ONE_MICROSECOND, days_ago, write_tables


def invoice(invoice_id, customer_id, age_days, amount, saved=0):
    posting_date = days_ago(age_days).date()
    row = {
        "name": invoice_id,
        "customer": customer_id,
        "posting_date": posting_date,
        "grand_total": amount,
    }
    return {**row, "modified": days_ago(saved)}


def session(session_id, email, age_days):
    timestamps = {
        "session_start": days_ago(age_days),
        "session_end": days_ago(age_days) + timedelta(seconds=90),
    }
    return {"id": session_id, "user_email": email, **timestamps}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # Synthetic customers: Ann has two records, Bo is new, and the third has no email address.
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        erp_customers=[
            {"name": "c2", "email_id": "ann@mail.test", "creation": days_ago(10)},
            {"name": "c1", "email_id": " ANN@mail.test", "creation": days_ago(240)},
            {"name": "c3", "email_id": "bo@mail.test", "customer_name": "Bo"},
            {"name": "c4"},
        ],
        sf_contacts=[
            {"sf_contact_id": "k2", "email": "ann@mail.test", "last_name": "Other"},
            {
                "sf_contact_id": "k1",
                "email": "Ann@Mail.Test",
                "last_name": "Vale",
                "phone": "555",
            },
            {
                "sf_contact_id": "k3",
                "email": "bo@mail.test",
                "created_date": days_ago(91) + ONE_MICROSECOND,
            },
            {"sf_contact_id": "k4"},
        ],
        erp_sales_invoices=[
            invoice("i1", "c3", 61, 999.0, saved=5),
            invoice("i1", "c1", 61, 500.0, saved=1),
            invoice("i2", "c2", 1, 7000.0),
            invoice("i3", "c3", 30, 100.0),
        ],
        sf_cases=[
            {
                "sf_case_id": "q1",
                "sf_contact_id": "k1",
                "status": "Closed",
                "created_date": days_ago(3),
            },
            {
                "sf_case_id": "q2",
                "sf_contact_id": "k2",
                "priority": "High",
                "created_date": days_ago(3),
            },
        ],
        sb_app_sessions=[
            session("s1", "ann@mail.test", 100),
            session("s2", "ANN@MAIL.TEST ", 100),
            session("s3", "bo@mail.test", 30),
        ],
        sb_app_events=[{"id": "e1", "session_id": "s2", "event_type": "login"}] * 2,
    )


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return Warehouse.open(spark, data_dir)


def test_unified_customer_uses_lowest_erp_and_contact_ids(warehouse):
    customers = index_by_key(warehouse.dim_customer_unified, "erp_customer_id")
    assert sorted(customers) == ["c1", "c3", "c4"]
    ann = customers["c1"]
    assert ann["unified_customer_id"] == md5(b"ann@mail.test").hexdigest()
    assert (ann["sf_contact_id"], ann["customer_name"], ann["phone"]) == (
        "k1",
        " Vale",
        "555",
    )
    assert (ann["total_app_sessions"], ann["is_digitally_active"]) == (2, False)
    assert customers["c3"]["tenure_days"] == 90
    assert customers["c4"]["unified_customer_id"] == md5(b"c4").hexdigest()
    assert customers["c4"]["sf_contact_id"] is None


def test_transactions_keep_latest_version_and_merged_customers_leave_orphans(warehouse):
    transactions = index_by_key(warehouse.fct_transactions, "transaction_id")
    assert (
        transactions["i1"]["erp_customer_id"],
        transactions["i1"]["transaction_amount"],
    ) == ("c1", 500.0)
    assert transactions["i2"]["unified_customer_id"] is None


def test_engagement_normalizes_emails_and_deduplicates_events(warehouse):
    ann = index_by_key(warehouse.fct_digital_engagement, "customer_email")[
        "ann@mail.test"
    ]
    assert (ann["session_count"], ann["event_count"], ann["engagement_score"]) == (
        2,
        1,
        20 + 3 + 2,
    )


def test_scores_equal_sum_of_components(warehouse):
    scored = index_by_key(warehouse.scored_customers, "erp_customer_id")
    scores = {
        key: (row["churn_risk_score"], row["engagement_health_score"])
        for key, row in scored.items()
    }
    assert scores == {
        "c1": (10 + 15 + 25 + 20, 4 + 6),
        "c3": (25, 4 + 3 + 50),
        "c4": (5 + 30 + 10, 0),
    }


def test_worklist_includes_risk_factors_action_and_priority(warehouse):
    worklist = index_by_key(warehouse.high_risk_customers, "erp_customer_id")
    assert sorted(worklist) == ["c1", "c4"]
    assert (
        worklist["c1"]["risk_factors"]
        == "Open complaint, Inactive 60+ days, Stopped using app"
    )
    assert worklist["c1"]["recommended_action"] == "Resolve open complaint immediately"
    assert worklist["c1"]["priority_score"] == 42.1
    assert worklist["c4"]["days_since_last_transaction"] == 999


def test_ratios_use_half_up_rounding(warehouse):
    ann = index_by_key(warehouse.customer_features, "erp_customer_id")["c1"]
    assert (ann["tenure_months"], ann["transaction_frequency"]) == (8.0, 0.13)


def test_as_of_date_shifts_tenure_and_lookback_windows(spark, data_dir):
    bo = index_by_key(
        Warehouse.open(spark, data_dir, AS_OF + timedelta(1)).customer_360,
        "erp_customer_id",
    )["c3"]
    assert bo["tenure_segment"] == "Established"
    assert (bo["transactions_last_30d"], bo["sessions_last_30d"]) == (0, 0)


def test_executive_kpis(spark, data_dir):
    # Ann scores 70, the customer without an email address 45 and Bo 25; only Bo still uses the app.
    assert dashboards.executive_kpis(spark, data_dir).collect() == [
        (3, 1, 1, 46.7, 500, 33.3, "$500", "33.3%")
    ]


def test_dashboard_chart_queries(spark, data_dir):
    assert sorted(dashboards.risk_distribution(spark, data_dir).collect()) == [
        ("High Risk", "Current", AS_OF, 1, 33.3, 500, 70, 1),
        ("Low Risk", "Current", AS_OF, 1, 33.3, 100, 25, 3),
        ("Medium Risk", "Current", AS_OF, 1, 33.3, 0, 45, 2),
    ]
    assert sorted(dashboards.activity_status(spark, data_dir).collect()) == [
        ("At Risk (60-90 days)", 4, 1, 70, 500),
        ("Inactive (90+ days)", 5, 1, 45, 0),
        ("Recent (7-30 days)", 2, 1, 25, 100),
    ]
    assert sorted(dashboards.digital_vs_not(spark, data_dir).collect()) == [
        ("Digital Active", 1, 25, 57, 1, 1),
        ("Not Digital Active", 2, 57.5, 5, 0, 0),
    ]


def test_worklist_top50_ranks_and_formats_rows(spark, data_dir):
    columns = (
        "priority_rank",
        "priority_score",
        "lifetime_value_text",
        "days_inactive",
        "last_activity",
    )
    assert dashboards.worklist_top50(spark, data_dir).select(*columns).collect() == [
        (1, 42.1, "$500", 61, "Dec 01, 2023"),
        (2, 27, "$0", 999, "Never"),
    ]
