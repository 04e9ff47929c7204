"""Tests for approximation error bounds, outreach effect analysis and the feature store."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from holdfast.history.point_in_time import month_ends
from holdfast.history.stores import backfill_features
from holdfast.insights import outreach
from holdfast.insights.app_usage import with_payload_source
from holdfast.insights.queries import (
    approx_active_users,
    campaign_effects,
    retention_ab_test,
)
from holdfast.ml.queries import (
    approx_feature_quantiles,
    feature_correlations,
    feature_summary,
)
from holdfast.settings import AS_OF
from holdfast.sql_definitions import load_sql_definition
from holdfast.warehouse.models import Warehouse
from tests.comparison import index_by_key, run_sql
from tests.made_up_tables import days_ago, write_tables


def test_approx_active_users_are_within_five_percent(spark, sample_dir):
    estimates = index_by_key(approx_active_users(spark, sample_dir), "activity_date")
    exact_rows = run_sql(
        load_sql_definition("exact_active_users"), sample_dir
    ).to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["activity_date"]]
        assert estimate["session_count"] == expected["session_count"]
        for column in ("daily_users", "users_30d", "users_90d"):
            assert abs(estimate[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    values_by_feature = defaultdict(list)
    for row in (
        run_sql(load_sql_definition("feature_values"), sample_dir)
        .drop_null()
        .to_pylist()
    ):
        values_by_feature[row["feature"]].append(row["value"])
    estimates = approx_feature_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 5 * len(values_by_feature)
    for feature, percentile, count, estimate in estimates:
        values = np.array(values_by_feature[feature])
        quantile = percentile / 100
        assert count == len(values)
        assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_profiles_include_all_features_for_empty_input(spark, empty_dir):
    assert [row.value_count for row in feature_summary(spark, empty_dir).collect()] == [
        0
    ] * 36
    pairs = feature_correlations(spark, empty_dir).collect()
    assert [(row.pair_count, row.correlation) for row in pairs] == [(0, None)] * (
        37 * 36 // 2
    )


def test_stratified_estimate_controls_for_risk_segment_confounding(spark):
    # Outreach lowers churn by 10 percentage points in both segments, but mostly targets the riskier one.
    cells = [("High", True, 900, 0.6), ("High", False, 100, 0.7)]
    cells += [
        ("Medium", True, 100, 0.1),
        ("Medium", False, 900, 0.2),
        ("Never called", False, 10, 0.5),
    ]
    rows = [
        (*group, int(n < size * rate))
        for *group, size, rate in cells
        for n in range(size)
    ]
    groups = spark.createDataFrame(
        rows, "risk_segment string, treated boolean, churn_label int"
    )
    results = index_by_key(outreach.compare_groups(groups), "risk_segment")
    pooled = results[outreach.ALL_SEGMENTS]
    assert pooled["treated_churn_rate"] > pooled["control_churn_rate"]
    assert (pooled["churn_difference"], pooled["verdict"]) == (
        pytest.approx(-0.1),
        "lower churn",
    )
    margin_of_error = 1.96 * np.sqrt(0.6 * 0.4 / 900 + 0.7 * 0.3 / 100)
    assert results["High"]["difference_high"] == pytest.approx(
        -0.1 + margin_of_error, abs=2e-3
    )
    assert results["Never called"]["verdict"] == "no comparison"


def test_first_campaign_task_determines_study_group(spark, tmp_path):
    # These synthetic customers have no transactions, so all are at risk. The last one joined mid-campaign.
    tasks = [
        (0, "Completed", 10),
        (1, "Completed", 200),
        (2, "Completed", -5),
        (4, "Completed", 10),
    ]
    tasks += [(3, "In Progress", 30), (3, "Completed", 10)]
    outcomes = ["churned", "active", "active", "active", "churned"]
    data_dir = write_tables(
        tmp_path,
        erp_customers=[
            {
                "name": f"c{n}",
                "email_id": f"{n}@mail.test",
                "website": outcome,
                "creation": days_ago(age),
            }
            for n, (outcome, age) in enumerate(zip(outcomes, [999, 999, 999, 999, 20]))
        ],
        sf_contacts=[
            {
                "sf_contact_id": f"k{n}",
                "email": f"{n}@MAIL.test",
                "created_date": days_ago(999),
            }
            for n in range(5)
        ],
        sf_tasks=[
            {
                "sf_contact_id": f"k{n}",
                "status": status,
                "activity_date": days_ago(age).date(),
            }
            for n, status, age in tasks
        ],
    )
    groups = outreach.build_study_groups(
        Warehouse.open(spark, data_dir), AS_OF - timedelta(90)
    ).collect()
    assert sorted((row.task_status, row.churn_label) for row in groups) == [
        ("Completed", 1),
        ("In Progress", 0),
    ]


@pytest.mark.parametrize(
    "rates, verdict",
    [
        ((0.3, 0.5, 0.5), "lower churn"),
        ((0.5, 0.5, 0.5), "no clear effect"),
        ((0.3, 0.4, 0.6), outreach.VERDICT_WITHHELD),
    ],
)
def test_detects_simulated_effect_unless_placebo_check_fails(spark, rates, verdict):
    arms = zip(("Completed", "Not Started", "In Progress"), rates)
    rows = [
        ("High", status, int(n < 500 * rate))
        for status, rate in arms
        for n in range(500)
    ]
    groups = spark.createDataFrame(
        rows, "risk_segment string, task_status string, churn_label int"
    )
    pooled = index_by_key(outreach.compare_with_placebo_check(groups), "risk_segment")[
        outreach.ALL_SEGMENTS
    ]
    assert pooled["verdict"] == verdict
    assert (pooled["churn_difference"], pooled["placebo_difference"]) == pytest.approx(
        (rates[0] - 0.5, rates[1] - rates[2])
    )


def test_task_selection_bias_is_not_reported_as_treatment_effect(spark, sample_dir):
    pooled = index_by_key(retention_ab_test(spark, sample_dir), "risk_segment")[
        outreach.ALL_SEGMENTS
    ]
    assert (
        pooled["verdict"] == "no clear effect"
        and abs(pooled["placebo_z_score"]) < outreach.Z_95
    )


def test_campaigns_count_each_customer_once_in_first_assigned_arm(spark, tmp_path):
    # Synthetic assignments: customer, arm, and days since assignment, contact and account closure.
    assignments = [
        ("stays", "treatment", 200, 190, None),
        ("leaves unreached", "treatment", 200, None, 150),
        ("leaves", "control", 200, None, 111),
        ("leaves", "treatment", 199, 190, 100),
        ("leaves late", "treatment", 200, 190, 110),
        ("had left", "control", 200, None, 201),
        ("too recent", "control", 89, None, 10),
        ("no arm", None, 200, None, None),
        ("unknown", "control", 200, None, None),
    ]

    def age_to_date(age):
        return age and days_ago(age).date()

    data_dir = write_tables(
        tmp_path,
        erp_customers=[{"name": name} for name in {row[0] for row in assignments[:-1]}],
        erp_campaign_assignments=[
            {"assignment_id": n, "campaign": "spring", "customer": name, "arm": arm}
            | {
                "assigned_date": age_to_date(assigned),
                "contacted_date": age_to_date(contacted),
            }
            for n, (name, arm, assigned, contacted, _) in enumerate(assignments)
        ],
        erp_account_closures=[
            {"customer": name, "closed_date": age_to_date(closed)}
            for name, *_, closed in assignments
        ],
    )
    result = index_by_key(campaign_effects(spark, data_dir), "campaign")["spring"]
    assert [
        result[f"{arm}_{metric}"]
        for arm in ("treated", "control")
        for metric in ("customers", "churned")
    ] == [3, 1, 1, 1]
    assert (result["churn_difference"], result["effect_on_reached"]) == pytest.approx(
        (-2 / 3, -1)
    )


def test_payload_source_requires_single_valid_json_object(spark):
    # All but the first three payloads are deliberately malformed or do not match the expected schema.
    valid = [
        '{"source":"a"}',
        ' {"x":[1,{"source":2}],"source":"a","seal":"x"}\n',
        '{"source":"\\u0061"}',
    ]
    invalid = [
        '{"source":"a"},"x":1',
        '{"source":"a"},"complete":true} junk',
        '{"source":"a","n":NaN}',
        '{"source":"a"},{"seal":1}] junk',
        '{"source":"a"},{"source":"a"}',
        '{"source":"a"}]',
        '{"source":"a"} x',
        '{"source":"a",}',
        '{"source":"a","n":01}',
        '{"source":"a","n":tru}',
        '{"source":"a"',
        "{'source':'a'}",
        '[{"source":"a"}]',
        '"{\\"source\\":\\"a\\"}"',
        '{"source":1}',
        '{"Source":"a"}',
        "null",
        "",
        None,
    ]
    events = spark.createDataFrame(
        [(payload,) for payload in valid + invalid], "event_data string"
    )
    assert dict(with_payload_source(events).collect()) == dict.fromkeys(
        valid, "a"
    ) | dict.fromkeys(invalid)


def test_month_ends_handles_leap_years():
    assert month_ends(date(2024, 3, 31), 3) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]


def test_backfill_skips_existing_dates_unless_recomputing(spark, lake, tmp_path):
    def create_warehouse(num_customers):
        customers = [{"name": f"c{n}"} for n in range(num_customers)]
        return Warehouse.open(
            spark, write_tables(tmp_path / str(num_customers), erp_customers=customers)
        )

    def count_rows_by_date(history):
        return [
            count
            for _, count in sorted(history.groupBy("as_of_date").count().collect())
        ]

    dates = month_ends(AS_OF, 3)
    initial_warehouse = create_warehouse(1)
    updated_warehouse = create_warehouse(2)
    backfill_features(initial_warehouse, lake, dates[:2])
    assert count_rows_by_date(backfill_features(updated_warehouse, lake, dates)) == [
        1,
        1,
        2,
    ]
    assert count_rows_by_date(
        backfill_features(updated_warehouse, lake, dates[:1], recompute=True)
    ) == [2, 1, 2]
    assert count_rows_by_date(backfill_features(initial_warehouse, lake, dates)) == [
        2,
        1,
        2,
    ]
