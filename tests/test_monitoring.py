"""Tests for edge cases in monitoring alerts and prediction distributions."""

import logging

import pytest

from holdfast.monitoring import agreement, probabilities, reports
from holdfast.monitoring.queries import monitoring_alerts
from holdfast.settings import AS_OF
from holdfast.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, index_by_key, run_sql


def predictions(spark, churn_probabilities, score=10):
    rows = [(float(probability), score) for probability in churn_probabilities]
    return spark.createDataFrame(
        rows, "churn_probability double, rule_based_risk_score int"
    )


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_alerts_match_sql_definition_and_have_message_only_when_fired(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    alerts = monitoring_alerts(spark, data_dir).toArrow()
    assert_same_rows(
        alerts.drop_columns("message"),
        run_sql(load_sql_definition("monitoring_checks"), data_dir),
    )
    assert all(bool(row["message"]) == row["fired"] for row in alerts.to_pylist())


def test_alert_does_not_fire_at_exact_threshold(spark, lake, caplog):
    with caplog.at_level(logging.WARNING, "holdfast"):
        report = reports.monitor(
            predictions(spark, [0.7] * 3 + [0.1] * 17), lake, AS_OF
        )
    fired_alerts = (
        reports.check_thresholds(report)
        .where("fired")
        .select("level", "metric")
        .collect()
    )
    assert fired_alerts == [("RECOMMENDATION", "critical_risk_pct")]
    assert "RECOMMENDATION: critical_risk_pct" in caplog.text


def test_report_and_agreement_matrix_match_hand_computed_values(spark):
    # The rules assign all five customers to the Medium tier; the model agrees only for 0.3 and 0.4.
    scored_df = predictions(spark, [0.1, 0.3, 0.4, 0.5, 0.7], score=40)
    assert reports.report(scored_df).first() == pytest.approx(
        (5, 0.4, 0.05**0.5, 0.4, 0.62, 1, 1, 2, 1, 0.4)
    )
    cells = index_by_key(agreement.agreement_matrix(scored_df), "rule_tier", "ml_tier")
    counts = {
        tiers: cell["customer_count"]
        for tiers, cell in cells.items()
        if cell["customer_count"]
    }
    assert len(cells) == 9 and counts == {
        ("Medium", "Low"): 1,
        ("Medium", "Medium"): 2,
        ("Medium", "High"): 2,
    }


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    bins = index_by_key(
        probabilities.compute_histogram(
            predictions(spark, [n / 50 for n in range(51)])
        ),
        "bin",
    )
    assert [bins[n]["customer_count"] for n in range(50)] == [1] * 49 + [2]


def test_histogram_uses_unit_width_range_for_constant_probabilities(spark):
    bins = index_by_key(
        probabilities.compute_histogram(predictions(spark, [0.25] * 4)), "bin"
    )
    assert (bins[0]["bin_low"], bins[49]["bin_high"], bins[25]["customer_count"]) == (
        -0.25,
        0.75,
        4,
    )


def test_trend_line_is_null_for_constant_rule_scores(spark):
    row = probabilities.compute_statistics(
        predictions(spark, [0.1, 0.2, 0.9], score=35)
    ).first()
    assert (row.p50, row.trend_slope, row.trend_intercept) == (0.2, None, None)
