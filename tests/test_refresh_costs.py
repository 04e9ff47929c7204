"""Test that the daily run avoids unnecessary event shuffles and prepares training data concurrently."""

import math
import re
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest

from holdfast.ml import features
from holdfast.ml.dataset import Dataset
from holdfast.ml.features import CAPPED_INPUTS, MODEL_INPUTS
from holdfast.operators import ordered
from holdfast.session import materialize
from holdfast.warehouse import facts
from tests.comparison import get_query_plan


def generate_inputs(num_rows):
    """Generate model inputs with negative, zero and positive means, ties and varying null rates.

    Larger tables also contain NaN and infinities.
    """
    rng, columns = np.random.default_rng(num_rows), {}
    for i, name in enumerate(MODEL_INPUTS):
        values = rng.normal(5 * (i % 3 - 1), 2, num_rows).round(1)
        values[10:13] = [math.nan, math.inf, -math.inf][: len(values[10:13])]
        columns[name] = pa.array(values, mask=rng.random(num_rows) < i % 5 / 4)
    ids = [f"c{i}" for i in range(num_rows)]
    return pa.table(
        {"unified_customer_id": ids, "churn_label": np.arange(num_rows) % 2, **columns}
    )


@pytest.mark.parametrize("size", [1, 6, 47])
def test_scaling_from_uncapped_ranks_matches_capped_and_imputed_inputs(spark, size):
    df = materialize(spark.createDataFrame(generate_inputs(size)))
    ranked = features.RankedInputs.of(df)
    for bounds in (-1.0, 4.5), (2.0, 6.0), (-6.0, -3.0), (-math.inf, math.nan):
        outlier_bounds = dict.fromkeys(CAPPED_INPUTS, bounds)
        imputed = features.fill_missing_values(
            features.cap_outliers(df, outlier_bounds)
        ).toArrow()
        scaling = ranked.scaling(outlier_bounds)
        assert [*scaling] == [*MODEL_INPUTS]
        for name in MODEL_INPUTS:
            q1, median, q3 = np.percentile(imputed[name].to_numpy(), [25, 50, 75])
            assert scaling[name] == pytest.approx((median, q3 - q1 or 1.0), abs=1e-12)


@pytest.fixture(scope="module")
def inputs(spark):
    return materialize(spark.createDataFrame(generate_inputs(400)))


def test_rankings_for_scaling_and_outlier_bounds_run_concurrently(inputs, monkeypatch):
    ranking_barrier = Barrier(2, timeout=60)

    def materialize_after_barrier(df):
        ranking_barrier.wait()
        return materialize(df)

    monkeypatch.setattr(ordered, "materialize", materialize_after_barrier)
    assert Dataset.prepare(inputs, hold_out=False).training.size == 400


def test_daily_engagement_uses_skew_join_without_extra_event_shuffle(
    spark, configured, cluster_plans
):
    sessions_df = spark.range(100).selectExpr(
        "string(id) AS session_id",
        "'phone' AS device_type",
        "id || '@mail.test' AS customer_email",
        "DATE '2024-01-01' AS engagement_date",
        "60L AS duration_seconds",
    )
    events_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "string(id % 10000) AS event_id",
        "string(if(id % 10000 < 100, id % 10000, 0)) AS session_id",
        "md5(string(id % 5)) AS event_type",
    )
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    with configured(skew_settings):
        daily_df = facts.daily_engagement(sessions_df, events_df)
        counts = sorted(
            (row.event_count, row.unique_event_types) for row in daily_df.collect()
        )
        plan = get_query_plan(daily_df).split("Initial Plan")[0]
    assert counts == [(1, 1)] * 99 + [(9901, 5)]
    assert "skew=true" in plan
    assert not re.search(r"hashpartitioning\(session_id#\d+, event_type", plan)
