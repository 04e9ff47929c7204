"""Tests that an unresponsive Python worker fails its task instead of hanging the job."""

import time

import pytest

from holdfast.llm.spread import (
    KILL_IDLE_WORKERS_CONF,
    WORKER_TIMEOUT_CONF,
    worker_idle_timeout,
    spill_and_clean_shuffle,
)


def test_idle_timeout_kills_stalled_worker_and_restores_config(spark):
    def stall(group):
        time.sleep(60)
        return group

    original_conf = [
        spark.conf.get(key) for key in (WORKER_TIMEOUT_CONF, KILL_IDLE_WORKERS_CONF)
    ]
    stalling_df = spark.range(1).groupBy("id").applyInArrow(stall, "id long")
    # A local session does not retry tasks, so the killed worker surfaces as an error.
    with pytest.raises(Exception, match="idle timeout"), worker_idle_timeout(
        spark, seconds=1
    ):
        spill_and_clean_shuffle(stalling_df)
    assert [
        spark.conf.get(key) for key in (WORKER_TIMEOUT_CONF, KILL_IDLE_WORKERS_CONF)
    ] == original_conf


def test_existing_session_timeout_is_not_overridden(spark, configured):
    with configured({WORKER_TIMEOUT_CONF: "600s"}), worker_idle_timeout(spark):
        assert (
            spark.conf.get(WORKER_TIMEOUT_CONF),
            spark.conf.get(KILL_IDLE_WORKERS_CONF),
        ) == ("600s", "false")
