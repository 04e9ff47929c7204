"""Compare streaming jobs with reference results under out-of-order input and injected failures."""

import shutil
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.cli import main
from holdfast.ml.features import MODEL_INPUTS, Preprocessor
from holdfast.ml.predictions import with_prediction
from holdfast.settings import AS_OF
from holdfast.sources.bronze import ingest
from holdfast.sources.extracts import Extracts
from holdfast.streaming.events import DailyActivity, EventIngestion, Sessions
from holdfast.streaming.scores import LivePredictions, LiveRiskScores
from holdfast.warehouse.models import Warehouse
from tests.comparison import assert_same_rows, index_by_key


@pytest.fixture
def replay(awkward_dir, tmp_path):
    """Stream a table as three files. The second micro-batch fails after its merge and is retried."""

    def run(job):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source_table = pq.read_table(f"{awkward_dir}/{job.source}.parquet")
        for part in range(3):
            pq.write_table(source_table[part::3], input_dir / f"{part}.parquet")
        original_merge = job.merge

        def merge_then_crash(batch_id, batch_df):
            original_merge(batch_id, batch_df)
            if batch_id == 2:
                raise ConnectionError("crash for the test")

        job.merge = merge_then_crash
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            job.drain(str(input_dir), files_per_batch=1)
        job.merge = original_merge
        job.drain(str(input_dir), files_per_batch=1)
        assert job.table.last_batch() == 3
        return job.read()

    return run


@pytest.fixture(scope="module")
def events(awkward_dir):
    """Return the deduplicated events, keyed by ID."""
    return {
        row["id"]: row
        for row in pq.read_table(f"{awkward_dir}/sb_app_events.parquet").to_pylist()
    }


def normalize_user_email(event):
    return event["user_email"].strip(" ").lower()


def is_late(event):
    return bool(event["created_at"]) and event["created_at"] - event[
        "event_timestamp"
    ] > timedelta(hours=48)


def test_events_are_ingested_exactly_once_and_unchanged(replay, lake, events):
    ingested_df = replay(EventIngestion(lake))
    assert ingested_df.where(
        "_ingested_at IS NULL OR _source_system <> 'supabase'"
    ).isEmpty()
    assert (
        index_by_key(ingested_df.drop("_ingested_at", "_source_system"), "id") == events
    )


def test_daily_activity_is_exact_and_late_events_are_quarantined(replay, lake, events):
    job = DailyActivity(lake)
    actual = index_by_key(replay(job), "customer_email", "activity_date")
    events_by_user_day = defaultdict(list)
    for event in events.values():
        if not is_late(event):
            events_by_user_day[
                normalize_user_email(event), event["event_timestamp"].date()
            ].append(event)
    assert actual.keys() == events_by_user_day.keys()
    for key, group in events_by_user_day.items():
        timestamps = [event["event_timestamp"] for event in group]
        event_types, session_ids = (
            {event[name] for event in group} for name in ("event_type", "session_id")
        )
        expected = [
            *key,
            len(group),
            len(event_types),
            len(session_ids - {None}),
            min(timestamps),
            max(timestamps),
        ]
        assert list(actual[key].values()) == expected
    assert index_by_key(job.late.read(), "id") == {
        key: event for key, event in events.items() if is_late(event)
    }


def test_late_events_extend_and_merge_sessions(replay, lake, events):
    sessions = []
    for user, ts in sorted(
        (normalize_user_email(event), event["event_timestamp"])
        for event in events.values()
    ):
        if (
            not sessions
            or sessions[-1][0] != user
            or ts - sessions[-1][1][-1] > timedelta(minutes=30)
        ):
            sessions.append((user, []))
        sessions[-1][1].append(ts)
    expected = [
        (
            user,
            timestamps[0],
            timestamps[-1],
            len(timestamps),
            int((timestamps[-1] - timestamps[0]).total_seconds()),
        )
        for user, timestamps in sessions
    ]
    actual = replay(Sessions(lake)).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_streaming_risk_scores_match_batch_scores(spark, replay, lake, awkward_dir):
    warehouse = Warehouse.open(spark, awkward_dir)
    scores_df = replay(LiveRiskScores(warehouse, lake))
    assert_same_rows(scores_df, warehouse.scored_customers.select(*scores_df.columns))


def test_new_as_of_date_reuses_ingested_data_without_rereading_input(
    spark, lake, awkward_dir, tmp_path
):
    shutil.copy(f"{awkward_dir}/erp_sales_invoices.parquet", tmp_path)
    input_glob = str(tmp_path / "*.parquet")
    LiveRiskScores(Warehouse.open(spark, awkward_dir), lake).drain(input_glob)

    later_warehouse = Warehouse.open(spark, awkward_dir, AS_OF + timedelta(45))
    job = LiveRiskScores(later_warehouse, lake)
    job.merge = lambda batch_id, batch_df: pytest.fail("the inbox was read again")
    job.drain(input_glob)
    assert_same_rows(
        job.read(), later_warehouse.scored_customers.select(*job.read().columns)
    )


def test_events_ingested_by_stream_command_appear_in_staging(
    spark, lake, awkward_dir, empty_dir, tmp_path, events
):
    ingest(Extracts(spark, empty_dir), lake)
    shutil.copy(f"{awkward_dir}/sb_app_events.parquet", tmp_path)
    assert (
        main(
            [
                "stream",
                "land-events",
                "--lake",
                lake.root,
                "--inbox",
                str(tmp_path / "*.parquet"),
                "--once",
            ]
        )
        == 0
    )
    assert (
        index_by_key(
            Warehouse.open(spark, lake.root)["stg_app_events"], "event_id"
        ).keys()
        == events.keys()
    )
