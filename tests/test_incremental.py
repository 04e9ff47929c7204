"""Tests that incrementally maintained tables match a full rebuild."""

from pathlib import Path

import pytest

from holdfast.incremental import batched_table
from holdfast.incremental.batched_table import BatchedTable
from holdfast.incremental.customer_history import CustomerHistory
from holdfast.incremental.customers import CustomerDimension, CustomerTable
from holdfast.incremental.facts import TRACKING_COLUMNS, EngagementFact, TransactionFact
from holdfast.operators import joins
from holdfast.sources.extracts import Extracts
from holdfast.sql_definitions import load_sql_definition
from holdfast.streaming.events import DailyActivity, EventIngestion, Sessions
from holdfast.warehouse import facts
from holdfast.warehouse.models import Warehouse
from holdfast.warehouse.staging import VIEWS, stage
from tests.comparison import assert_same_rows, index_by_key, run_sql
from tests.made_up_tables import build_arrow_table, days_ago


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return Extracts(spark, awkward_dir)


def split_into_two_batches(df):
    """Split alternating rows into two unordered batches, so duplicates and record versions span both."""
    table = df.toArrow()
    return [
        df.sparkSession.createDataFrame(batch) for batch in (table[::2], table[1::2])
    ]


class TestBatchedTable:
    @pytest.fixture
    def table(self, lake):
        return BatchedTable.at(lake, "example", "key string, n int", ["key"])

    @staticmethod
    def write(table, batch_id, values_sql):
        table.write(
            batch_id,
            table.spark.sql(
                f"SELECT * FROM VALUES {values_sql} AS rows(key, n, _deleted)"
            ),
        )

    def test_supports_upserts_deletes_and_time_travel(self, table):
        assert table.read().isEmpty() and table.last_batch() is None
        self.write(table, 1, "('a', 1, false), ('b', 1, false)")
        self.write(table, 2, "('a', 2, false), ('b', 0, true), ('c', 2, false)")
        assert dict(table.read().collect()) == {"a": 2, "c": 2}
        assert dict(table.read(before=2).collect()) == {"a": 1, "b": 1}

    def test_ignores_replayed_batch_and_rejects_out_of_order_batch(self, table):
        self.write(table, 2, "('a', 1, false)")
        self.write(table, 2, "('a', 9, false)")
        assert dict(table.read().collect()) == {"a": 1}
        with pytest.raises(ValueError, match="cannot follow"):
            self.write(table, 1, "('a', 9, false)")

    def test_uncommitted_batch_is_ignored_and_can_be_retried(self, table):
        self.write(table, 1, "('a', 1, false)")
        self.write(table, 2, "('a', 2, false), ('b', 2, false)")
        max(Path(table.path.removeprefix("file:")).glob("*/_SUCCESS")).unlink()
        assert dict(table.read().collect()) == {"a": 1} and table.last_batch() == 1
        self.write(table, 2, "('a', 3, false)")
        assert dict(table.read().collect()) == {"a": 3}

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_compaction_limits_directories_scanned(self, lake, monkeypatch, keys):
        monkeypatch.setattr(batched_table, "FOLDERS_PER_MERGE", 2)
        table = BatchedTable.at(
            lake, "example", "key string, n int", keys, partition="length(key)"
        )
        self.write(table, 1, "('gone', 0, false)" if keys else "('a', 1, false)")
        for batch_id in range(2, 10):
            self.write(table, batch_id, f"('a', {batch_id}, false), ('gone', 0, true)")
        assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 2
        assert sorted(table.read().collect()) == [
            ("a", n) for n in range(9 if keys else 1, 10)
        ]
        assert sorted(table.read(before=4).collect()) == [
            ("a", n) for n in range(3 if keys else 1, 4)
        ]


@pytest.fixture
def opened(monkeypatch):
    """Record the (table, partition) of every directory scanned from the first batch."""
    scanned_partitions = set()
    original_scan = BatchedTable._scan

    def scan_spy(table, directories):
        first_batch_dirs = (
            Path(directory) for directory in directories if "-0000000001" in directory
        )
        scanned_partitions.update(
            (Path(table.path).name, directory.name) for directory in first_batch_dirs
        )
        return original_scan(table, directories)

    monkeypatch.setattr(BatchedTable, "_scan", scan_spy)
    return scanned_partitions


def stage_rows(spark, view, rows):
    table = VIEWS[view].table
    return stage({table: spark.createDataFrame(build_arrow_table(table, rows))}, view)


def test_out_of_order_invoice_batches_match_full_rebuild(raw, lake):
    warehouse = Warehouse(raw)
    batches = split_into_two_batches(warehouse["stg_erp_transactions"])
    for batch_id, batch_df in enumerate([*batches, batches[0]], 1):
        TransactionFact(lake).merge(batch_id, batch_df)
    fact = TransactionFact(lake)
    assert_same_rows(
        fact.read(warehouse.master_records).drop(*TRACKING_COLUMNS),
        warehouse.fct_transactions,
    )
    assert fact.table.changes(3).isEmpty()
    assert fact.loaded_until() == max(
        raw["erp_sales_invoices"].toArrow()["modified"].to_pylist()
    )


def test_invoice_merge_prunes_partitions_by_id(spark, lake, opened):
    invoices = [
        {"name": f"INV-{i * 100_000:010d}", "modified": days_ago(9)} for i in range(12)
    ]
    TransactionFact(lake).merge(1, stage_rows(spark, "stg_erp_transactions", invoices))
    opened.clear()
    updates = [invoices[i] | {"modified": days_ago(1)} for i in (0, -1)]
    assert (
        TransactionFact(lake)
        .merge(2, stage_rows(spark, "stg_erp_transactions", updates))
        .count()
        == 2
    )
    assert len(opened) == 2 and all(
        partition.startswith("_part=") for _, partition in opened
    )


def test_engagement_fact_matches_full_rebuild_after_each_batch(raw, lake):
    warehouse = Warehouse(raw)
    customers = warehouse.master_records
    sessions = split_into_two_batches(warehouse["stg_app_sessions"])
    events = split_into_two_batches(warehouse["stg_app_events"])

    EngagementFact(lake).merge(1, sessions[0], events[0])
    initial_engagement = facts.daily_engagement(
        facts.assign_session_days(sessions[0]), facts.session_events(events[0])
    )
    assert_same_rows(
        EngagementFact(lake).read(customers),
        facts.build_engagement_fact(initial_engagement, customers),
    )

    for batch_id, split_index in [(2, 1), (3, 0)]:
        EngagementFact(lake).merge(batch_id, sessions[split_index], events[split_index])
        assert_same_rows(
            EngagementFact(lake).read(customers), warehouse.fct_digital_engagement
        )


def test_batch_with_late_event_scans_only_affected_month_partitions(
    spark, lake, opened
):
    start_times = {f"s{age}": days_ago(age) for age in range(15, 400, 30)}
    user = {"user_email": "a@mail.test"}

    def merge_batch(batch_id, session_ids):
        sessions = [
            {"id": sid, "session_start": start_times[sid], **user}
            for sid in session_ids
            if batch_id == 1
        ]
        events = [
            {
                "id": f"{batch_id}{sid}",
                "session_id": sid,
                "event_timestamp": start_times[sid],
            }
            for sid in session_ids
        ]
        events = [event | user | {"event_type": "login"} for event in events]
        staged_dfs = stage_rows(spark, "stg_app_sessions", sessions), stage_rows(
            spark, "stg_app_events", events
        )
        EngagementFact(lake).merge(batch_id, *staged_dfs)
        for job in (EventIngestion, DailyActivity, Sessions):
            job(lake).merge(
                batch_id,
                spark.createDataFrame(build_arrow_table("sb_app_events", events)),
            )

    merge_batch(1, start_times)
    opened.clear()
    merge_batch(2, ["s15", "s375"])
    scanned = {
        (table, partition)
        for table, partition in opened
        if table != "engagement_waiting_events"
    }
    assert {partition for _, partition in scanned} == {
        "_part=202401",
        "_part=202301",
    } and len(scanned) == 12
    for table in (
        EngagementFact(lake).table,
        DailyActivity(lake).table,
        Sessions(lake).table,
    ):
        assert (
            sorted(row.event_count for row in table.read().collect())
            == [1] * 11 + [2] * 2
        )


@pytest.mark.parametrize("sieve_bits, recounted", [(1 << 24, 2), (1, 41)])
def test_late_event_recomputes_only_affected_day(
    spark, lake, monkeypatch, sieve_bits, recounted
):
    timestamp = days_ago(15)
    input_counts = []
    original_daily_engagement = facts.daily_engagement
    sessions = [
        {"id": f"s{n}", "session_start": timestamp, "user_email": f"{n}@mail.test"}
        for n in range(40)
    ]
    login = {
        "event_timestamp": timestamp,
        "event_type": "login",
        "user_email": "0@mail.test",
    }
    events = [{"id": f"e{n}", "session_id": f"s{n % 40}", **login} for n in range(41)]

    def daily_engagement_spy(sessions_df, events_df):
        input_counts.append((sessions_df.count(), events_df.count()))
        return original_daily_engagement(sessions_df, events_df)

    fact = EngagementFact(lake)
    fact.merge(
        1,
        stage_rows(spark, "stg_app_sessions", sessions),
        stage_rows(spark, "stg_app_events", events[:40]),
    )
    monkeypatch.setattr(facts, "daily_engagement", daily_engagement_spy)
    monkeypatch.setattr(joins, "SIEVE_BITS", sieve_bits)
    fact.merge(
        2,
        stage_rows(spark, "stg_app_sessions", []),
        stage_rows(spark, "stg_app_events", events[40:]),
    )
    assert input_counts == [(1, recounted)]
    assert sorted(row.event_count for row in fact.table.read().collect()) == [
        1
    ] * 39 + [2]


def test_stale_update_does_not_restore_deleted_customer(spark, lake):
    def build_df(table, *rows):
        return spark.createDataFrame(build_arrow_table(table, list(rows)))

    def build_change_df(change_id, change_type, age):
        row = {
            "change_id": change_id,
            "change_type": change_type,
            "name": "c1",
            "modified": days_ago(age),
        }
        return build_df("erp_customer_changes", row)

    customers = CustomerTable(lake)
    customers.start(build_df("erp_customers", {"name": "c1", "modified": days_ago(9)}))
    customers.apply(1, build_change_df(2, "delete", 5))
    customers.apply(2, build_change_df(1, "update", 7))
    assert customers.read().isEmpty()
    customers.apply(3, build_change_df(3, "insert", 5))
    assert index_by_key(customers.read(), "name")["c1"]["last_change_id"] == 3


def test_scd2_history_handles_late_and_duplicate_changes(raw, lake, awkward_dir):
    history = CustomerHistory(lake)
    history.start(raw["erp_customers"])
    batches = split_into_two_batches(raw["erp_customer_changes"])
    for batch_id, changes in enumerate([*batches, batches[0]], 1):
        history.apply(batch_id, changes)
    assert_same_rows(
        history.table.read(),
        run_sql(load_sql_definition("customer_history_scd2"), awkward_dir),
    )


def test_customer_dimension_merges_changes_incrementally(raw, lake, awkward_dir):
    dimension = CustomerDimension(lake)
    dimension.start(raw["erp_customers"], raw["sf_contacts"])
    batches = split_into_two_batches(raw["erp_customer_changes"])
    for batch_id, changes in enumerate([*batches, batches[0]], 1):
        dimension.merge(batch_id, changes, raw["sf_contacts"])
    merge_sql = load_sql_definition("dim_customer_merge")
    expected_sql = f"SELECT * EXCLUDE (merge_action) FROM ({merge_sql}) WHERE merge_action <> 'deleted'"
    assert_same_rows(dimension.read(), run_sql(expected_sql, awkward_dir))
    assert_same_rows(
        dimension.records.read(),
        run_sql(load_sql_definition("customer_changes_apply"), awkward_dir),
    )
    assert dimension.table.changes(3).isEmpty()
