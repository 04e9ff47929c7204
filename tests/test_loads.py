"""Tests that incremental loads reach the gold tables exactly once, wherever a merge is interrupted."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.cli import main
from holdfast.dashboards.queries import risk_distribution
from holdfast.incremental.batched_table import BatchedTable
from holdfast.incremental.customer_history import CustomerHistory
from holdfast.incremental.customers import CHANGE_FEED, CustomerDimension
from holdfast.incremental.journal import LoadJournal
from holdfast.plans.loads import apply_incremental_load
from holdfast.settings import AS_OF
from holdfast.sources.bronze import ingest
from holdfast.sources.extracts import Extracts
from holdfast.sql_definitions import load_sql_definition
from holdfast.warehouse.models import DATED_MODELS, TABLE_LAYERS, Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import generate_edge_case_rows, write_tables

ROWS = generate_edge_case_rows()
ACTIVITY_TABLES = (
    "erp_sales_invoices",
    "sf_cases",
    "sb_app_sessions",
    "sb_app_events",
    "gs_customer_notes",
)


def command(name, lake, data_dir, as_of=AS_OF) -> int:
    return main(
        [
            name,
            "--extracts",
            data_dir,
            "--lake",
            lake.root,
            "--name",
            lake.name,
            "--as-of",
            str(as_of),
        ]
    )


@contextmanager
def stopping_before(table: str):
    """Inject and expect a failure just before any batch after batch 0 is written to ``table``."""
    original_write = BatchedTable.write

    def write_or_fail(self, batch_id, df):
        if batch_id and self.path.endswith(table):
            raise ConnectionError("stop for the test")
        return original_write(self, batch_id, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BatchedTable, "write", write_or_fail)
        yield


def test_new_load_after_interrupted_load_matches_full_rebuild(
    spark, lake, tmp_path, awkward_dir
):
    static_tables = {
        name: rows
        for name, rows in ROWS.items()
        if name not in (*ACTIVITY_TABLES, CHANGE_FEED)
    }
    first_dir = write_tables(
        tmp_path / "first",
        **static_tables,
        **{name: ROWS[name][::2] for name in ACTIVITY_TABLES},
    )
    second_dir = write_tables(
        tmp_path / "second", **{name: ROWS[name][1::2] for name in ACTIVITY_TABLES}
    )
    with stopping_before("engagement_events"):
        command("merge", lake, first_dir, AS_OF - timedelta(7))
    assert command("merge", lake, second_dir) == 0

    warehouse = Warehouse.open(spark, lake.root)
    assert warehouse.as_of == AS_OF and warehouse.stored.keys() >= {*DATED_MODELS}
    for table in TABLE_LAYERS:
        assert_same_rows(
            warehouse[table], run_sql(load_sql_definition(table), awkward_dir)
        )

    def list_gold_paths():
        return sorted(Path(lake.root.removeprefix("file:")).glob("gold/*/*"))

    paths_before_replay = list_gold_paths()
    assert command("merge", lake, first_dir, AS_OF - timedelta(7)) == 0
    assert list_gold_paths() == paths_before_replay


def test_changes_after_bronze_ingest_remap_earlier_activity_to_new_identities(
    spark, lake, awkward_dir
):
    extracts = Extracts(spark, awkward_dir)
    load_date = AS_OF + timedelta(30)
    ingest(extracts, lake)
    apply_incremental_load(lake, {CHANGE_FEED: extracts[CHANGE_FEED]}, load_date)

    updated_customers = spark.createDataFrame(
        run_sql(load_sql_definition("customer_changes_apply"), awkward_dir)
    )
    rebuilt = Warehouse(
        extracts.present() | {"erp_customers": updated_customers}, load_date
    )
    stored = Warehouse.open(spark, lake.root)
    for table in (
        "customer_360",
        "high_risk_customers",
        "fct_transactions",
        "fct_digital_engagement",
    ):
        assert_same_rows(stored[table], rebuilt[table])
    assert {
        row.snapshot_date for row in risk_distribution(spark, lake.root).collect()
    } == {load_date}


@pytest.mark.parametrize(
    "table", ["live/customer_history", "live/dim_customer_unified"]
)
def test_new_batch_after_interrupted_batch_loses_no_changes(
    spark, lake, tmp_path, awkward_dir, table
):
    source_tables = {name: ROWS[name] for name in ("erp_customers", "sf_contacts")}
    ingest(Extracts(spark, write_tables(tmp_path / "extracts", **source_tables)), lake)
    first_dir, second_dir = (
        write_tables(tmp_path / str(i), **{CHANGE_FEED: ROWS[CHANGE_FEED][i::2]})
        for i in range(2)
    )
    with stopping_before(table):
        command("changes", lake, first_dir)
    assert command("changes", lake, second_dir) == 0

    assert_same_rows(
        CustomerHistory(lake).table.read(),
        run_sql(load_sql_definition("customer_history_scd2"), awkward_dir),
    )
    merge_sql = load_sql_definition("dim_customer_merge")
    expected_sql = f"SELECT * EXCLUDE (merge_action) FROM ({merge_sql}) WHERE merge_action <> 'deleted'"
    assert_same_rows(CustomerDimension(lake).read(), run_sql(expected_sql, awkward_dir))


def test_journal_stores_complete_load_with_zstd_compression(
    spark, awkward_dir, lake, tmp_path
):
    events = Extracts(spark, awkward_dir)["sb_app_events"]
    journal = LoadJournal.at(lake, "events")
    journal.take({"sb_app_events": events}, lambda load: None)
    assert_same_rows(journal.delivered("sb_app_events", before=2), events)
    file_metadata = (pq.read_metadata(path) for path in tmp_path.rglob("*.parquet"))
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}
