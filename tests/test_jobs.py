"""Tests for the warehouse build, the daily refresh and the CLI."""

import json

import pytest
from holdfast.cli import main
from holdfast.ml.scoring import PREDICTIONS_TABLE
from holdfast.monitoring.reports import HISTORY_TABLE
from holdfast.plans import refresh
from holdfast.plans.build import TABLE_LAYERS, build_warehouse
from holdfast.quality import column_tests
from holdfast.settings import AS_OF
from holdfast.sources.bronze import INGESTION_AUDIT_TABLE
from holdfast.sources.extracts import Extracts
from holdfast.warehouse.models import Warehouse
from tests.comparison import roc_auc
from tests.made_up_tables import REFERENCE_TIMESTAMP, write_tables


def command(run, *args, as_of=AS_OF) -> int:
    return main(
        [*args, "--lake", run.lake.root, "--name", run.lake.name, "--as-of", str(as_of)]
    )


def test_refresh_fails_on_missing_extract_and_succeeds_on_retry(lake, tmp_path):
    tables = {
        "erp_customers": [{"name": "c1"}],
        "erp_sales_invoices": [{"name": "i1", "customer": "c1"}],
    }
    data_dir = write_tables(tmp_path / "extracts", **tables)
    (tmp_path / "extracts" / "erp_sales_invoices.parquet").unlink()
    args = [
        "refresh",
        "--extracts",
        data_dir,
        "--lake",
        lake.root,
        "--name",
        lake.name,
        "--until",
        "warehouse",
    ]

    assert main(args) == 1
    failed_df = lake.read(*INGESTION_AUDIT_TABLE).where("error IS NOT NULL")
    assert [row.table_name for row in failed_df.collect()] == ["erp_sales_invoices"]
    assert lake.tables("bronze") == ["erp_customers"] and lake.tables("gold") == []

    write_tables(tmp_path / "extracts", **tables)
    assert main(args) == 0
    assert lake.read("gold", "customer_360").first().total_transactions == 1


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "dim_product",
                "--data",
                awkward_dir,
                "--to",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9


def test_strict_build_skips_only_models_downstream_of_failed_test(
    spark, lake, tmp_path
):
    duplicates = [{"name": "i1", "customer": "c1", "modified": REFERENCE_TIMESTAMP}] * 2
    data_dir = write_tables(
        tmp_path / "extracts",
        erp_customers=[{"name": "c1"}],
        erp_sales_invoices=duplicates,
    )
    build = build_warehouse(Extracts(spark, data_dir), lake, AS_OF, strict=True)
    assert column_tests.get_failed_models(build.test_results) == {
        "stg_erp_transactions"
    }
    assert build.skipped == [
        "fct_transactions",
        *(table for table in TABLE_LAYERS if TABLE_LAYERS[table] == "gold"),
    ]
    assert "fct_support_cases" in lake.tables("silver") and lake.tables("gold") == []


def test_failing_rows_are_stored_in_full_and_overwritten_by_next_run(
    spark, lake, tmp_path, empty_dir
):
    branches = [
        {"branch_id": "b1", "region": "North"},
        {"branch_id": "b1"},
        {"branch_id": "b2"},
        {},
    ]
    data_dir = write_tables(tmp_path / "extracts", gs_branches=branches)
    tests = [
        test for test in column_tests.DECLARED_TESTS if test.model == "stg_branches"
    ]

    column_tests.store_failures(Warehouse.open(spark, data_dir), lake, tests)
    failures = [
        (row.test, json.loads(row.failing_row))
        for row in lake.read("audit", "failing_rows").collect()
    ]
    actual = {(test, row["branch_id"], row["region"]) for test, row in failures}
    assert actual == {
        ("unique", "b1", "North"),
        ("unique", "b1", None),
        ("not_null", None, None),
    }

    column_tests.store_failures(Warehouse.open(spark, empty_dir), lake, tests)
    assert lake.read("audit", "failing_rows").isEmpty()
