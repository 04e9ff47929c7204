"""Not-null and uniqueness tests for the staging, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    explode_rows,
    case_when,
    literal,
    aliased_columns,
)
from holdfast.operators.joins import semi_join
from holdfast.operators.sets import create_literal_df, union_all
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import Warehouse


class ColumnTest(NamedTuple):
    model: str
    column_name: str
    test: str
    severity: str = "error"


KEY_COLUMNS = {
    "stg_erp_customers": "customer_id",
    "stg_erp_products": "product_id",
    "stg_erp_transactions": "transaction_id",
    "stg_sf_contacts": "contact_id",
    "stg_sf_cases": "case_id",
    "stg_sf_tasks": "task_id",
    "stg_app_sessions": "session_id",
    "stg_app_events": "event_id",
    "stg_branches": "branch_id",
    "stg_customer_notes": "note_id",
    "dim_customer_unified": "unified_customer_id",
    "dim_geography": "geography_key",
    "dim_product": "product_key",
    "fct_transactions": "transaction_key",
    "fct_support_cases": "case_key",
    "fct_digital_engagement": "engagement_key",
    "customer_360": "unified_customer_id",
    "customer_features": "unified_customer_id",
    "high_risk_customers": "unified_customer_id",
}
DECLARED_TESTS = (
    *(
        ColumnTest(*key, test)
        for key in KEY_COLUMNS.items()
        for test in ("not_null", "unique")
    ),
    ColumnTest("stg_erp_transactions", "customer_id", "not_null"),
    ColumnTest("stg_customer_notes", "customer_email", "not_null"),
    ColumnTest("bridge_customer_ids", "unified_customer_id", "not_null"),
    ColumnTest("fct_digital_engagement", "unified_customer_id", "not_null"),
    # Invoices for a customer record that was merged into another are orphaned by design.
    ColumnTest("fct_transactions", "unified_customer_id", "not_null", severity="warn"),
)
TEST_KEY = ["model", "column_name", "test"]


def find_failing_values(
    warehouse: Warehouse, tests: Sequence[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per duplicate value and per column with nulls, with the affected row count.

    Each model is read once, and all tests share one aggregation.
    """
    columns = list(dict.fromkeys((test.model, test.column_name) for test in tests))
    indexed_tests = [
        {**test._asdict(), "column_id": columns.index(test[:2])} for test in tests
    ]

    def unpivot_tested_columns(model: str) -> DataFrame:
        model_tests = [test for test in indexed_tests if test["model"] == model]
        columns_by_id = {test["column_id"]: test["column_name"] for test in model_tests}
        unique_filters = [
            f"column_id = {test['column_id']}"
            for test in model_tests
            if test["test"] == "unique"
        ]
        row_exprs = (
            {"column_id": str(i), "failing_value": f"string({name})"}
            for i, name in columns_by_id.items()
        )
        unpivoted_df = warehouse[model].selectExpr(explode_rows(row_exprs))
        return unpivoted_df.where(
            " OR ".join(["failing_value IS NULL", *unique_filters])
        )

    counts_df = (
        union_all(unpivot_tested_columns(model) for model in dict(columns))
        .groupBy("column_id", "failing_value")
        .agg(
            *aliased_columns(
                row_count="count(*)", test="nvl2(failing_value, 'unique', 'not_null')"
            )
        )
        .where("failing_value IS NULL OR row_count > 1")
    )
    tests_df = create_literal_df(counts_df.sparkSession, indexed_tests)
    return counts_df.join(tests_df, ["column_id", "test"]).selectExpr(
        *TEST_KEY, "failing_value", "row_count"
    )


def run_tests(
    warehouse: Warehouse, tests: Sequence[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per test with its ``failures`` count and a ``status`` of pass, warn or fail."""
    return summarize_test_results(find_failing_values(warehouse, tests), tests)


def summarize_test_results(
    failing_df: DataFrame, tests: Sequence[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Aggregate the output of :func:`find_failing_values` into one result per test."""
    counts_df = failing_df.groupBy(*TEST_KEY).agg(
        *aliased_columns(failures="sum(if(test = 'unique', 1, row_count))")
    )
    status = case_when(
        [("failures IS NULL", "pass"), ("severity = 'warn'", "warn")], "fail"
    )
    tests_df = create_literal_df(
        counts_df.sparkSession, (test._asdict() for test in tests)
    )
    return tests_df.join(counts_df, TEST_KEY, "left").selectExpr(
        *TEST_KEY,
        "severity",
        "coalesce(failures, 0) AS failures",
        f"{status} AS status",
    )


def get_failed_models(results_df: DataFrame) -> set[str]:
    """Return the models that failed an error-level test, or an empty set if none did."""
    return {
        row.model
        for row in results_df.where("status = 'fail'").select("model").collect()
    }


def store_failures(
    warehouse: Warehouse, lake: Lake, tests: Sequence[ColumnTest] = DECLARED_TESTS
) -> DataFrame:
    """Overwrite the audit tables ``failing_values`` and ``failing_rows``, and return ``failing_values``.

    Failing rows are serialized in full as JSON because each model has its own schema. Only models
    with a failure are read a second time.
    """
    failing_df = lake.overwrite(
        "audit", "failing_values", find_failing_values(warehouse, tests)
    )

    def get_failing_rows(model: str, column: str, test: str) -> DataFrame:
        df = warehouse[model]
        if test == "not_null":
            df = df.where(f"{column} IS NULL")
        else:
            column_failures_df = failing_df.where(
                f"model = {literal(model)} AND column_name = {literal(column)}"
            )
            df = semi_join(
                df, column_failures_df.selectExpr(f"failing_value AS {column}")
            )
        return df.selectExpr(
            *aliased_exprs(
                model=literal(model), column_name=literal(column), test=literal(test)
            ),
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS failing_row",
        )

    empty_df = failing_df.selectExpr(*TEST_KEY, "failing_value AS failing_row").limit(0)
    failed_tests = failing_df.select(*TEST_KEY).distinct().collect()
    lake.overwrite(
        "audit",
        "failing_rows",
        union_all([empty_df, *(get_failing_rows(*test) for test in failed_tests)]),
    )
    return failing_df
