"""Build, test and write all silver and gold tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    literal,
    aliased_columns,
)
from holdfast.operators.sets import union_all
from holdfast.quality.column_tests import DECLARED_TESTS, get_failed_models, run_tests
from holdfast.session import map_concurrently, materialize
from holdfast.sources.bronze import BronzeTables
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake
from holdfast.warehouse import staging
from holdfast.warehouse.models import BUILT_AT, TABLE_LAYERS, Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS_TABLE = ("audit", "test_results")

# Each step maps tables to their upstream dependencies. Tables in the same step are built concurrently.
BUILD_STEPS = (
    {
        "dim_customer_unified": (
            "stg_erp_customers",
            "stg_sf_contacts",
            "stg_app_sessions",
            "stg_customer_notes",
        ),
        "bridge_customer_ids": (
            "stg_erp_customers",
            "stg_sf_contacts",
            "stg_app_sessions",
        ),
        "dim_geography": ("stg_erp_territories", "stg_branches"),
        "dim_product": ("stg_erp_products",),
    },
    {
        "fct_transactions": ("stg_erp_transactions", "dim_customer_unified"),
        "fct_support_cases": ("stg_sf_cases", "dim_customer_unified"),
        "fct_digital_engagement": (
            "stg_app_sessions",
            "stg_app_events",
            "dim_customer_unified",
        ),
    },
    {
        "customer_360": (
            "fct_transactions",
            "fct_support_cases",
            "fct_digital_engagement",
        )
    },
    {
        "customer_features": ("customer_360",),
        "agg_churn_by_segment": ("customer_360",),
        "high_risk_customers": ("customer_360",),
    },
)


@dataclass(frozen=True)
class BuildResult:
    """The result of a build: the warehouse backed by the stored tables, test results and skipped tables."""

    warehouse: Warehouse
    test_results: DataFrame
    skipped: list[str]

    def summary(self) -> DataFrame:
        """Return the row, customer and failed test counts for each stored table."""

        def compute_table_stats(model: str, df: DataFrame) -> DataFrame:
            has_customer_id = "unified_customer_id" in df.columns
            return df.selectExpr(
                *aliased_exprs(
                    model=literal(model),
                    layer=literal(TABLE_LAYERS[model]),
                    row_count="count(*)",
                    customer_count=(
                        "count(DISTINCT unified_customer_id)"
                        if has_customer_id
                        else "bigint(NULL)"
                    ),
                )
            )

        stats_df = union_all(
            compute_table_stats(*table) for table in self.warehouse.stored.items()
        )
        failures_df = self.test_results.groupBy("model").agg(
            *aliased_columns(failed_tests="count_if(status = 'fail')")
        )
        return stats_df.join(failures_df, "model", "left").fillna(0, ["failed_tests"])


def build_warehouse(
    raw: Extracts | BronzeTables, lake: Lake, as_of: date, strict: bool = False
) -> BuildResult:
    """Create the staging views, overwrite every silver and gold table, and write the test results.

    By default, test failures are only recorded. With ``strict``, tables downstream of a model with
    an error-level failure are skipped and keep their previous version. A table is replaced only
    after its new rows are fully written, so an interrupted build leaves no partial tables.
    """
    warehouse = Warehouse(raw, as_of)
    results: list[DataFrame] = []
    blocked: set[str] = set()

    def run_quality_checks(models: Iterable[str]) -> None:
        tests = [test for test in DECLARED_TESTS if test.model in models]
        if strict and tests:
            results.append(materialize(run_tests(warehouse, tests)))
            blocked.update(get_failed_models(results[-1]))

    staging.create_views(raw, lake)
    run_quality_checks(staging.VIEWS)
    for step in BUILD_STEPS:
        blocked.update(
            [
                table
                for table, dependencies in step.items()
                if blocked.intersection(dependencies)
            ]
        )
        tables = [table for table in step if table not in blocked]
        warehouse = publish_tables(warehouse, lake, tables)
        run_quality_checks(tables)

    skipped = [table for table in TABLE_LAYERS if table not in warehouse.stored]
    if skipped:
        log.error("Failed tests stopped the build of %s.", ", ".join(skipped))
    test_results = lake.overwrite(
        *TEST_RESULTS_TABLE, union_all(results) if strict else run_tests(warehouse)
    )
    return BuildResult(warehouse, test_results, skipped)


def publish_tables(
    warehouse: Warehouse, lake: Lake, tables: Sequence[str]
) -> Warehouse:
    """Write ``tables`` concurrently for the business date and return a warehouse that reads from them."""
    built_at = literal(datetime.now(timezone.utc))

    def write_table(table: str) -> DataFrame:
        timestamped_df = with_columns(warehouse[table], **{BUILT_AT: built_at})
        return lake.overwrite(
            TABLE_LAYERS[table], table, timestamped_df, warehouse.as_of
        ).drop(BUILT_AT)

    return warehouse.with_stored(
        dict(zip(tables, map_concurrently(lake.spark, write_table, tables)))
    )
