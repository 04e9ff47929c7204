"""Test that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from holdfast.catalogue import discover_queries
from holdfast.sql_definitions import PACKAGE_DIR, load_sql_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_DEFINED_QUERIES = [
    name for name in QUERIES if any(PACKAGE_DIR.rglob(f"{name}.sql"))
]

# Reports that still return rows when the input is empty.
FIXED_SHAPE_QUERIES = [
    "bronze_ingestion",
    "warehouse_build",
    "agg_churn_by_segment",
    "executive_kpis",
    "digital_vs_not",
    "relationship_tests",
    "source_freshness",
    "identity_coverage",
    "probability_stats",
    "agreement_matrix",
    "model_monitoring",
]


def assert_matches_definition(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(load_sql_definition(name), data_dir)
    )


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_matches_sql_on_realistic_extracts(spark, sample_dir, name):
    assert_matches_definition(spark, name, sample_dir)


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_matches_sql_on_edge_cases_with_cluster_plans(
    spark, awkward_dir, cluster_plans, name
):
    assert_matches_definition(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", [*FIXED_SHAPE_QUERIES, "probability_histogram", "feature_history_backfill"]
)
def test_matches_sql_on_empty_extracts(spark, empty_dir, name):
    assert_matches_definition(spark, name, empty_dir)
