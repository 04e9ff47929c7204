"""Entry points for running the identity analyses on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.identity import coverage, fuzzy, matching
from holdfast.warehouse.models import Warehouse


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each source and fact table links to a unified customer."""
    return coverage.compute_link_coverage(Warehouse.open(spark, data_dir))


def customer_totals_via_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals, including the transactions and cases of duplicate records."""
    return coverage.compute_totals_via_bridge(Warehouse.open(spark, data_dir))


def match_phone_or_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customers to CRM contacts on phone or e-mail, keeping unmatched records from both sides."""
    return matching.match_customers_to_contacts(_load_linkable_records(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are linked, directly or transitively, by phone number or e-mail."""
    return matching.build_identity_clusters(_load_linkable_records(spark, data_dir))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate core banking records with the same name and phone number."""
    return matching.duplicate_customers(
        Warehouse.open(spark, data_dir)["stg_erp_customers"]
    )


def fuzzy_duplicate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and branches with near-duplicate names for manual review."""
    warehouse = Warehouse.open(spark, data_dir)
    return fuzzy.build_review_list(
        warehouse["stg_erp_customers"],
        warehouse["stg_sf_contacts"],
        warehouse["stg_branches"],
    )


def _load_linkable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir)
    return matching.build_linkable_records(
        warehouse["stg_erp_customers"], warehouse["stg_sf_contacts"]
    )
