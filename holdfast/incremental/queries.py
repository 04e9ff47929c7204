"""Change feed jobs that read a directory of extracts including ``erp_customer_changes``.

Rerunning a job with the same ``output_dir`` merges a new feed as the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.incremental.customer_history import CustomerHistory
from holdfast.incremental.customers import CHANGE_FEED, CustomerDimension, CustomerTable
from holdfast.incremental.journal import LoadJournal
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake


def customer_changes_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes, and return the customer table."""
    raw = Extracts(spark, data_dir)
    lake = Lake(spark, output_dir)
    customers = CustomerTable(lake)
    journal = LoadJournal.at(lake, "customer_table")
    customers.start(raw["erp_customers"])
    journal.take(
        {CHANGE_FEED: raw[CHANGE_FEED]},
        lambda load: customers.apply(load.number, load.tables[CHANGE_FEED]),
    )
    return customers.read()


def customer_history_scd2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history: every version of each customer record with its validity interval."""
    raw = Extracts(spark, data_dir)
    history = CustomerHistory(Lake(spark, output_dir))
    history.start(raw["erp_customers"])
    history.take(raw[CHANGE_FEED])
    return history.table.read()


def dim_customer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the unified dimension and report each customer's merge action."""
    raw = Extracts(spark, data_dir)
    dimension = CustomerDimension(Lake(spark, output_dir))
    dimension.start(raw["erp_customers"], raw["sf_contacts"])
    return dimension.merge_report(dimension.take(raw[CHANGE_FEED], raw["sf_contacts"]))
