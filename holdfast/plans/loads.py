"""Propagate incremental loads through the merged fact tables to the gold tables used by dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from holdfast.incremental.journal import Load
from holdfast.incremental.merged import MergedTables
from holdfast.plans.build import BUILD_STEPS, publish_tables
from holdfast.sources.bronze import BronzeTables
from holdfast.sources.lake import Lake
from holdfast.warehouse.models import DATED_MODELS, Warehouse


def apply_incremental_load(
    lake: Lake, tables: Mapping[str, DataFrame], as_of: date
) -> None:
    """Merge any raw ``tables`` into the lake, and publish the dimension and the gold tables for ``as_of``.

    The result matches a full build from all data received so far. Existing bronze tables are treated
    as the initial load. Recency changes with the date for every customer, so gold is fully recomputed,
    but from the merged facts rather than raw events.

    Loads are idempotent, and the business date never moves backwards. An interrupted load is completed
    before the next one starts, and a table's previous version stays in use until the new one is complete.
    """
    merged = MergedTables(lake)
    bronze = BronzeTables(lake)
    if merged.is_empty and (ingested_tables := bronze.landed()):
        merged.journal.take(
            {name: bronze[name] for name in ingested_tables}, merged.merge
        )

    def merge_and_publish(load: Load) -> None:
        merged.merge(load)
        warehouse = Warehouse.over_merged(merged, load.as_of)
        for step in BUILD_STEPS:
            warehouse = publish_tables(
                warehouse, lake, [table for table in step if table in DATED_MODELS]
            )

    merged.journal.take(tables, merge_and_publish, as_of)
