"""Entry points for running multi-step jobs on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from holdfast.plans.build import build_warehouse
from holdfast.plans.refresh import DailyRefresh
from holdfast.settings import AS_OF
from holdfast.sources.extracts import Extracts
from holdfast.sources.lake import Lake


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build, test and write the silver and gold tables, and return a summary per table."""
    return build_warehouse(
        Extracts(spark, data_dir), Lake(spark, output_dir), as_of
    ).summary()
