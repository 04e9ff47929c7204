"""Ingest the daily extracts into bronze tables without transformation."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from holdfast.functions.expressions import explode_rows, with_columns, literal
from holdfast.incremental.batched_table import BatchedTable, partition_by_month
from holdfast.session import map_concurrently
from holdfast.sources import files
from holdfast.sources.extracts import Extracts, SchemaMismatch, empty_table_sql
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import (
    AUDIT_SCHEMA,
    EXTRACTS,
    OUTCOMES,
    RAW_TABLES,
    RawTable,
)

log = logging.getLogger(__name__)

INGESTION_AUDIT_TABLE = ("audit", "ingestion")


@dataclass(frozen=True)
class IngestionResult:
    """The result of ingesting one extract."""

    table: RawTable
    row_count: int = 0
    error: str | None = None


class MissingSource(LookupError):
    """A raw table has never been ingested, so downstream tables would be incomplete."""


@dataclass(frozen=True)
class BronzeTables:
    """The raw tables in the bronze layer, including streamed events.

    A table whose extracts have all been empty reads as empty. One never ingested raises ``MissingSource``.
    """

    lake: Lake

    def __getitem__(self, name: str) -> DataFrame:
        if self._has_rows(name):
            df = self.lake.read("bronze", name, self._schema(name))
        else:
            df = self.lake.spark.sql(empty_table_sql(self._schema(name)))
        if (
            name == "sb_app_events"
            and (streamed := get_streamed_events_table(self.lake)).last_batch()
            is not None
        ):
            return df.unionByName(streamed.read().select(*df.columns))
        return df

    def relation(self, name: str) -> str:
        """Return the table reference to use in a view's ``FROM`` clause."""
        if self._has_rows(name):
            return self.lake.relation("bronze", name)
        return f"({empty_table_sql(self._schema(name))})"

    def landed(self) -> list[str]:
        """Return the names of the non-empty bronze tables."""
        return self.lake.tables("bronze")

    def preview(self, num_rows: int = 5) -> dict[str, DataFrame]:
        """Return up to ``num_rows`` rows of each ingested table, keyed by table name."""
        return {
            name: self.lake.read("bronze", name).limit(num_rows)
            for name in self.landed()
        }

    def _has_rows(self, name: str) -> bool:
        if self.lake.has("bronze", name):
            return True
        if files.exists(self.lake.spark, _empty_marker_path(self.lake, name)):
            return False
        raise MissingSource(f"{name} has not been landed in {self.lake.root}.")

    @staticmethod
    def _schema(name: str) -> str:
        return f"{RAW_TABLES[name].schema}, {AUDIT_SCHEMA}"


def _empty_marker_path(lake: Lake, name: str) -> str:
    return lake.path("bronze", f"_delivered_empty/{name}")


def get_streamed_events_table(lake: Lake) -> BatchedTable:
    """Return the bronze table of events streamed in between extracts."""
    schema = f"{RAW_TABLES['sb_app_events'].schema}, {AUDIT_SCHEMA}, event_date date"
    return BatchedTable.at(
        lake,
        "sb_app_events_streamed",
        schema,
        (),
        partition_by_month("event_date"),
        "bronze",
    )


def with_audit_columns(
    df: DataFrame, table: RawTable, ingested_at: datetime
) -> DataFrame:
    return with_columns(
        df,
        _ingested_at=literal(ingested_at),
        _source_system=literal(table.source_system),
    )


def ingest(
    extracts: Extracts, lake: Lake, run_date: date | None = None, outcomes: bool = True
) -> DataFrame:
    """Overwrite each bronze table with its extract, then write and return one audit row per table.

    An extract that is empty, missing or fails schema validation leaves the existing table in place. A
    failure does not stop the other tables; its cause is recorded in the audit's ``error`` column. If
    ``outcomes`` is true, account closures and campaign assignments are also ingested when present.
    """
    started_at = datetime.now(timezone.utc)
    lake.namespace("bronze")
    outcome_tables = (
        table
        for table in OUTCOMES
        if outcomes and files.exists(lake.spark, extracts.path(table.name))
    )
    tables = [*EXTRACTS, *outcome_tables]
    results = map_concurrently(
        lake.spark,
        lambda table: _ingest_extract(extracts, lake, table, started_at),
        tables,
    )
    audit = (
        {
            "table_name": literal(result.table.name),
            "source_system": literal(result.table.source_system),
            "row_count": f"bigint({result.row_count})",
            "status": literal("OK" if result.row_count else "EMPTY"),
            "tables_loaded": f"bigint({sum(r.row_count > 0 for r in results)})",
            "total_rows": f"bigint({sum(r.row_count for r in results)})",
            "error": f"string({literal(result.error)})",
        }
        for result in results
    )
    audit = lake.spark.sql(f"SELECT {explode_rows(audit)}")
    dated_audit_df = with_columns(
        audit, run_date=literal(run_date or started_at.date())
    )
    lake.replace_dates(*INGESTION_AUDIT_TABLE, dated_audit_df, "run_date")
    return audit


def failures(audit_df: DataFrame) -> dict[str, str]:
    """Return the error message of each failed ingestion, keyed by table name."""
    return dict(
        audit_df.where("error IS NOT NULL").select("table_name", "error").collect()
    )


def _ingest_extract(
    extracts: Extracts, lake: Lake, table: RawTable, started_at: datetime
) -> IngestionResult:
    try:
        extracts.check(table.name)
        df = extracts[table.name]
        if df.isEmpty():
            if not files.exists(lake.spark, _empty_marker_path(lake, table.name)):
                files.write_text(
                    lake.spark,
                    _empty_marker_path(lake, table.name),
                    started_at.isoformat(),
                )
            return IngestionResult(table)
        lake.swap_in(
            "bronze",
            table.name,
            with_audit_columns(df, table, started_at),
            "_source_system",
        )
        # Counting the written table reads only the Parquet footers.
        return IngestionResult(
            table, lake.read("bronze", table.name, table.schema).count()
        )
    except (PySparkException, Py4JJavaError, SchemaMismatch) as error:
        log.exception("Could not land %s.", table.name)
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        return IngestionResult(table, error=str(cause).splitlines()[0])
