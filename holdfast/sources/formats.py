"""Readers and writers for CSV and JSON exports that preserve a table's values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from holdfast.sources.schemas import RawTable

TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # An explicit line separator stops the parser from normalizing CRLF inside quoted values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST", "timeZone": "UTC"}

# Files with multi-line records are not splittable, so cap their size to limit the work per read task.
RECORDS_PER_FILE = 250_000


def write_csv(
    rows: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write RFC 4180 style CSV to a new folder, with the columns sorted by name."""
    writer = rows.select(*sorted(rows.columns)).write.options(
        **CSV_OPTIONS, **TIME_OPTIONS
    )
    writer.options(
        quoteAll=True, emptyValue="", maxRecordsPerFile=records_per_file
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, table: RawTable) -> DataFrame:
    """Read CSV with the declared types, matching columns by name. Empty strings are read as null."""
    options = CSV_OPTIONS | READ_OPTIONS
    header = spark.read.options(**options).csv(path).columns
    if header and header[-1].endswith("\r"):
        del options["lineSep"]
        header = spark.read.options(**options).csv(path).columns
    types = table.types
    schema = ", ".join(
        f"`{column}` {types.get(column, 'string')}" for column in header or types
    )
    return (
        spark.read.schema(schema)
        .options(**options, enforceSchema=False)
        .csv(path)
        .selectExpr(*types)
    )


def write_json(
    rows: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write JSON to a new folder, with one array per file and one record per line."""

    def add_array_delimiters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Add commas between records and array brackets at the writer's file boundaries."""
        records_written = 0
        for batch in batches:
            index_in_file = (
                records_written + np.arange(batch.num_rows)
            ) % records_per_file
            prefixes = pc.if_else(index_in_file == 0, "[\n ", ",")
            suffixes = pc.if_else(index_in_file == records_per_file - 1, "\n]", "")
            lines = pc.binary_join_element_wise(
                prefixes, batch[0].cast(pa.string()), suffixes, ""
            )
            yield pa.record_batch([lines], ["value"])
            records_written += batch.num_rows
        if records_written % records_per_file:
            yield pa.record_batch([pa.array(["]"])], ["value"])

    json_df = rows.select(
        to_json(struct("*"), {**TIME_OPTIONS, "ignoreNullFields": "false"})
    )
    lines_df = json_df.mapInArrow(add_array_delimiters, "value string")
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(folder)


def read_json(spark: SparkSession, path: str, table: RawTable) -> DataFrame:
    """Read files that each contain a JSON array of flat records, using the declared schema."""
    return (
        spark.read.schema(table.schema)
        .options(**READ_OPTIONS, encoding="UTF-8")
        .json(path)
    )


def read_parquet(spark: SparkSession, path: str, table: RawTable) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


READERS = {"parquet": read_parquet, "csv": read_csv, "json": read_json}
WRITERS = {"csv": write_csv, "json": write_json}
