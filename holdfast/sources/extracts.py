"""Read a folder of extracts, with one file or subfolder per raw table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files
from holdfast.sources.formats import READERS
from holdfast.sources.schemas import RAW_TABLES


class RawTables(Protocol):
    """Looks up raw tables by name. Implemented by extracts, the bronze layer or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class SchemaMismatch(ValueError):
    """A declared column is missing from an extract or has the wrong type."""


def empty_table_sql(schema: str) -> str:
    """Build a query that returns an empty result with the given flat schema."""
    fields = (field.split() for field in schema.split(","))
    return f"SELECT {', '.join(f'cast(NULL AS {dtype}) AS {name}' for name, dtype in fields)} LIMIT 0"


@dataclass(frozen=True)
class Extracts:
    """Raw tables at ``<folder>/<table>.<file_format>``, read with their declared schemas."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return READERS[self.file_format](self.spark, self.path(name), RAW_TABLES[name])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def present(self) -> dict[str, DataFrame]:
        """Return the raw tables found in the folder, validating each against its schema."""
        names = [
            name for name in RAW_TABLES if files.exists(self.spark, self.path(name))
        ]
        for name in names:
            self.check(name)
        return {name: self[name] for name in names}

    def relation(self, name: str) -> str:
        """Return the table reference to use in a view's ``FROM`` clause. Text formats must be ingested first."""
        if self.file_format != "parquet":
            raise ValueError(
                f"Land the {self.file_format} extracts before creating views on them."
            )
        return f"parquet.`{files.qualify_path(self.spark, self.path(name))}`"

    def check(self, name: str) -> None:
        """Validate a Parquet extract against its declared schema. Text formats are validated on read."""
        if self.file_format != "parquet":
            return
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in RAW_TABLES[name].types.items()
            if actual_types.get(column, "").removesuffix("_ntz") != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
