"""The layered data lake: Parquet tables at ``<root>/<layer>/<table>``, registered in the catalog."""

from __future__ import annotations

import hashlib
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.expressions import literal
from holdfast.session import new_scratch_dir
from holdfast.sources import files

VERSION_PATTERN = re.compile(r"v(?P<number>\d+)(?:-(?P<day>[\d-]+))?")


class Lake:
    """Tables under one root folder. Each layer maps to the catalog namespace ``<name>_<layer>``.

    The file system is the source of truth, so a new session can resume without a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        """Open the lake at ``root``, or a temporary one in the shared scratch folder."""
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_scratch_dir(spark, "lake"))
        self.name = (
            name or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}"
        )

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def namespace(self, layer: str) -> str:
        """Return the layer's namespace, creating it if it does not exist."""
        namespace = f"{self.name}_{layer}"
        location = literal(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}")
        return namespace

    def location(self, layer: str, table: str) -> str:
        """Return the folder containing the table's current data files."""
        current = self._current(layer, table)
        return (
            f"{self.path(layer, table)}/{current[0]}"
            if current
            else self.path(layer, table)
        )

    def version(self, layer: str, table: str) -> int:
        """Return the table's current version number, or 0 if it was never overwritten."""
        current = self._current(layer, table)
        return int(current["number"]) if current else 0

    def business_date(self, layer: str, table: str) -> date | None:
        """Return the as-of date of the table's current version, if any."""
        current = self._current(layer, table)
        return (
            date.fromisoformat(current["day"]) if current and current["day"] else None
        )

    def has(self, layer: str, table: str) -> bool:
        """Return whether the table has a committed write. Partitions are visible only after commit."""
        names = files.list_dir(self.spark, self.path(layer, table))
        return (
            any("=" in name for name in names)
            or self._current(layer, table) is not None
        )

    def tables(self, layer: str) -> list[str]:
        """List the tables in a layer that have a committed write."""
        names = files.list_dir(self.spark, f"{self.root}/{layer}")
        return [name for name in names if self.has(layer, name)]

    def read(
        self, layer: str, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(layer, table))

    def relation(self, layer: str, table: str) -> str:
        """Return the table reference to use in a view's ``FROM`` clause."""
        return f"parquet.`{self.location(layer, table)}`"

    def overwrite(
        self, layer: str, table: str, df: DataFrame, as_of: date | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the written table.

        Rows are written to a new version folder, which becomes current on commit. Until then, or if the
        write fails, readers see the previous version. Old versions are never deleted.
        """
        next_version = (
            max(
                (int(version["number"]) for version in self._versions(layer, table)),
                default=0,
            )
            + 1
        )
        folder = f"{self.path(layer, table)}/v{next_version:06d}" + (
            f"-{as_of}" if as_of else ""
        )
        df.write.parquet(folder)
        qualified_name = f"{self.namespace(layer)}.{table}"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        schema_ddl = df.schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet LOCATION {literal(folder)}"
        )
        return self.spark.read.schema(df.schema).parquet(folder)

    def swap_in(
        self, layer: str, table: str, df: DataFrame, constant_column: str
    ) -> None:
        """Replace a table only after all new rows are written, so that a failure leaves it intact.

        This relies on dynamic partition overwrite, so the table is a single partition on a constant column.
        """
        self._replace_partitions(layer, table, df, constant_column)
        qualified_name = f"{self.namespace(layer)}.{table}"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({', '.join(' '.join(column) for column in df.dtypes)}) USING parquet "
            f"PARTITIONED BY ({constant_column}) LOCATION {literal(self.path(layer, table))}"
        )
        self.spark.catalog.recoverPartitions(qualified_name)

    def replace_dates(
        self, layer: str, table: str, df: DataFrame, date_column: str
    ) -> DataFrame:
        """Write ``df`` to a date-partitioned history table and return the full table.

        Only the partitions present in ``df`` are overwritten, so reruns are idempotent.
        """
        self._replace_partitions(layer, table, df, date_column)
        return self.read(layer, table, df.schema).selectExpr(*df.columns)

    def stored_dates(self, layer: str, table: str, date_column: str) -> set[date]:
        """Return the partition dates of a history table."""
        names = files.list_dir(self.spark, self.path(layer, table))
        prefix = f"{date_column}="
        return {
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        }

    def replace_view(self, layer: str, view: str, query: str) -> DataFrame:
        """Create or replace a view in the layer's namespace."""
        qualified_name = f"{self.namespace(layer)}.{view}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
        return self.spark.table(qualified_name)

    def _versions(self, layer: str, table: str) -> list[re.Match]:
        return [
            *filter(
                None,
                map(
                    VERSION_PATTERN.fullmatch,
                    files.list_dir(self.spark, self.path(layer, table)),
                ),
            )
        ]

    def _current(self, layer: str, table: str) -> re.Match | None:
        for version in reversed(self._versions(layer, table)):
            if files.is_write_complete(
                self.spark, f"{self.path(layer, table)}/{version[0]}"
            ):
                return version
        return None

    def _replace_partitions(
        self, layer: str, table: str, df: DataFrame, partition_column: str
    ) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(self.path(layer, table))
