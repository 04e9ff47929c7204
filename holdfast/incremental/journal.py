"""Write-ahead journal that merges each load exactly once, even if a run is interrupted."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.expressions import aliased_columns
from holdfast.incremental.batched_table import COMPRESSION
from holdfast.session import map_concurrently
from holdfast.sources import files
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES


def _table_checksum(columns: Iterable[str]) -> str:
    """Return a SQL aggregate that fingerprints a table's contents, independent of row order."""
    row_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )
    return f"count(*) || '-' || coalesce(sum(CAST({row_hash} AS decimal(38))), 0)"


@dataclass(frozen=True)
class Load:
    """A set of raw tables ingested together. ``number`` is the sequential load ID, starting at 1."""

    number: int
    as_of: date | None
    tables: Mapping[str, DataFrame]


@dataclass(frozen=True)
class LoadJournal:
    """Journal of one job's loads. Each load is copied here and committed atomically before it is merged.

    An interrupted merge is replayed from that copy with its original load ID before the next load is
    merged. Tables that were already ingested are detected by checksum and skipped.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, lake: Lake, job_name: str) -> LoadJournal:
        return cls(lake.spark, lake.path("_loads", job_name))

    def take(
        self,
        tables: Mapping[str, DataFrame],
        merge_fn: Callable[[Load], object],
        as_of: date | None = None,
    ) -> int:
        """Commit raw tables, call ``merge_fn`` on each pending load in order, and return the latest load ID.

        A load is committed only if it has new data or a later ``as_of`` than the latest load.
        """
        latest_load_id = self._accept(tables, as_of)
        for load_id in range(self.merged() + 1, latest_load_id + 1):
            merge_fn(self._load(load_id))
            files.write_text_atomic(self.spark, f"{self.folder}/merged/{load_id}", "")
        return latest_load_id

    def merged(self) -> int:
        """Return the number of fully merged loads."""
        return self._count("merged")

    def delivered(self, table: str, before: int) -> DataFrame:
        """Return a raw table's rows from all loads with an ID lower than ``before``."""
        entries = (self._entry(load_id)["tables"] for load_id in range(1, before))
        return self._read(
            table, [entry[table]["folder"] for entry in entries if table in entry]
        )

    def _accept(self, tables: Mapping[str, DataFrame], as_of: date | None) -> int:
        entries = [
            self._entry(load_id) for load_id in range(1, self._count("accepted") + 1)
        ]
        seen = {
            (name, copy["fingerprint"])
            for entry in entries
            for name, copy in entry["tables"].items()
        }
        copies = dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda item: self._copy(*item), tables.items()
                ),
            )
        )
        new_tables = {
            name: copy
            for name, copy in copies.items()
            if (name, copy["fingerprint"]) not in seen
        }
        last_date = entries[-1]["as_of"] if entries else ""
        business_date = max(last_date, as_of.isoformat() if as_of else "")
        if not new_tables and business_date == last_date:
            return len(entries)
        entry = json.dumps({"as_of": business_date, "tables": new_tables})
        files.write_text_atomic(
            self.spark, f"{self.folder}/accepted/{len(entries) + 1}", entry
        )
        return len(entries) + 1

    def _copy(self, table: str, df: DataFrame) -> dict[str, str]:
        folder = f"{table}/{uuid.uuid4().hex}"
        observation = Observation()
        columns = RAW_TABLES[table].types
        df = df.select(*columns).observe(
            observation, *aliased_columns(fingerprint=_table_checksum(columns))
        )
        df.write.parquet(f"{self.folder}/{folder}", compression=COMPRESSION)
        return {"folder": folder, **observation.get}

    def _count(self, status: str) -> int:
        return sum(
            name.isdigit()
            for name in files.list_dir(self.spark, f"{self.folder}/{status}")
        )

    def _entry(self, load_id: int) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/accepted/{load_id}")
        )

    def _load(self, load_id: int) -> Load:
        entry = self._entry(load_id)
        tables = {
            name: self._read(name, [copy["folder"]])
            for name, copy in entry["tables"].items()
        }
        return Load(
            load_id,
            date.fromisoformat(entry["as_of"]) if entry["as_of"] else None,
            tables,
        )

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromDDL(RAW_TABLES[table].schema))
        return reader.parquet(*(f"{self.folder}/{folder}" for folder in folders))
