"""Merge-on-read upserts on plain Parquet: one directory per batch; reads return the latest row per key."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from holdfast.operators.dedupe import first_per_key
from holdfast.operators.joins import semi_join
from holdfast.sources import files
from holdfast.sources.lake import Lake

DELETED_COLUMN = "_deleted"
METADATA_FIELDS = [
    StructField("_batch", LongType()),
    StructField(DELETED_COLUMN, BooleanType()),
]
PARTITION_PREFIX = "_part="
# Compact this many directories of similar span into one, so each row is rewritten O(log n) times.
FOLDERS_PER_MERGE = 10
ID_BUCKETS = 1024
# Stored loads consist mostly of ids, which compress poorly with the default codec.
COMPRESSION = "zstd"

# Inclusive range (first, last) of the batches stored in a directory.
Span = tuple[int, int]


def partition_by_month(day: str) -> str:
    """Return a ``yyyyMM`` partition expression for rows that are looked up by date."""
    return f"(year({day}) * 100 + month({day}))"


def partition_by_id_range(record_id: str) -> str:
    """Bucket sequential ids in ranges of 100,000, so a day's records touch few partitions."""
    return f"pmod(hash(left({record_id}, length({record_id}) - 5)), {ID_BUCKETS})"


@dataclass(frozen=True)
class BatchedTable:
    """A table that is updated in numbered batches. Without ``keys`` it is append-only.

    A batch writes only the changed rows and is committed once its directory is complete. An interrupted
    write therefore leaves the previous state readable, and replaying a batch is idempotent.
    ``partition`` is an integer expression derived from a row's keys; lookups use it for partition pruning.
    Without ``rebalance``, each task writes one file per partition, which avoids a shuffle and suits
    tables with few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    partition: str | None = None
    rebalance: bool = True

    @classmethod
    def at(
        cls,
        lake: Lake,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: str | None = None,
        layer: str = "live",
        rebalance: bool = True,
    ) -> BatchedTable:
        """Open a table in the lake. The ``live`` layer separates incremental tables from fully rebuilt ones."""
        return cls(
            lake.spark,
            lake.path(layer, name),
            StructType.fromDDL(schema),
            keys,
            partition,
            rebalance,
        )

    def has(self, batch: int) -> bool:
        return files.is_write_complete(self.spark, self._folder((batch, batch)))

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if the table has never been written."""
        return next((last for _, last in self._spans()), None)

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write and return the rows changed by ``batch``. A row with ``_deleted`` set to true deletes its key."""
        if not self.has(batch):
            last_committed = self.last_batch()
            if last_committed is not None and batch < last_committed:
                raise ValueError(
                    f"Batch {batch} cannot follow batch {last_committed} in {self.path}."
                )
            self._merge_folders()
            deleted_expr = (
                DELETED_COLUMN
                if DELETED_COLUMN in rows.columns
                else f"false AS {DELETED_COLUMN}"
            )
            self._store(
                (batch, batch),
                rows.selectExpr(
                    *self.schema.names, f"{batch}L AS _batch", deleted_expr
                ),
            )
        return self.changes(batch)

    def changes(self, batch: int) -> DataFrame:
        """Return the rows written by ``batch``, including the ``_deleted`` column."""
        return self._scan([self._folder((batch, batch))]).drop("_batch")

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions in which ``rows``, or other versions of them, would be stored."""
        return {
            partition_id
            for (partition_id,) in rows.selectExpr(self.partition).distinct().collect()
        }

    def look_up(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching ``lookup_keys``, whose columns must be keys that determine the partition."""
        if next(self._spans(before), None) is None:
            return self.read(before)
        return self.read(before, self.partitions_of(lookup_keys), lookup_keys)

    def read(
        self,
        before: int | None = None,
        partitions: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one ``before`` a batch, optionally limited to ``partitions``.

        ``matching`` filters the rows with a semi join. Its columns must be a subset of the keys, so
        the filter can be applied at the scan, before versions are deduplicated.
        """
        rows = self.versions(before, partitions)
        if matching is not None:
            rows = semi_join(rows, matching)
        if len([*self._spans(before)]) > 1:
            rows = self._newest(rows)
        return rows.where(f"NOT {DELETED_COLUMN}").selectExpr(*self.schema.names)

    def versions(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Scan the stored rows without a shuffle, returning each key's current version and possibly older ones."""
        paths = [self._folder(span) for span in self._spans(before)]
        if partitions is not None:
            partition_dirs = {
                f"{PARTITION_PREFIX}{partition_id}" for partition_id in partitions
            }
            entries = (
                (path, name)
                for path in paths
                for name in files.list_dir(self.spark, path)
            )
            paths = [
                f"{path}/{name}" for path, name in entries if name in partition_dirs
            ]
        return self._scan(paths)

    def _merge_folders(self) -> None:
        """Compact the newest directories once enough of them have a similar span. The originals are kept."""
        spans = [*self._spans()][:FOLDERS_PER_MERGE]
        span_sizes = [last - first + 1 for first, last in spans]
        if len(spans) == FOLDERS_PER_MERGE and max(
            span_sizes
        ) < FOLDERS_PER_MERGE * min(span_sizes):
            self._store(
                (spans[-1][0], spans[0][1]),
                self._newest(self._scan([*map(self._folder, spans)])),
            )
            self._merge_folders()

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, "_batch DESC") if self.keys else rows

    def _store(self, span: Span, rows: DataFrame) -> None:
        writer = rows.write
        if self.partition:
            rows = rows.selectExpr("*", f"{self.partition} AS _part")
            writer = (
                rows.hint("rebalance", "_part") if self.rebalance else rows
            ).write.partitionBy("_part")
        writer.mode("overwrite").parquet(self._folder(span), compression=COMPRESSION)

    def _folder(self, span: Span) -> str:
        return f"{self.path}/batches-{span[0]:010d}-{span[1]:010d}"

    def _spans(self, before: int | None = None) -> Iterator[Span]:
        """Yield the minimal set of committed spans covering all batches below ``before``, newest first."""
        split_names = (
            name.split("-") for name in files.list_dir(self.spark, self.path)
        )
        spans = [
            (int(parts[1]), int(parts[2]))
            for parts in split_names
            if parts[0] == "batches"
        ]
        for span in sorted(spans, key=lambda span: (-span[1], span[0])):
            if (before is None or span[1] < before) and files.is_write_complete(
                self.spark, self._folder(span)
            ):
                yield span
                before = span[0]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, *METADATA_FIELDS]))
        rows = reader.option("recursiveFileLookup", True).parquet(*paths)
        # limit(0) lets the optimizer eliminate joins against a table that is still empty.
        return rows if paths else rows.limit(0)
