"""Base class for jobs that read incoming files as a stream and process each micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from holdfast.incremental.batched_table import BatchedTable
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES


class StreamJob(ABC):
    """Incrementally updates ``table`` as new files arrive for the raw table ``source``.

    The checkpoint is stored in the lake under the job's ``name``, so a restarted job resumes from it.
    Spark does not prune columns inside a micro-batch, so each job declares the ``columns`` it reads.
    """

    name: str
    source: str
    columns: Sequence[str] = ("*",)
    table: BatchedTable

    def __init__(self, lake: Lake):
        self.lake = lake

    @abstractmethod
    def merge(self, batch_number: int, batch_df: DataFrame) -> None:
        """Merge a micro-batch, numbered from 1. An interrupted batch is replayed on restart."""

    def read(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def writer(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Build a stream writer over the Parquet files arriving in ``input_dir``, without starting it."""
        reader = self.lake.spark.readStream.schema(RAW_TABLES[self.source].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.parquet(input_dir)
            .select(*self.columns)
            .writeStream.option(
                "checkpointLocation", self.lake.path("_checkpoints", self.name)
            )
            .foreachBatch(lambda batch_df, batch_id: self.merge(batch_id + 1, batch_df))
        )

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all available files, then stop."""
        self.writer(input_dir, files_per_batch).trigger(
            availableNow=True
        ).start().awaitTermination()
