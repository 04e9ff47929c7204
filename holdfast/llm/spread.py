"""Skew-resistant prefix sums, plus helpers for local tables, shuffle cleanup and worker timeouts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import with_columns, aliased_columns
from holdfast.session import get_shuffle_partitions, spill

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORKER_TIMEOUT_CONF = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
KILL_IDLE_WORKERS_CONF = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"
IDLE_TIMEOUT_SECONDS = 60


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create an integer DataFrame, sent to the JVM eagerly so that reading it starts no Python worker."""
    values = np.array(rows, np.int64).reshape(-1, len(columns))
    return spark.createDataFrame(pa.table(dict(zip(columns, values.T))))


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    keys: Sequence[str],
    hash_exprs: str,
) -> DataFrame:
    """Add the sum of ``value_expr`` over the preceding rows of each group, in a seeded random order.

    Rows are ordered by a hash of ``hash_exprs``, independent of partitioning. The top bits of the hash
    split each group into slices to spread hot keys: a window runs within each slice, offset by the totals
    of the preceding slices. The keys must not be null, and ``df`` is read twice.
    """
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    sliced = with_columns(df, _draw=f"xxhash64({hash_exprs})")
    sliced = with_columns(sliced, _slice=f"shiftright(_draw, {64 - slice_bits})")
    partition_by = ", ".join(keys)
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *aliased_columns(_total=f"sum({value_expr})")
    )
    slice_offsets = slice_totals.selectExpr(
        *keys,
        "_slice",
        f"sum(_total) OVER (PARTITION BY {partition_by} ORDER BY _slice) - _total AS _base",
    )
    running_sum = (
        f"sum({value_expr}) OVER (PARTITION BY {partition_by}, _slice "
        f"ORDER BY _draw, struct({hash_exprs}) ROWS UNBOUNDED PRECEDING)"
    )
    summed = with_columns(
        sliced.join(slice_offsets, [*keys, "_slice"]),
        **{output_col: f"_base + {running_sum} - {value_expr}"},
    )
    return summed.select(*df.columns, output_col)


def spill_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and have Spark delete its shuffle files immediately.

    Otherwise the files stay on the executors' disks until the JVM garbage-collects the plan.
    """
    with _override_conf(df.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"}):
        return spill(df)


def worker_idle_timeout(
    spark: SparkSession, seconds: int = IDLE_TIMEOUT_SECONDS
) -> AbstractContextManager[None]:
    """Return a context in which Python workers that neither read nor write for ``seconds`` are killed.

    Spark then retries the task instead of hanging indefinitely. Use this for steps whose batches and
    groups are bounded to about a second of work. A timeout already set on the session is not overridden.
    """
    is_unset = spark.conf.get(WORKER_TIMEOUT_CONF).rstrip("ms") == "0"
    return _override_conf(
        spark,
        (
            {WORKER_TIMEOUT_CONF: f"{seconds}s", KILL_IDLE_WORKERS_CONF: "true"}
            if is_unset
            else {}
        ),
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
