"""Running totals, lag and lead over groups of any size.

A regular ordered window sorts an entire group in one task. This module range-partitions the rows by
sort order instead. Windows run within each partition, and values carried over from other partitions
come from a summary with one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_exprs, with_columns, aliased_columns
from holdfast.session import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


class PrefixScanSpec(NamedTuple):
    """SQL expressions by column name: partition aggregates, cross-partition carry values and row results."""

    per_range: dict[str, str]
    carried: dict[str, str]
    within: dict[str, str]


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by ``keys`` and ``order``.

    The keys must not be null, and ``order`` must be unique within a group, so aggregate ties
    first. Without keys, all rows form one group.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedRows:
        # Range bounds are sampled, so checkpoint to keep them stable across later reads and retries.
        partitioned_df = rows.repartitionByRange(*keys, *order)
        return cls(
            materialize(
                partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
            ),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def total(self, column: str) -> PrefixScanSpec:
        """Build a spec for the inclusive running total ``<column>_so_far`` and the group's ``<column>_total``."""
        total, name = f"sum({column})", f"{column}_so_far"
        offset = f"coalesce({total} {self._across('ORDER BY _slice', PRECEDING_ROWS_FRAME)}, 0)"
        carried = {name: offset, f"{column}_total": f"{total} {self._across()}"}
        return PrefixScanSpec(
            {column: total},
            carried,
            {name: f"{name} + {total} {self._within(CUMULATIVE_FRAME)}"},
        )

    def previous(self, name: str, value: str) -> PrefixScanSpec:
        """Build a lag spec for ``value``, which must not be null. A group's first row gets null."""
        return self._neighbour(name, value, "lag", "max_by")

    def following(self, name: str, value: str) -> PrefixScanSpec:
        """Build a lead spec for ``value``, which must not be null. A group's last row gets null."""
        return self._neighbour(name, value, "lead", "min_by")

    def adding(self, *specs: PrefixScanSpec) -> RangePartitionedRows:
        """Add the columns defined by ``specs`` using one aggregation and one join."""
        per_range, carried, within = (reduce(or_, exprs) for exprs in zip(*specs))
        keys = [*self.keys, "_slice"]
        summary_df = (
            self.sliced.groupBy(*keys)
            .agg(*aliased_columns(**per_range))
            .selectExpr(*keys, *aliased_exprs(**carried))
        )
        return replace(
            self, sliced=with_columns(self.sliced.join(summary_df, keys), **within)
        )

    def where(self, condition: str) -> RangePartitionedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def _neighbour(
        self, name: str, value: str, offset_func: str, boundary_func: str
    ) -> PrefixScanSpec:
        boundary = f"{boundary_func}({value}, struct({', '.join(self.order)}))"
        carried = f"{offset_func}(_{name}) {self._across('ORDER BY _slice')}"
        neighbour = f"coalesce({offset_func}({value}) {self._within()}, {name})"
        return PrefixScanSpec(
            {f"_{name}": boundary}, {name: carried}, {name: neighbour}
        )

    def _across(self, order: str = "", frame: str = "") -> str:
        partition = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"OVER ({partition} {order} {frame})"

    def _within(self, frame: str = "") -> str:
        partition = ", ".join([*self.keys, "_slice"])
        return (
            f"OVER (PARTITION BY {partition} ORDER BY {', '.join(self.order)} {frame})"
        )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``<column>_so_far`` and ``<column>_total`` per group; see :class:`RangePartitionedRows`."""
    partitioned = RangePartitionedRows.of(rows, keys, order)
    return partitioned.adding(*map(partitioned.total, columns)).rows
