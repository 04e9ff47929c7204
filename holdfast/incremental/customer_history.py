"""Slowly changing dimension (SCD Type 2) history of customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns
from holdfast.incremental.batched_table import BatchedTable, partition_by_id_range
from holdfast.incremental.customers import CHANGE_FEED
from holdfast.incremental.journal import LoadJournal
from holdfast.operators.ordered import RangePartitionedRows
from holdfast.sources.lake import Lake

TRACKED_COLUMNS = (
    "customer_name",
    "customer_type",
    "customer_group",
    "territory",
    "gender",
    "mobile_no",
    "email_id",
)
_TRACKED_SCHEMA = ", ".join(f"{column} string" for column in TRACKED_COLUMNS)
VERSION_SCHEMA = (
    f"name string, modified timestamp, change_id bigint, alive int, {_TRACKED_SCHEMA}"
)
HISTORY_SCHEMA = (
    f"name string, version_no int, {_TRACKED_SCHEMA}, valid_from timestamp, valid_to timestamp, "
    "is_current boolean"
)


def build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Build validity intervals from distinct versions, ordered by timestamp and then by change id.

    A version that changes no tracked column extends the previous interval, and a delete only closes
    one. Range partitioning spreads the versions of a frequently updated record across many tasks.
    """
    state = f"struct(alive, if(alive = 1, array({', '.join(TRACKED_COLUMNS)}), NULL) AS tracked)"
    ordered = RangePartitionedRows.of(versions, ["name"], ["modified", "change_id"])
    transitions = ordered.adding(ordered.previous("previous_state", state)).where(
        f"NOT previous_state <=> {state}"
    )
    intervals = transitions.adding(
        transitions.following("valid_to", "modified"), transitions.total("alive")
    )
    return intervals.rows.where("alive = 1").selectExpr(
        "name",
        "int(alive_so_far) AS version_no",
        *TRACKED_COLUMNS,
        "modified AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


class CustomerHistory:
    """Persisted customer history, initialized from an extract and updated from the change feed.

    Late-arriving changes can fall between existing versions, so all versions are retained and each
    batch rebuilds the intervals of the affected records.
    """

    def __init__(self, lake: Lake):
        keys = ["name", "change_id"]
        self.versions = BatchedTable.at(
            lake,
            "customer_versions",
            VERSION_SCHEMA,
            keys,
            partition_by_id_range("name"),
        )
        self.table = BatchedTable.at(
            lake, "customer_history", HISTORY_SCHEMA, ["name", "version_no"]
        )
        self.journal = LoadJournal.at(lake, "customer_history")

    def start(self, extract: DataFrame) -> None:
        """Write one open interval per record as batch 0, unless the history is already initialized."""
        self.versions.write(
            0, with_columns(extract, change_id="bigint(NULL)", alive="1")
        )
        initial_intervals = with_columns(
            extract,
            version_no="1",
            valid_from="modified",
            valid_to="timestamp(NULL)",
            is_current="true",
        )
        self.table.write(0, initial_intervals)

    def take(self, changes: DataFrame) -> None:
        """Ingest a change feed load, after completing any interrupted load."""
        self.journal.take(
            {CHANGE_FEED: changes},
            lambda load: self.apply(load.number, load.tables[CHANGE_FEED]),
        )

    def apply(self, batch: int, changes: DataFrame) -> None:
        """Close and open intervals for a batch of changes. Batch numbers start at 1."""
        if self.table.has(batch):
            return
        versions = with_columns(changes, alive="int(change_type <> 'delete')")
        new_versions = self.versions.write(
            batch, versions.select(*self.versions.schema.names).distinct()
        )
        # Adding a version never reduces a record's interval count, so no deletes are needed.
        self.table.write(
            batch,
            build_validity_intervals(
                self.versions.look_up(new_versions.select("name"))
            ),
        )
