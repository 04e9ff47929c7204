"""Apply the customer change feed (CDC) to the customer table and the unified dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, case_when
from holdfast.functions.keys import person_key
from holdfast.incremental.batched_table import (
    DELETED_COLUMN,
    BatchedTable,
    partition_by_id_range,
)
from holdfast.incremental.journal import LoadJournal
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.joins import semi_join
from holdfast.operators.sets import union_all
from holdfast.session import spill
from holdfast.settings import AS_OF
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES
from holdfast.warehouse.customers import master_records, with_contact
from holdfast.warehouse.staging import stage

CUSTOMERS = RAW_TABLES["erp_customers"]
CHANGE_FEED = "erp_customer_changes"
EXTRACT_DEFAULTS = {"last_change_id": "bigint(NULL)", "is_deleted": "false"}
MERGED_COLUMNS = (
    "erp_customer_id",
    "sf_contact_id",
    "customer_name",
    "email",
    "phone",
    "customer_group",
    "territory",
)


class CustomerTable:
    """The raw customer table, initialised from an extract and updated from the change feed.

    Deleted records are kept as tombstones, so an older, late-arriving change cannot restore them.
    """

    def __init__(self, lake: Lake, name: str = "erp_customers"):
        schema = f"{CUSTOMERS.schema}, last_change_id bigint, is_deleted boolean"
        self.table = BatchedTable.at(
            lake, name, schema, ["name"], partition_by_id_range("name")
        )

    def start(self, extract: DataFrame) -> None:
        """Write the extract as batch 0, unless the table is already initialised."""
        self.table.write(0, with_columns(extract, **EXTRACT_DEFAULTS))

    def apply(
        self, batch_id: int, changes: DataFrame | None, extract: DataFrame | None = None
    ) -> DataFrame:
        """Upsert a batch of changes and extract rows, and return the changed records. Batch IDs start at 1.

        The latest ``modified`` wins. Ties prefer a change over an extract row, then the higher change ID.
        """
        sources = [
            (
                changes,
                {"last_change_id": "change_id", "is_deleted": "change_type = 'delete'"},
            ),
            (extract, EXTRACT_DEFAULTS),
        ]
        columns = self.table.schema.names
        versions = union_all(
            with_columns(df, **cdc_columns).select(*columns)
            for df, cdc_columns in sources
            if df is not None
        )
        latest = first_per_key(versions, ["name"], "modified DESC, last_change_id DESC")
        version = "struct(modified, last_change_id)"
        stored = self.table.look_up(versions.select("name"), batch_id).selectExpr(
            "name", f"{version} AS stored"
        )
        upserts = latest.join(stored, "name", "left").where(
            f"stored IS NULL OR {version} > stored"
        )
        return self.table.write(batch_id, upserts)

    def read(self, before: int | None = None) -> DataFrame:
        return self.table.read(before).where("NOT is_deleted").drop("is_deleted")


class CustomerDimension:
    """The identity columns of the unified dimension, updated incrementally from the change feed.

    An email change can reassign a record to another unified customer, in which case the previous customer's
    next record becomes its master record. Each batch therefore reruns identity resolution for exactly those
    customers that a changed record belonged to before or after the change.
    """

    def __init__(self, lake: Lake):
        columns = ("unified_customer_id", "merge_action", *MERGED_COLUMNS)
        schema = ", ".join(f"{column} string" for column in columns)
        self.records = CustomerTable(lake, "dim_customer_records")
        self.table = BatchedTable.at(
            lake, "dim_customer_unified", schema, ["unified_customer_id"]
        )
        self.journal = LoadJournal.at(lake, "dim_customer_unified")

    def start(self, extract: DataFrame, contacts: DataFrame) -> None:
        """Build the initial dimension from raw customers and contacts, and write it as batch 0."""
        self.records.start(extract)
        self.table.write(
            0,
            with_columns(
                _resolve_identities(extract, contacts), merge_action="'inserted'"
            ),
        )

    def take(self, changes: DataFrame, contacts: DataFrame) -> int:
        """Resume any interrupted loads, then merge ``changes`` and return the batch ID."""
        return self.journal.take(
            {CHANGE_FEED: changes},
            lambda load: self.merge(load.number, load.tables[CHANGE_FEED], contacts),
        )

    def merge(self, batch_id: int, changes: DataFrame, contacts: DataFrame) -> None:
        """Insert, update and delete the rows affected by a batch of changes. Batch IDs start at 1."""
        changed = self.records.apply(batch_id, changes).drop(DELETED_COLUMN)
        previous = self.records.table.look_up(changed.select("name"), before=batch_id)
        unified_id = f"md5({person_key('email_id', 'name')}) AS unified_customer_id"
        affected_ids = (
            changed.unionByName(previous).where("NOT is_deleted").selectExpr(unified_id)
        )

        # The full scan reads only IDs and emails; complete rows are fetched for the few matching records.
        candidates = semi_join(
            self.records.table.versions().selectExpr("name", unified_id), affected_ids
        )
        records = self.records.table.look_up(spill(candidates.select("name"))).where(
            "NOT is_deleted"
        )
        records = semi_join(records.selectExpr("*", unified_id), affected_ids)
        row_struct = f"struct({', '.join(MERGED_COLUMNS)})"
        old = self.table.read(before=batch_id, matching=affected_ids)
        new = _resolve_identities(records, contacts)
        joined = old.selectExpr("unified_customer_id", f"{row_struct} AS old").join(
            new.selectExpr("unified_customer_id", f"{row_struct} AS new"),
            "unified_customer_id",
            "full",
        )
        action = case_when(
            [("old IS NULL", "inserted"), ("new IS NULL", "deleted")], "updated"
        )
        changed_rows = joined.where("NOT old <=> new").selectExpr(
            "unified_customer_id",
            f"{action} AS merge_action",
            f"new IS NULL AS {DELETED_COLUMN}",
            *(f"coalesce(new, old).{column} AS {column}" for column in MERGED_COLUMNS),
        )
        self.table.write(batch_id, changed_rows)

    def read(self) -> DataFrame:
        return self.table.read().drop("merge_action")

    def merge_report(self, batch_id: int) -> DataFrame:
        """Return every customer present before or after the batch, with its ``merge_action``."""
        changed = self.table.changes(batch_id).drop(DELETED_COLUMN)
        unchanged = self.table.read(before=batch_id).join(
            changed, "unified_customer_id", "left_anti"
        )
        return changed.unionByName(with_columns(unchanged, merge_action="'unchanged'"))


def _resolve_identities(records: DataFrame, contacts: DataFrame) -> DataFrame:
    raw = {"erp_customers": records, "sf_contacts": contacts}
    masters = master_records(stage(raw, "stg_erp_customers"))
    resolved = with_contact(masters, stage(raw, "stg_sf_contacts"), AS_OF)
    return resolved.selectExpr("unified_customer_id", *MERGED_COLUMNS)
