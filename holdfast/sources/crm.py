"""Flatten CRM API records, stored as JSON Lines, into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_exprs, literal
from holdfast.operators.sets import union_all
from holdfast.session import map_concurrently
from holdfast.sources.lake import Lake
from holdfast.sources.schemas import RAW_TABLES


@dataclass(frozen=True)
class CrmEntity:
    """An API object type. Field names are the PascalCase column names unless set in ``special_fields``."""

    api_type: str
    table: str
    special_fields: Mapping[str, str]

    @property
    def types(self) -> dict[str, str]:
        return RAW_TABLES[self.table].types

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from column name to API field name."""
        default_fields = {
            column: column.title().replace("_", "") for column in self.types
        }
        return {**default_fields, **self.special_fields}


ENTITIES = (
    CrmEntity(
        "Contact",
        "sf_contacts",
        {"sf_contact_id": "Id", "modified_date": "LastModifiedDate"},
    ),
    CrmEntity("Case", "sf_cases", {"sf_case_id": "Id", "sf_contact_id": "ContactId"}),
    CrmEntity("Task", "sf_tasks", {"sf_task_id": "Id", "sf_contact_id": "WhoId"}),
)

LISTING_COLUMNS = (
    "sf_contact_id",
    "email",
    "subject",
    "priority",
    "status",
    "description",
    "created_date",
    "closed_date",
    "activity_date",
)


def flatten(records_df: DataFrame, entity: CrmEntity) -> DataFrame:
    """Parse the JSON in ``value`` into the entity's columns, dropping ``attributes``."""
    fields = entity.fields
    schema = ", ".join(
        f"{fields[column]} {dtype}" for column, dtype in entity.types.items()
    )
    options = "map('mode', 'FAILFAST', 'timeZone', 'UTC')"
    parsed_df = records_df.selectExpr(
        f"from_json(value, {literal(schema)}, {options}) AS record"
    )
    return parsed_df.selectExpr(
        *(f"record.{field} AS {column}" for column, field in fields.items())
    )


def ingest_records(records_by_type: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write each API type's records to a table in the ``crm`` layer and return a combined listing."""

    def ingest_entity(entity: CrmEntity) -> DataFrame:
        stored_df = lake.overwrite(
            "crm", entity.table, flatten(records_by_type[entity.api_type], entity)
        )
        listing_exprs = {
            name: name if name in entity.types else "NULL" for name in LISTING_COLUMNS
        }
        id_column = next(iter(entity.types))
        return stored_df.selectExpr(
            *aliased_exprs(
                entity=literal(entity.api_type), record_id=id_column, **listing_exprs
            )
        )

    lake.namespace("crm")
    return union_all(map_concurrently(lake.spark, ingest_entity, ENTITIES))
