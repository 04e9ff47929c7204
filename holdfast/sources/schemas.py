"""Declared schemas of the raw tables. Schemas are never inferred from the files."""

from __future__ import annotations

from dataclasses import dataclass

SOURCE_SYSTEMS = {
    "erp": "erpnext",
    "sf": "salesforce",
    "sb": "supabase",
    "gs": "google_sheets",
}
AUDIT_SCHEMA = "_ingested_at timestamp, _source_system string"


@dataclass(frozen=True)
class RawTable:
    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping from column name to SQL type, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def source_system(self) -> str:
        return SOURCE_SYSTEMS[self.name.split("_")[0]]


_CUSTOMER_FIELDS = (
    "name string, customer_name string, customer_type string, customer_group string, "
    "territory string, gender string, mobile_no string, email_id string, website string, "
    "creation timestamp, modified timestamp"
)

# Daily extracts from core banking, CRM, the mobile app and the branch spreadsheets.
EXTRACTS = (
    RawTable("erp_customers", _CUSTOMER_FIELDS),
    RawTable(
        "erp_items",
        "name string, item_code string, item_name string, item_group string, "
        "standard_rate double, description string, creation timestamp, modified timestamp",
    ),
    RawTable(
        "erp_territories",
        "name string, territory_name string, parent_territory string, creation timestamp, "
        "modified timestamp",
    ),
    RawTable(
        "erp_sales_invoices",
        "name string, customer string, customer_name string, posting_date date, due_date date, "
        "territory string, grand_total double, status string, docstatus int, creation timestamp, "
        "modified timestamp",
    ),
    RawTable(
        "sf_contacts",
        "sf_contact_id string, first_name string, last_name string, email string, phone string, "
        "description string, lead_source string, created_date timestamp, modified_date timestamp",
    ),
    RawTable(
        "sf_cases",
        "sf_case_id string, sf_contact_id string, subject string, type string, priority string, "
        "status string, origin string, description string, created_date timestamp, "
        "closed_date timestamp",
    ),
    RawTable(
        "sf_tasks",
        "sf_task_id string, sf_contact_id string, subject string, priority string, status string, "
        "activity_date date, description string",
    ),
    RawTable(
        "sb_app_sessions",
        "id string, user_email string, session_start timestamp, session_end timestamp, "
        "device_type string, app_version string, platform string, created_at timestamp",
    ),
    RawTable(
        "sb_app_events",
        "id string, session_id string, user_email string, event_type string, "
        "event_timestamp timestamp, event_data string, created_at timestamp",
    ),
    RawTable(
        "gs_branches",
        "branch_id string, branch_name string, region string, manager_name string, "
        "staff_count int, opened_date date, performance_rating double",
    ),
    RawTable(
        "gs_customer_notes",
        "note_id string, customer_email string, branch_id string, note_date string, "
        "note_type string, note_text string, created_by string",
    ),
)

# The CDC feed for `erp_customers`, delivered between extracts.
CUSTOMER_CHANGES = RawTable(
    "erp_customer_changes",
    f"change_id bigint, change_type string, {_CUSTOMER_FIELDS}, received_at timestamp",
)

# Account closures and campaign assignments. These extracts are optional and ingested when present.
OUTCOMES = (
    RawTable(
        "erp_account_closures",
        "closure_id bigint, customer string, closed_date date, reason string, creation timestamp",
    ),
    RawTable(
        "erp_campaign_assignments",
        "assignment_id bigint, campaign string, customer string, arm string, assigned_date date, "
        "contacted_date date",
    ),
)

RAW_TABLES = {table.name: table for table in (*EXTRACTS, CUSTOMER_CHANGES, *OUTCOMES)}
