"""Synthetic raw tables for tests. All names, addresses, numbers and malformed strings are fictitious."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.schemas import RAW_TABLES

REFERENCE_TIMESTAMP = datetime(2024, 1, 31, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Business rule thresholds and their adjacent values, in days before the as-of date.
BOUNDARY_DAY_OFFSETS = [
    -40,
    -30,
    -1,
    0,
    1,
    7,
    8,
    14,
    15,
    30,
    31,
    32,
    60,
    61,
    62,
    90,
    91,
    180,
    181,
    365,
    366,
    730,
    731,
]
AMOUNTS = [
    500.0,
    1500.0,
    12.5,
    13.5,
    0.1,
    -80.0,
    0.0,
    -0.0,
    450_000.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
TEXTS = [
    None,
    "",
    " ",
    "  padded\t",
    'a, "quoted" word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines\r\n",
    "bare\rreturn",
    "# no comment",
    "null",
    "nul\0byte",
    "\ufeffmarked",
    "café \U0001f3e6 \u2028",
    "long, " * 6000,
]
PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"source": "push"}',
    ' {"tags": ["a"], "source": "Push"} ',
    '{"source": ""}',
    '{"source": "caf\\u00e9 \\"x\\""}',
    '{"source": "7"}',
    '{"source": 7}',
    '{"source": true}',
    '{"source": null}',
    '{"source": ["push"]}',
    '{"source": {"source": "push"}}',
    '{"Source": "push"}',
    '{"payment": {"source": "card"}}',
    '[{"source": "push"}]',
    '"{\\"source\\": \\"push\\"}"',
    '{"source": "push"',
    '{"source": "push", "broken": }',
    '{"source": "push"} trailing',
    '{"source": "push"}}',
    "{'source': 'push'}",
]
RAW_DATE_STRINGS = [
    *(
        "2023-06-25",
        "25/06/2023",
        "06-25-2023",
        " 2024-02-29 ",
        "0001-01-01",
        "10/10/1582",
    ),
    *(
        "2023-02-29",
        "25-06-2023",
        "06/25/2023",
        "0000-01-01",
        "5/6/2023",
        "2023-06-25\n",
        "\t2023-06-25",
    ),
    *("2023-06-25 10:00", "２０２３-06-25", "last week", "", "  ", None),
]


def days_ago(days: float) -> datetime:
    return REFERENCE_TIMESTAMP - timedelta(days)


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema, filling missing columns with null."""
    schema = pa.schema(
        (column, ARROW_TYPES[data_type])
        for column, data_type in RAW_TABLES[name].types.items()
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseRowGenerator:
    """Generates rows from small pools of edge-case values so that ties and boundary cases are common."""

    PEOPLE = 90

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def skewed(self, upper_bound: int) -> int:
        """Return a random integer below ``upper_bound``, with 0 as a hot key about a third of the time."""
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(upper_bound)

    def moment(self) -> datetime:
        return days_ago(self.pick(BOUNDARY_DAY_OFFSETS)) + self.pick(
            [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND, timedelta(hours=7)]
        )

    def day(self) -> date | None:
        return self.or_null(days_ago(self.pick(BOUNDARY_DAY_OFFSETS)).date())

    def or_null(self, value, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else value

    def address(self, person_id: int) -> str:
        email = f"zoë{person_id}@mail.test"
        # "c7" collides with a record ID, which is used to derive the unified ID when a customer has no email.
        edge_cases = [email + "\t", "\xa0" + email, "", " ", "c7"]
        return self.pick(
            edge_cases
            if self.random.random() < 0.1
            else [email, email.upper(), f" {email}  "]
        )

    def phone(self) -> str | None:
        number = self.random.randrange(3 * self.PEOPLE)
        return self.pick(
            [f"+1 555 {number}", f"(1) 555-{number}", f"01555{number}", "n/a", "", None]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def customer(self, index: int) -> dict:
        person_id = self.random.randrange(self.PEOPLE)
        return {
            "name": f"c{index}",
            "customer_name": self.pick(
                ["Ann Vale", " ANN VALE", "Ann  Vale", "Ödön Pike", "", None]
            ),
            "customer_type": self.pick(["Individual", "COMPANY", "company ", None]),
            "customer_group": self.pick(["Retail", "retail", "", None]),
            "territory": self.pick(
                ["UAE", "uae", "UK", "India", "t3", "t11", "loop1", "nowhere", None]
            ),
            "gender": self.pick(["Male", "FEMALE", " male", None]),
            "mobile_no": "0800 1" if self.random.random() < 0.15 else self.phone(),
            "email_id": None if index == 7 else self.or_null(self.address(person_id)),
            "website": self.pick(
                ["churned", "active", "active", "at_risk", "Churned", None]
            ),
            "creation": self.or_null(self.moment(), 0.2),
            "modified": self.moment(),
        }

    def change(self, index: int) -> dict:
        row = self.customer(self.skewed(160))
        if self.random.random() < 0.5:
            row = {
                "name": row["name"],
                "modified": row["modified"],
                "territory": self.pick(["UK", None]),
            }
        change_type = self.pick(["insert", "update", "update", "delete", "DELETE"])
        return {
            **row,
            "change_id": index - 20,
            "change_type": change_type,
            "received_at": self.moment(),
        }

    def invoice(self, index: int, modified: datetime) -> dict:
        return {
            "name": f"i{index}",
            "customer": self.or_null(f"c{self.skewed(150)}"),
            "posting_date": self.day(),
            "due_date": self.day(),
            "grand_total": self.pick(AMOUNTS),
            "status": self.pick(["Completed", "completed", "Failed", "Draft", None]),
            "docstatus": self.pick([0, 1, None]),
            "creation": self.moment(),
            "modified": modified,
        }

    def contact(self, index: int) -> dict:
        return {
            "sf_contact_id": f"k{index}",
            "first_name": self.pick(["Ann", "", None]),
            "last_name": self.pick(["Vale", None]),
            "email": self.or_null(
                self.address(self.random.randrange(self.PEOPLE + 10))
            ),
            "phone": "08001" if self.random.random() < 0.15 else self.phone(),
            "description": self.pick(TEXTS),
            "lead_source": self.pick(["Web", None]),
            "created_date": self.moment(),
            "modified_date": self.moment(),
        }

    def case(self, index: int) -> dict:
        return {
            "sf_case_id": f"q{index}",
            "sf_contact_id": self.or_null(f"k{self.skewed(130)}"),
            "subject": self.pick(TEXTS[:-1]),
            "priority": self.pick(
                ["High", "high", "Medium", "Medium", "Low", "Low", None]
            ),
            "status": self.pick(["Closed", "New"]),
            "created_date": self.moment(),
            "closed_date": self.or_null(self.moment()),
        }

    def task(self, index: int) -> dict:
        return {
            "sf_task_id": f"j{index}",
            "sf_contact_id": self.or_null(f"k{self.skewed(130)}"),
            "status": self.pick(["Completed", "Completed", "In Progress", None]),
            "activity_date": self.day(),
            "description": TEXTS[index % len(TEXTS)],
        }

    def session(self, index: int) -> dict:
        start = self.moment()
        return {
            "id": f"s{index}",
            "user_email": self.address(self.skewed(self.PEOPLE + 60)),
            "session_start": start,
            "session_end": self.or_null(
                start + timedelta(seconds=self.pick([-1.5, 0, 0.9, 61, 9e4])), 0.2
            ),
            "device_type": self.pick(["phone", "tablet", None]),
            "platform": self.pick(["iOS", "ios", None]),
            "created_at": self.or_null(self.moment()),
        }

    def event(self, index: int) -> dict:
        event_time = days_ago(self.pick([1, 8, 30])) + self.random.randrange(
            -5, 6
        ) * timedelta(minutes=30)
        event_time += self.pick(
            [0 * ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND]
        )
        return {
            "id": f"e{index}",
            "session_id": self.or_null(f"s{self.skewed(450)}"),
            "user_email": self.address(self.skewed(25)),
            "event_type": self.pick(["login", "Login", "pay", "état"]),
            "event_timestamp": event_time,
            "event_data": self.pick(PAYLOADS),
            "created_at": self.or_null(
                event_time
                + self.pick(
                    [0 * ONE_MICROSECOND, timedelta(2), timedelta(2) + ONE_MICROSECOND]
                )
            ),
        }

    def branch(self) -> dict:
        return {
            "branch_id": self.pick(["b1", "b2", "B3", None]),
            "branch_name": self.pick(
                ["Old Quay", " old   QUAY", "Old\tQuay", "O. Quay", "Mill", " ", None]
            ),
            "region": self.pick(["UAE", "uae", "UAE ", "t3", "Far", None]),
            "manager_name": self.pick(["Ann", "Bo", None]),
            "staff_count": self.pick([2**31 - 1, 3, None]),
            "opened_date": self.day(),
            "performance_rating": self.pick([4.5, 2.0, None]),
        }

    def note(self, index: int) -> dict:
        return {
            "note_id": self.or_null(f"n{self.random.randrange(100)}"),
            "customer_email": self.or_null(self.address(self.skewed(self.PEOPLE))),
            "branch_id": self.pick(["b1", "b3", None]),
            "note_date": RAW_DATE_STRINGS[index % len(RAW_DATE_STRINGS)],
            "note_text": self.pick(TEXTS),
        }


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all raw tables, enforcing only the source systems' unique key constraints."""
    generator = EdgeCaseRowGenerator(seed)
    territory_parents = {
        "root": None,
        "UAE": "root",
        "UK": "gone",
        "India": "India",
        "t0": "root",
        "tail": "loop0",
    }
    territory_parents |= {f"t{n + 1}": f"t{n}" for n in range(11)}
    territory_parents |= {f"loop{n}": f"loop{(n + 1) % 3}" for n in range(3)}
    item_groups = [
        "Home LOANS",
        "Card Loan",
        "discard",
        "Deposits",
        "Reinsurance",
        "INVEST",
        "Fees",
        "",
        None,
    ]
    invoice_versions = sorted(
        {(generator.random.randrange(600), generator.moment()) for _ in range(900)}
    )
    return {
        "erp_customers": [generator.customer(n) for n in range(140)],
        "erp_customer_changes": generator.with_copies(
            [generator.change(n) for n in range(200)]
        ),
        "erp_sales_invoices": generator.with_copies(
            [generator.invoice(*version) for version in invoice_versions]
        ),
        "erp_items": [
            {"name": f"p{n}", "item_group": group, "modified": days_ago(9)}
            for n, group in enumerate(item_groups)
        ],
        "erp_territories": [
            {"name": name, "parent_territory": parent, "modified": days_ago(17 / 24)}
            for name, parent in territory_parents.items()
        ],
        "sf_contacts": [generator.contact(n) for n in range(120)],
        "sf_cases": [generator.case(n) for n in range(400)],
        "sf_tasks": [generator.task(n) for n in range(150)],
        "sb_app_sessions": [generator.session(n) for n in range(400)],
        "sb_app_events": generator.with_copies(
            [generator.event(n) for n in range(700)]
        ),
        "gs_branches": generator.with_copies(
            [{}, *(generator.branch() for _ in range(30))]
        ),
        "gs_customer_notes": generator.with_copies(
            [{}, *(generator.note(n) for n in range(120))]
        ),
    }
