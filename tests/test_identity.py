"""Tests for tiled record matching and the fuzzy duplicate review."""

from holdfast.identity import matching
from holdfast.identity.queries import fuzzy_duplicate_review
from holdfast.sql_definitions import load_sql_definition
from holdfast.warehouse.models import Warehouse
from tests.comparison import assert_same_rows, index_by_key, run_sql
from tests.made_up_tables import write_tables

# Synthetic (name, variant, expected name_difference) cases. None means no suggestion is expected.
NAME_VARIANTS = [
    ("Marta Oakhollow", "Marta Oakhallow", "typo"),
    ("Marta Oakhollow", "Mrata Oakhollow", "typo"),
    ("Marta Oakhollow", "arta Oakhollow", "typo"),
    ("Marta Oakhollow", "Marta Oakholloww", "typo"),
    ("Marta Oakhollow", "Marta Oakhollow Jr.", "suffix"),
    ("Brindle Trading, Ltd.", "Brindle Trading Limited", "suffix"),
    ("Marta Oakhollow", "Oakhollow, Marta", "word order"),
    ("Søren Léclair-Vane", "Soren Leclair Vane", "punctuation or accents"),
    ("Marta Oakhollow", "M. Oakhollow", "abbreviation"),
    ("Mar. Oakhollow", "Marta Oakhollow", "abbreviation"),
    ("Brindle Bros", "Brindle Brothers", "abbreviation"),
    ("Marta Oakhollow", " MARTA OAKHOLLOW", None),
    ("Marta Oakhollow", "Tobin Oakhollow", None),
    ("Marta Oakhollow", "M. Fernsby", None),
    ("Ltd.", "Inc.", None),
    (None, "", None),
]


def test_tiled_matching_does_not_drop_or_duplicate_matches(spark, awkward_dir):
    warehouse = Warehouse.open(spark, awkward_dir)
    records = matching.build_linkable_records(
        warehouse["stg_erp_customers"], warehouse["stg_sf_contacts"]
    )
    matches_df = matching.match_customers_to_contacts(records, tile_records=3)
    assert_same_rows(
        matches_df, run_sql(load_sql_definition("match_phone_or_email"), awkward_dir)
    )


def test_name_variants_with_same_phone_are_suggested_as_duplicates(spark, tmp_path):
    customers = [
        {"name": f"{i}{suffix}", "customer_name": name, "mobile_no": f"555 {i}"}
        for i, variant in enumerate(NAME_VARIANTS)
        for suffix, name in zip("ab", variant)
    ]
    review_df = fuzzy_duplicate_review(
        spark, write_tables(tmp_path, erp_customers=customers)
    )
    actual = {
        key: row["name_difference"]
        for key, row in index_by_key(review_df, "record_id", "suggested_id").items()
    }
    assert actual == {
        (f"{i}b", f"{i}a"): difference
        for i, (_, _, difference) in enumerate(NAME_VARIANTS)
        if difference
    }


def test_match_evidence_determines_confidence(spark, tmp_path):
    # Synthetic records. The contact links c1 and c2; c4 has only a similar name in common with them.
    data_dir = write_tables(
        tmp_path,
        erp_customers=[
            {
                "name": "c1",
                "customer_name": "Ines Corvell",
                "email_id": "ines@mail.test",
                "territory": "UK",
            },
            {
                "name": "c2",
                "customer_name": "Inez Corvell",
                "mobile_no": "555 1",
                "territory": "UK",
            },
            {"name": "c3", "customer_name": "Ines Corvel", "territory": "UK"},
            {"name": "c4", "customer_name": "Ines Korvell", "territory": "USA"},
        ],
        sf_contacts=[
            {"sf_contact_id": "k1", "email": "INES@mail.test", "phone": "5551"}
        ],
        gs_branches=[
            {
                "branch_id": "b1",
                "branch_name": "Harbourside Wharf",
                "manager_name": "Bo",
                "region": "West",
            },
            {"branch_id": "b2", "branch_name": "Harb. Br", "manager_name": "Bo"},
            {
                "branch_id": "b3",
                "branch_name": "Downtown Main Branch",
                "region": "West",
            },
            {"branch_id": "b4", "branch_name": "DT Main", "region": "WEST"},
        ],
    )
    review_rows = fuzzy_duplicate_review(spark, data_dir).collect()
    actual = {
        tuple(sorted([row.record_id, row.suggested_id])): row.confidence
        for row in review_rows
    }
    assert actual == {
        ("c1", "c2"): "high",
        ("c1", "c3"): "low",
        ("b1", "b2"): "high",
        ("b3", "b4"): "low",
    }
