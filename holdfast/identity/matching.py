"""Link core banking and CRM records by phone number and e-mail.

A call centre number or a placeholder address can appear on a large share of records and cause
heavy skew, so every step that processes all rows for a key is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import aliased_exprs, case_when, aliased_columns
from holdfast.functions.keys import email_key, null_if_empty, phone_key
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import with_group_totals
from holdfast.session import materialize

# Target records per side in one tile. A tile is a pair of salt buckets, the join's unit of work.
TILE_RECORDS = 1000

LINK_KEYS = "array_compact(array(email_link, phone_link))"


def build_linkable_records(
    staged_customers: DataFrame, staged_contacts: DataFrame
) -> DataFrame:
    """Union the records of both systems, with link keys prefixed by type. Blank keys become null."""

    def select_link_keys(
        df: DataFrame, system: str, id_col: str, phone_col: str
    ) -> DataFrame:
        return df.selectExpr(
            *aliased_exprs(
                record_id=f"'{system}:' || {id_col}",
                source_id=id_col,
                is_erp=str(system == "erp"),
                email_link=f"'e' || {null_if_empty(email_key('email'))}",
                phone_link=f"'p' || {null_if_empty(phone_key(phone_col))}",
            )
        )

    customers = select_link_keys(staged_customers, "erp", "customer_id", "mobile_phone")
    return customers.unionByName(
        select_link_keys(staged_contacts, "crm", "contact_id", "phone")
    )


def match_customers_to_contacts(
    records: DataFrame, tile_records: int = TILE_RECORDS
) -> DataFrame:
    """Return all customer-contact pairs that match on e-mail or phone, plus unmatched records from both sides.

    The matches for a hot key are split into tiles and spread across tasks. The output still grows
    with the product of both sides; :func:`build_identity_clusters` represents the same links with one
    row per record.
    """
    links = records.selectExpr("*", f"explode({LINK_KEYS}) AS link")
    with_counts = with_group_totals(
        links,
        ["link"],
        "record_id",
        erp=("sum", "int(is_erp)"),
        crm=("sum", "int(NOT is_erp)"),
    )
    shared_links = materialize(with_counts.where("erp > 0 AND crm > 0"))

    def salt_join_side(system: str, other_system: str, id_col: str) -> DataFrame:
        return shared_links.where(f"is_erp = {system == 'erp'}").selectExpr(
            "link",
            f"source_id AS {id_col}",
            f"email_link AS {system}_email",
            f"phone_link AS {system}_phone",
            f"pmod(xxhash64(record_id), ceil({system} / {tile_records})) AS {system}_tile",
            f"explode(sequence(0, ceil({other_system} / {tile_records}) - 1)) AS {other_system}_tile",
        )

    same_email = "erp_email = crm_email"
    same_phone = "erp_phone = crm_phone"
    match_type = case_when(
        [(f"{same_email} AND {same_phone}", "both"), (same_email, "email")], "phone"
    )
    pairs = (
        salt_join_side("erp", "crm", "erp_customer_id")
        .join(
            salt_join_side("crm", "erp", "sf_contact_id"),
            ["link", "erp_tile", "crm_tile"],
        )
        # If a pair matches on both keys, keep only its e-mail match to avoid a distinct.
        .where(f"link = erp_email OR ({same_email}) IS NOT TRUE")
        .selectExpr("erp_customer_id", "sf_contact_id", f"{match_type} AS match_type")
    )
    unmatched = records.join(shared_links, "record_id", "left_anti").selectExpr(
        "if(is_erp, source_id, NULL) AS erp_customer_id",
        "if(is_erp, NULL, source_id) AS sf_contact_id",
        "if(is_erp, 'erp_only', 'crm_only') AS match_type",
    )
    return pairs.unionByName(unmatched)


def assign_cluster_ids(records: DataFrame) -> DataFrame:
    """Assign each record a cluster id: the lowest ``record_id`` reachable through shared keys."""
    # Each key is represented by its lowest record id. A record adds an edge only if its two keys
    # have different representatives, so the graph covers a small fraction of the records.
    links = records.selectExpr("record_id", f"explode_outer({LINK_KEYS}) AS link")
    links = links.selectExpr("record_id", "coalesce(link, '#' || record_id) AS link")
    with_representative = with_group_totals(
        links, ["link"], "record_id", leader=("min", "record_id")
    )
    edges = materialize(
        with_representative.groupBy("record_id").agg(
            *aliased_columns(a="min(leader)", b="max(leader)")
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "a")
    return edges.join(components, "a", "left").selectExpr(
        "record_id", "coalesce(component, a) AS cluster_id"
    )


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Return each record with its cluster's id, size and number of core banking records."""
    clusters = with_group_totals(
        assign_cluster_ids(records),
        ["cluster_id"],
        "record_id",
        cluster_size=("sum", "1"),
        erp_records=("sum", "int(startswith(record_id, 'erp:'))"),
    )
    return clusters.selectExpr("record_id", "cluster_id", "cluster_size", "erp_records")


def duplicate_customers(staged_customers: DataFrame) -> DataFrame:
    """Find core banking records with the same name and phone number. The lowest id is the group's master."""
    keyed = staged_customers.selectExpr(
        *aliased_exprs(
            erp_customer_id="customer_id",
            name_key="lower(trim(customer_name))",
            phone_key=phone_key("mobile_phone"),
            email_key=email_key("email"),
        )
    )
    grouped = with_group_totals(
        keyed.where("name_key <> '' AND phone_key <> ''"),
        ["name_key", "phone_key"],
        "erp_customer_id",
        master=("min", "struct(erp_customer_id, email_key)"),
        group_size=("sum", "1"),
    )
    return grouped.where("group_size > 1").selectExpr(
        "erp_customer_id",
        "name_key",
        "phone_key",
        "master.erp_customer_id AS master_customer_id",
        "group_size",
        "coalesce(email_key = master.email_key, false) AS same_email_as_master",
    )
