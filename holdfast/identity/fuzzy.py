"""Fuzzy matching of probable duplicates whose names differ by a typo, a suffix or an abbreviation.

Blocking avoids an all-pairs comparison. Each name generates blocking keys, designed so that two
names sharing a key are similar by construction, and is matched to the first record that shares both
a key and supporting evidence. A name generates roughly one key per character.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    case_when,
    literal,
    literals,
    lookup,
)
from holdfast.identity.matching import build_identity_clusters, build_linkable_records
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.joins import with_group_totals
from holdfast.session import materialize
from holdfast.warehouse.dimensions import build_branch_dimension

# Titles, generational suffixes and legal forms, which do not help distinguish parties.
STOP_WORDS = (
    "and bank br branch co company corp corporation dr gmbh ii iii inc incorporated jr limited llc "
    "llp ltd mr mrs ms plc sr the"
).split()
# Common abbreviations and their expansions.
ABBREVIATIONS = {
    "assoc": "associates",
    "ave": "avenue",
    "bros": "brothers",
    "ctr": "centre",
    "dt": "downtown",
    "hldgs": "holdings",
    "intl": "international",
    "mfg": "manufacturing",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "svcs": "services",
}

# Supporting evidence required in addition to a similar name, and which types count as strong.
LINKED = "linked by phone or e-mail"
SAME_TERRITORY = "same territory"
SAME_MANAGER = "same manager"
SAME_REGION = "same region"
STRONG_EVIDENCE = f"evidence IN ({literals([LINKED, SAME_MANAGER])})"


def _strip_accents(column: str) -> str:
    latin_chars = (chr(code) for code in range(0xE0, 0x250))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in latin_chars}
    replacements = {
        char: base
        for char, base in base_chars.items()
        if base != char and base.islower()
    }
    replacements.update({"ø": "o", "đ": "d", "ł": "l"})
    return f"translate({column}, {literals([''.join(replacements), ''.join(replacements.values())])})"


def _with_name_parts(parties: DataFrame) -> DataFrame:
    """Add the name's tokens (``words``), normalized form (``core``) and a flag for an abbreviated first token."""
    token_pattern = literal(r"[\p{L}\p{M}\p{N}]+")
    unaccented = with_columns(parties, plain=_strip_accents("lower(name)"))
    tokenized = with_columns(
        unaccented, words=f"regexp_extract_all(plain, {token_pattern}, 0)"
    )
    filtered_tokens = f"filter(words, w -> w NOT IN ({literals(STOP_WORDS)}))"
    expanded_tokens = (
        f"transform({filtered_tokens}, w -> coalesce({lookup('w', ABBREVIATIONS)}, w))"
    )
    normalized = with_columns(tokenized, core=f"array_join({expanded_tokens}, ' ')")
    with_first_token = with_columns(normalized, head="substring_index(core, ' ', 1)")
    return with_columns(
        with_first_token, is_short="length(head) = 1 OR contains(plain, head || '.')"
    ).drop("plain")


def _build_blocking_keys(parties: DataFrame) -> DataFrame:
    """Generate hashed blocking keys. ``seeks`` marks probe keys and ``offers`` marks the keys they can match."""
    # Single-character deletions match names that differ by one substitution, omission or transposition.
    name_variants = (
        "transform(sequence(0, length(core)), i -> left(core, i) || substr(core, i + 2)) "
        "|| array(array_join(array_sort(split(core, ' ')), ' '))"
    )
    # Index a full name by every prefix of its first token, with and without the remaining tokens.
    prefix_variants = (
        "flatten(transform(sequence(1, length(head)), "
        "i -> array(left(head, i), left(head, i) || substr(core, length(head) + 1))))"
    )

    def hash_variants(
        variants: str, key_type: str, is_probe: bool, is_target: bool
    ) -> str:
        fields = f"xxhash64(evidence, shared, '{key_type}', t) AS signature, {is_probe} AS seeks, {is_target} AS offers"
        return f"transform({variants}, t -> struct({fields}))"

    abbreviation_keys = (
        f"CASE WHEN NOT {STRONG_EVIDENCE} THEN array() "
        f"WHEN is_short THEN {hash_variants('array(core)', 'short', True, False)} "
        f"ELSE {hash_variants(prefix_variants, 'short', False, True)} END"
    )
    with_evidence = parties.where("core <> ''").selectExpr(
        "*", "explode(clues) AS (evidence, shared)"
    )
    return with_evidence.where("shared IS NOT NULL").selectExpr(
        "party",
        "evidence",
        f"inline({hash_variants(name_variants, 'alike', True, True)} || {abbreviation_keys})",
    )


def suggest_duplicates(parties: DataFrame) -> DataFrame:
    """Return probable duplicate pairs with the type of name difference and the supporting evidence.

    ``parties`` must have a unique ``party`` column, plus ``entity``, ``record_id``, ``name`` and
    ``clues``, a map from evidence type to the party's value. Names that are equal ignoring case and
    surrounding spaces are left to the exact duplicate check.
    """
    parties = materialize(_with_name_parts(parties))
    matched = with_group_totals(
        _build_blocking_keys(parties),
        ["signature"],
        "party",
        other=("min", "if(offers, party, NULL)"),
    )
    candidate_pairs = matched.where("seeks AND other <> party").selectExpr(
        "greatest(party, other) AS party", "least(party, other) AS other", "evidence"
    )
    other_parties = parties.selectExpr(
        "party AS other", "struct(record_id, name, words, core, is_short) AS twin"
    )
    pairs = first_per_key(
        candidate_pairs, ["party", "other"], f"{STRONG_EVIDENCE} DESC"
    )
    has_abbreviation = (
        f"arrays_overlap(words || twin.words, array({literals(ABBREVIATIONS)}))"
    )
    difference_type = case_when(
        [
            ("words = twin.words", "punctuation or accents"),
            (f"core = twin.core AND {has_abbreviation}", "abbreviation"),
            ("core = twin.core", "suffix"),
            (
                "array_sort(split(core, ' ')) = array_sort(split(twin.core, ' '))",
                "word order",
            ),
            ("is_short <> twin.is_short", "abbreviation"),
        ],
        "typo",
    )
    return (
        pairs.join(parties, "party")
        .join(other_parties, "other")
        .where("lower(trim(name)) <> lower(trim(twin.name))")
        .selectExpr(
            "entity",
            "record_id",
            "name",
            "twin.record_id AS suggested_id",
            "twin.name AS suggested_name",
            f"{difference_type} AS name_difference",
            "levenshtein(core, twin.core) AS edit_distance",
            "evidence",
            f"if({STRONG_EVIDENCE}, 'high', 'low') AS confidence",
        )
    )


def build_review_list(
    staged_customers: DataFrame, staged_contacts: DataFrame, staged_branches: DataFrame
) -> DataFrame:
    """List probable duplicate customers and duplicate branches for manual review.

    CRM contacts provide transitive links: two customers count as linked if any chain of shared
    phone numbers and e-mail addresses connects them.
    """
    clusters = build_identity_clusters(
        build_linkable_records(staged_customers, staged_contacts)
    )
    customers = with_columns(staged_customers, record_id="'erp:' || customer_id").join(
        clusters, "record_id"
    )
    customers = customers.selectExpr(
        *aliased_exprs(
            party="record_id",
            entity="'customer'",
            record_id="customer_id",
            name="customer_name",
            clues=f"map({literal(LINKED)}, if(erp_records > 1, cluster_id, NULL), "
            f"{literal(SAME_TERRITORY)}, territory)",
        )
    )
    branches = build_branch_dimension(staged_branches).selectExpr(
        *aliased_exprs(
            party="'branch:' || name_key",
            entity="'branch'",
            record_id="branch_id",
            name="branch_name",
            clues=f"map({literal(SAME_MANAGER)}, nullif(lower(trim(manager_name)), ''), "
            f"{literal(SAME_REGION)}, lower(trim(region)))",
        )
    )
    return suggest_duplicates(customers.unionByName(branches))
