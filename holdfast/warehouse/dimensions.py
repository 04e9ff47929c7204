"""The product, geography and branch dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    case_when,
    literal,
    aliased_columns,
)
from holdfast.sources.schemas import RAW_TABLES

# Maps a keyword in the product group to a banking category; the first match takes precedence.
PRODUCT_CATEGORIES = {
    "loan": "Lending",
    "deposit": "Deposits",
    "card": "Cards",
    "insurance": "Insurance",
    "invest": "Investment",
}
DEFAULT_PRODUCT_CATEGORY = "Other Services"


def build_product_dimension(staged_products: DataFrame) -> DataFrame:
    """Build the product dimension with a surrogate key and banking category."""
    rules = (
        (f"contains(lower(product_group), {literal(keyword)})", category)
        for keyword, category in PRODUCT_CATEGORIES.items()
    )
    return staged_products.selectExpr(
        "md5(product_id) AS product_key",
        "product_id",
        "item_code",
        "product_name",
        "product_group",
        f"{case_when(rules, DEFAULT_PRODUCT_CATEGORY)} AS product_category",
        "created_at",
        "modified_at",
    )


def build_geography_dimension(
    staged_territories: DataFrame, staged_branches: DataFrame
) -> DataFrame:
    """Full-outer-join territories to per-region branch metrics on a case-insensitive name match."""
    measures = {
        "branch_count": "count(*)",
        "total_staff": "sum(staff_count)",
        "earliest_branch_date": "min(opened_date)",
        "avg_performance_rating": "avg(performance_rating)",
    }
    regions = staged_branches.groupBy("region").agg(*aliased_columns(**measures))
    joined = staged_territories.join(
        regions, expr("lower(territory_name) = lower(region)"), "full"
    )
    return joined.selectExpr(
        "md5(coalesce(territory_code, region, 'UNKNOWN')) AS geography_key",
        "territory_code",
        "territory_name",
        "region",
        *measures,
        "coalesce(territory_name, region) AS display_name",
    )


def build_branch_dimension(staged_branches: DataFrame) -> DataFrame:
    """Deduplicate branches by name, ignoring case and spacing; keep the first row sorted by all columns."""
    columns = list(RAW_TABLES["gs_branches"].types)
    nulls_last = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    keyed = with_columns(
        staged_branches, name_key="regexp_replace(lower(trim(branch_name)), ' +', ' ')"
    )
    deduplicated = (
        keyed.where("name_key <> ''")
        .groupBy("name_key")
        .agg(
            *aliased_columns(kept=f"min(struct({nulls_last}))", source_rows="count(*)")
        )
    )
    field_exprs = aliased_exprs(**{column: f"kept.{column}" for column in columns})
    return deduplicated.selectExpr("name_key", *field_exprs, "source_rows")
