"""Mobile app usage metrics: active users, most used features and event sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.dates import utc_date
from holdfast.functions.expressions import (
    aliased_exprs,
    with_columns,
    literal,
    aliased_columns,
)
from holdfast.functions.keys import email_key
from holdfast.operators.joins import left_join_salting_nulls
from holdfast.warehouse.customers import build_email_lookup
from holdfast.warehouse.rules import ACTIVE_DAYS, RECENT_DAYS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_active_users(staged_sessions: DataFrame) -> DataFrame:
    """Estimate daily, 30-day and 90-day active users for every day with a session.

    Sessions are aggregated in a single pass into one fixed-size HyperLogLog sketch per day. Rolling counts
    merge those sketches, so their cost scales with the number of days rather than the number of users.
    """
    user_hash = f"xxhash64({email_key('customer_email')})"
    daily_sketches = staged_sessions.groupBy(
        *aliased_columns(day=utc_date("session_start_at"))
    ).agg(
        *aliased_columns(
            sessions="count(*)", users=f"hll_sketch_agg({user_hash}, {SKETCH_BITS})"
        )
    )

    def active_users_expr(lookback_days: int) -> str:
        return f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age <= {lookback_days}))"

    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {ACTIVE_DAYS})) AS age")
        .groupBy(*aliased_columns(activity_date="date_add(day, age)"))
        .agg(
            *aliased_columns(
                session_count="sum(sessions) FILTER (WHERE age = 0)",
                daily_users=active_users_expr(0),
                users_30d=active_users_expr(RECENT_DAYS),
                users_90d=active_users_expr(ACTIVE_DAYS),
            )
        )
        .where("session_count > 0")
    )


def get_favourite_features(staged_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's most frequent event type, breaking ties alphabetically."""
    events = staged_events.selectExpr(
        "event_id", f"{email_key('customer_email')} AS email_key", "event_type"
    ).distinct()
    type_counts = events.groupBy("email_key", "event_type").agg(
        *aliased_columns(uses="count(*)")
    )
    measures = {
        "most_used_feature": "min(struct(-uses, event_type)).event_type",
        "feature_events": "max(uses)",
        "total_events": "sum(uses)",
        "features_used": "count(*)",
        "feature_share": "max(uses) / sum(uses)",
    }
    user_stats = type_counts.groupBy("email_key").agg(*aliased_columns(**measures))
    return user_stats.join(build_email_lookup(customers), "email_key").selectExpr(
        "unified_customer_id", *measures
    )


def with_payload_source(staged_events: DataFrame) -> DataFrame:
    """Add ``source`` from the payload's top-level "source" key; null if missing, non-string or malformed."""
    # The JSON parser stops after the first value and keeps partial results. To detect this, wrap the payload
    # in an array with a trailing sentinel, which is the second and last element only if the payload is
    # exactly one well-formed value. The sentinel is the payload's own hash, so a payload cannot forge it.
    sentinel = "xxhash64(event_data)"
    wrapped = f"""concat('[', event_data, ',{{"seal":', {sentinel}, '}}]')"""
    schema = literal("array<struct<source: variant, seal: variant>>")
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = with_columns(
        staged_events, parsed=f"from_json({wrapped}, {schema}, {strict_options})"
    )
    is_valid_json = (
        f"size(parsed) = 2 AND try_cast(get(parsed, 1).seal AS bigint) = {sentinel}"
    )
    source = "get(parsed, 0).source"
    has_string_source = f"{is_valid_json} AND schema_of_variant({source}) = 'STRING'"
    return with_columns(
        parsed, source=f"if({has_string_source}, string({source}), NULL)"
    ).drop("parsed")


def aggregate_monthly_feature_usage(
    staged_events: DataFrame, staged_sessions: DataFrame
) -> DataFrame:
    """Count events and distinct users per month, feature, platform and source."""
    # Parse payloads in the scan stage so they are never shuffled.
    events = with_payload_source(staged_events).selectExpr(
        "event_id",
        "session_id",
        "event_type",
        "source",
        *aliased_exprs(
            user_key=email_key("customer_email"),
            usage_month=f"trunc({utc_date('event_at')}, 'month')",
        ),
    )
    # Pre-aggregate events before the session join, and salt null session IDs by user to avoid skew.
    counts = (
        events.distinct()
        .groupBy(*events.columns[1:])
        .agg(*aliased_columns(events="count(*)"))
    )
    return (
        left_join_salting_nulls(
            counts,
            staged_sessions.select("session_id", "platform"),
            "session_id",
            spread_by="user_key",
        )
        .groupBy("usage_month", "event_type", "platform", "source")
        .agg(
            *aliased_columns(
                event_count="sum(events)", user_count="count(DISTINCT user_key)"
            )
        )
    )
