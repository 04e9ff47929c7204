"""UTC date arithmetic and parsing of manually entered dates."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from holdfast.functions.expressions import case_when, literal

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Accepted date formats, each with a full-match regex and a replacement that puts its groups in ISO order.
DATE_INPUT_FORMATS = {
    "yyyy-MM-dd": (r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1-$2-$3"),
    "dd/MM/yyyy": (r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z", "$3-$2-$1"),
    "MM-dd-yyyy": (r"\A([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\z", "$3-$1-$2"),
}


def days_before(as_of: date, days: int) -> str:
    """Return a date literal for ``days`` days before ``as_of``."""
    return literal(as_of - timedelta(days))


def midnight(as_of: date, days_back: int = 0) -> str:
    """Return a timestamp literal for 00:00 UTC, ``days_back`` days before ``as_of``."""
    return literal(datetime.combine(as_of - timedelta(days_back), time(), timezone.utc))


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_midnight(date_col: str) -> str:
    """Convert a date column to a timestamp at 00:00 UTC."""
    return f"timestamp_seconds(bigint(unix_date({date_col})) * {SECONDS_PER_DAY})"


def elapsed_micros(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def elapsed_seconds(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return f"({elapsed_micros(start, end)} div {MICROS_PER_SECOND})"


def elapsed_days(start: str, end: str) -> str:
    """Return the number of 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return (
        f"int({elapsed_micros(start, end)} div {SECONDS_PER_DAY * MICROS_PER_SECOND})"
    )


def parse_date(column: str) -> str:
    """Parse a manually entered date, or return null if invalid. Day and month are never swapped as a fallback."""
    branches = " ".join(
        f"WHEN {_matches_pattern(column, pattern)} "
        f"THEN regexp_replace(trim({column}), {literal(pattern)}, {literal(replacement)})"
        for pattern, replacement in DATE_INPUT_FORMATS.values()
    )
    return f"try_cast(CASE {branches} END AS date)"


def detect_date_format(column: str, parsed_col: str) -> str:
    """Return the format of a date string, or 'missing' or 'invalid', given its parsed value."""
    error_rules = [
        (f"coalesce(trim({column}), '') = ''", "missing"),
        (f"{parsed_col} IS NULL", "invalid"),
    ]
    format_rules = [
        (_matches_pattern(column, pattern), fmt)
        for fmt, (pattern, _) in DATE_INPUT_FORMATS.items()
    ]
    return case_when(error_rules + format_rules)


def _matches_pattern(column: str, pattern: str) -> str:
    return f"trim({column}) RLIKE {literal(pattern)}"
