"""Tests for the SQL expression builders."""

from datetime import date, timedelta

import pytest

from holdfast.functions import dates, keys, numbers
from holdfast.functions.expressions import Bands, literal
from tests.made_up_tables import REFERENCE_TIMESTAMP, ONE_MICROSECOND


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "",
        0.1 + 0.2,
        -1e-300,
        2**40,
        True,
        None,
    ]
    assert evaluate(*map(literal, values)) == values


def test_band_thresholds_are_inclusive_and_null_uses_default(evaluate):
    bands = Bands(">=", [(60, "high"), (40, "medium")], "low")
    scores = ["60", "59", "40", "39", "int(NULL)"]
    assert evaluate(*map(bands.label, scores)) == [
        "high",
        "medium",
        "medium",
        "low",
        "low",
    ]
    assert evaluate(*map(bands.position, scores)) == [1, 2, 2, 3, 3]


def test_email_key_trims_spaces_only(evaluate):
    emails = ["  ZOË@Mail.Test ", "zoë@mail.test\t", " "]
    assert evaluate(*(keys.email_key(literal(email)) for email in emails)) == [
        "zoë@mail.test",
        "zoë@mail.test\t",
        "",
    ]


def test_phone_key_keeps_ascii_digits(evaluate):
    assert evaluate(keys.phone_key("'(+01) 555-٣9'"), keys.phone_key("'n/a'")) == [
        "015559",
        "",
    ]


def test_elapsed_days_truncates_toward_zero(evaluate):
    offsets = [
        timedelta(1) - ONE_MICROSECOND,
        timedelta(1),
        ONE_MICROSECOND - timedelta(1),
        timedelta(-1),
        timedelta(200),
    ]
    expressions = (
        dates.elapsed_days(
            literal(REFERENCE_TIMESTAMP - offset), literal(REFERENCE_TIMESTAMP)
        )
        for offset in offsets
    )
    assert evaluate(*expressions) == [0, 1, 0, -1, 200]


def test_utc_date_handles_day_boundaries_and_pre_epoch_timestamps(evaluate):
    timestamps = [
        REFERENCE_TIMESTAMP,
        REFERENCE_TIMESTAMP - ONE_MICROSECOND,
        REFERENCE_TIMESTAMP.replace(year=1960) - ONE_MICROSECOND,
    ]
    utc_dates = evaluate(
        *(dates.utc_date(literal(timestamp)) for timestamp in timestamps)
    )
    assert utc_dates == [date(2024, 1, 31), date(2024, 1, 30), date(1960, 1, 30)]


def test_parse_date_never_swaps_day_and_month(evaluate):
    date_strings = [
        "03/04/2023",
        "03-04-2023",
        " 2024-02-29 ",
        "25-06-2023",
        "2023-02-29",
        "2023-06-25\n",
    ]
    expected = [date(2023, 4, 3), date(2023, 3, 4), date(2024, 2, 29), None, None, None]
    assert (
        evaluate(*(dates.parse_date(literal(text)) for text in date_strings))
        == expected
    )


def test_round_half_up_tolerates_floating_point_error(evaluate):
    values = [24.049999999999997, -24.049999999999997, 24.0499]
    assert evaluate(*(numbers.round_half_up(literal(x), 1) for x in values)) == [
        24.1,
        -24.1,
        24.0,
    ]


def test_format_dollars_rounds_half_to_even(evaluate):
    amounts = [12.5, 13.5, 1234567.8, -80.0, -0.4]
    formatted = evaluate(
        *(numbers.format_dollars(literal(amount)) for amount in amounts)
    )
    assert formatted == ["$12", "$14", "$1,234,568", "$-80", "$0"]
