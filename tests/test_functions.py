"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from smeltery.functions.dates import (
    timestamp_at_hour,
    seconds_between,
    utc_datetime,
    to_utc_date,
)
from smeltery.functions.numbers import (
    from_cents,
    quarantine_rate,
    to_amount,
    to_cents,
    totals_within_tolerance,
)
from smeltery.functions.text import narrowest_type, sql_literal, title_case
from smeltery.runtime.session import settings
from tests.helpers import parse_timestamp, normalize_rows


def evaluate(spark, columns):
    return list(normalize_rows(spark.range(1).select(*columns))[0])


def check(spark, column_fn, cases):
    assert evaluate(spark, [column_fn(F.lit(value)) for value in cases]) == list(
        cases.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_amount_rounds_half_up_and_returns_null_for_invalid_values(spark, ansi):
    cases = {
        0.004: Decimal("0.00"),
        0.005: Decimal("0.01"),
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        99999999.99: Decimal("99999999.99"),
        99999999.995: None,
        float("inf"): None,
        float("nan"): None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, to_amount, cases)
        check(spark, lambda value: from_cents(to_cents(to_amount(value))), cases)


def test_title_case_splits_on_spaces_only(spark):
    check(
        spark,
        title_case,
        {" SMB ": "Smb", "mid-market": "Mid-market", "a B\t": "A B\t", "": ""},
    )


def test_type_inference_requires_strict_number_and_date_formats(spark):
    valid_cases = {
        "007": "integer",
        "-1": "integer",
        "-1.50": "double",
        "2024-02-29": "date",
    }
    malformed = [
        "1e3",
        " 1",
        "1\r",
        "+1",
        "1.",
        ".5",
        "2025-02-29",
        "2025-3-1",
        "2025-03-01T",
    ]
    check(spark, narrowest_type, valid_cases | dict.fromkeys(malformed, "string"))


def test_sql_literals_round_trip(spark):
    texts = ["it's", "back\\slash\\", '"', "two\nlines"]
    assert evaluate(spark, [F.expr(sql_literal(text)) for text in texts]) == texts


def test_datetime_functions_ignore_session_time_zone(spark):
    assert evaluate(
        spark,
        [
            to_utc_date(F.lit(parse_timestamp("03-01"))),
            to_utc_date(F.lit(utc_datetime(1969, 12, 31, 23))),
            to_utc_date(F.lit(parse_timestamp("03-01 15:00")), offset_hours=9),
            timestamp_at_hour(F.lit(date(2025, 3, 10)), 8, offset_hours=9),
            seconds_between(
                F.lit(parse_timestamp("03-09")),
                F.lit(parse_timestamp("03-10 00:00:00.25")),
            ),
        ],
    ) == [
        date(2025, 3, 1),
        date(1969, 12, 31),
        date(2025, 3, 2),
        parse_timestamp("03-09 23:00"),
        86400.25,
    ]


def test_quarantine_rate(spark):
    counts = [(200, 150), (7, 7), (7, 0), (0, 0), (-3, 9), (10, 15)]
    rates = [quarantine_rate(F.lit(before), F.lit(after)) for before, after in counts]
    assert evaluate(spark, rates) == [0.25, 0.0, 1.0, 0.0, 0.0, -0.5]


@pytest.mark.parametrize(
    ("first", "second", "tolerance", "agree"),
    [
        ("0", "0", 0.01, True),
        ("52.30", "52.304", 0.01, True),
        ("52.30", "52.32", 0.01, False),
        ("8", "10", 2.5, True),
        ("8", "10", 2.0, False),
        # In double precision, a one-cent difference can fall on either side of the tolerance.
        ("1000.00", "1000.01", 0.01, True),
        ("1.00", "1.01", 0.01, False),
    ],
)
def test_totals_tolerance_is_exclusive(spark, first, second, tolerance, agree):
    is_match = totals_within_tolerance(
        F.lit(Decimal(first)), F.lit(Decimal(second)), tolerance
    )
    assert evaluate(spark, [is_match]) == [agree]
