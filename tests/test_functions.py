"""Tests for string parsing and for money and time arithmetic. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from crewledger.functions.pay import (
    budget_columns,
    compensation,
    currency_code,
    rounded_mean_sql,
)
from crewledger.functions.text import (
    read_bare_date,
    read_date,
    read_integer,
    read_number,
    read_time,
    trim_lower,
)
from crewledger.functions.times import tenure_years, instant_to_utc_ntz, seconds_between
from crewledger.schemas import FRACTION_TYPE
from tests.support import assert_rows, make_df

UNPARSEABLE_VALUES = [None, "", " ", "n/a"]


def assert_maps(function, expected, input_type="string"):
    df = make_df(f"value {input_type}", [(value,) for value in expected])
    assert_rows(df.select("value", function(col("value"))), expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_date_requires_valid_date_in_strict_format(configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["2024-02-29", "  2024-02-29 ", "2024-02-29 23:59:59"]
    invalid = [
        *UNPARSEABLE_VALUES,
        *["2023-02-29", "2024-13-01", "0000-01-01", "2024", "2024-2-9", "29.02.2024"],
        *[
            "\t2024-02-29",
            "2024-02-29\n",
            "2024-02-29T10:00:00",
            "2024-02-29  10:00:00",
        ],
        *[
            "2024-02-29 24:00:00",
            "2024-02-29 10:00:60",
            "2024-02-29 10:00",
            "２０２４-02-29",
        ],
    ]
    boundaries = {"0001-01-01": date.min, "9999-12-31": date.max}
    assert_maps(
        read_date,
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid) | boundaries,
    )


def test_read_bare_date_rejects_time_component():
    assert_maps(
        read_bare_date, {" 2024-02-29": date(2024, 2, 29), "2024-02-29 00:00:00": None}
    )


def test_read_time_parses_as_utc_even_in_session_timezone_dst_gap(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 2:30:00": None,
    }
    assert_maps(read_time, expected)
    assert_maps(lambda text: instant_to_utc_ntz(read_time(text)), expected)


def test_read_integer_accepts_at_most_eighteen_digits():
    valid = {" 007 ": 7, "-5": -5, "9" * 18: 10**18 - 1}
    invalid = [*UNPARSEABLE_VALUES, "1" * 19, "+5", "5.0", "5e1", "- 5"]
    assert_maps(read_integer, valid | dict.fromkeys(invalid))


def test_read_number_accepts_only_plain_decimal_notation():
    invalid = [
        *UNPARSEABLE_VALUES,
        "5%",
        "4250,00",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "1d",
    ]
    assert_maps(read_number, {" 1.50 ": 1.5, "-3": -3.0} | dict.fromkeys(invalid))


def test_decimals_round_half_away_from_zero_and_overflow_to_null():
    expected = {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 50: Decimal("0.00"),
        "0" * 50 + "99.994": Decimal("99.99"),
        "99.995": None,
    }
    assert_maps(lambda text: read_number(text, FRACTION_TYPE), expected)


def test_case_conversion_affects_only_ascii_letters():
    assert_maps(trim_lower, {" ÄBC\t ": "Äbc\t"})
    assert_maps(currency_code, {" eur ": "EUR", "ßfr": "ßFR", "  ": None, None: None})


def test_compensation_rounds_half_cents_away_from_zero():
    salaries = make_df(
        "base_salary string, bonus_pct string",
        [
            ("100.10", "0.05"),
            ("-100.10", "0.05"),
            ("1.00", "0"),
            ("1.00", None),
            (None, "0.10"),
        ],
    ).selectExpr(
        "CAST(base_salary AS DECIMAL(18,2))", "CAST(bonus_pct AS DECIMAL(4,2))"
    )
    expected = [Decimal("105.11"), Decimal("-105.11"), Decimal("1.00"), None, None]
    assert_rows(salaries.select(compensation()), zip(expected))


def test_rounded_mean_avoids_double_rounding():
    totals = make_df(
        "amount decimal(38,2), people bigint",
        [
            (Decimal("500.00"), 100_001),
            (Decimal("0.01"), 2),
            (Decimal("-0.01"), 2),
            (None, 0),
        ],
    )
    expected = [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]
    assert_rows(totals.selectExpr(rounded_mean_sql("amount", "people")), zip(expected))


def test_over_budget_only_when_headcount_exceeds_non_null_budget():
    budgets = make_df("head_count_budget bigint", [(2,), (3,), (4,), (None,)])
    assert_rows(
        budgets.select(*budget_columns(lit(3))),
        [
            (3, 1, "OVER BUDGET"),
            (3, 0, "WITHIN BUDGET"),
            (3, -1, "WITHIN BUDGET"),
            (3, None, "WITHIN BUDGET"),
        ],
    )


def test_tenure_is_negative_for_future_hire_dates():
    expected = {
        date(2014, 1, 1): 10.0,
        date(2023, 7, 1): 0.5,
        date(2024, 7, 1): -0.5,
        None: None,
    }
    assert_maps(
        lambda hire_date: tenure_years(hire_date, date(2024, 1, 1)), expected, "date"
    )


def test_seconds_between_rounds_down():
    df = make_df(
        "start timestamp_ntz, end timestamp_ntz",
        [(datetime(2024, 1, 1, microsecond=1), datetime(2024, 1, 2))],
    )
    assert_rows(df.select(seconds_between(col("start"), col("end"))), [(86_399,)])
