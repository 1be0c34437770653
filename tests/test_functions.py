"""Tests for the calendar, string parsing and rounding functions."""

import math
import re
from datetime import date, timedelta
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from epipanel import Study
from epipanel.functions import calendar
from epipanel.functions.numeric import per_100k, round_half_even
from epipanel.functions.parsing import (
    folded,
    parse_date,
    parse_number,
    parse_week_number,
)
from tests.helpers import assert_rows_equal


def test_epi_weeks_match_wednesday_count_over_fifty_years(table):
    expected, wednesday, week = [], date(1992, 1, 1), 0
    while wednesday.year < 2042:
        week = week + 1 if (wednesday - timedelta(7)).year == wednesday.year else 1
        expected += [
            (wednesday + timedelta(n), wednesday.year, week, wednesday + timedelta(3))
            for n in range(-3, 4)
        ]
        wednesday += timedelta(7)
    days_df = table("day date", [row[:1] for row in expected])
    result_df = days_df.select(
        "day",
        calendar.epi_year("day"),
        calendar.epi_week("day"),
        calendar.week_ending("day"),
    )
    assert_rows_equal(result_df, expected)


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)))
def test_date_falls_within_its_epi_year(day):
    year = calendar.epi_year_of(day)
    assert calendar.epi_year_start(year) <= day < calendar.epi_year_start(year + 1)


def test_parse_date_accepts_only_valid_dates(table):
    cases = [
        ("2021-03-04T00:00:00.000", date(2021, 3, 4)),
        ("2021-03-04T23:59:59-11:00", date(2021, 3, 4)),
        ("2020-02-29 and so on", date(2020, 2, 29)),
        ("1500-01-01", date(1500, 1, 1)),
        *(
            (text, None)
            for text in (
                "2021-02-29",
                "2021-3-4",
                "2021",
                " 2021-03-04",
                "0000-01-01",
                "",
                None,
            )
        ),
    ]
    assert_rows_equal(
        table("text string", [case[:1] for case in cases]).select(
            "text", parse_date("text")
        ),
        cases,
    )


def test_parse_number_accepts_only_finite_decimals(table):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("07.e- dx", repeat=length)
    ]
    texts += [
        "1e999",
        "9" * 400,
        "0" * 400 + "1",
        "NaN",
        "Infinity",
        "0x1p3",
        "１２",
        "1,204",
        "7\n",
        "\t7",
        "+1E+2",
    ]

    def parse_with_python(text):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    parsed_df = (
        table("text string", zip(texts))
        .repartition(2)
        .select("text", parse_number("text"))
    )
    assert_rows_equal(parsed_df, [(text, parse_with_python(text)) for text in texts])


def test_parse_week_number_accepts_only_integers_in_range(table):
    cases = [("1", 1), (" 53 ", 53), ("3.00", 3), ("120e-1", 12)]
    cases += [(text, None) for text in ("0", "54", "2.5", "1e30", None)]
    assert_rows_equal(
        table("text string", [case[:1] for case in cases]).select(
            "text", parse_week_number("text")
        ),
        cases,
    )


def test_case_folding_trims_only_spaces_and_lowercases_unicode(table):
    assert_rows_equal(
        table("text string", [("  ÉVR ΟΔΟΣ ",), ("\tA",)]).select(folded("text")),
        [("évr οδος",), ("\ta",)],
    )


def test_rounds_half_to_even_without_negative_zero(table):
    rounded_df = table("x double", zip([2.5, 3.5, -2.5, -0.4])).select(
        round_half_even(col("x")).cast("string")
    )
    assert_rows_equal(rounded_df, zip(["2.0", "4.0", "-2.0", "0.0"]))


def test_per_100k_is_null_for_null_inputs_or_zero_population(table):
    df = table(
        "deaths double, population double",
        [(5.0, 1e6), (5.0, 0.0), (5.0, None), (None, 1e6)],
    )
    assert_rows_equal(df.select(per_100k("deaths")), zip([0.5, None, None, None]))


@pytest.mark.parametrize(
    "wrong",
    [
        {"first_week": date(2020, 1, 24)},
        {"last_week": date(2019, 1, 5)},
        {"test_year": 2021},
    ],
)
def test_study_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Study(**wrong)
