"""Tests for column expressions. All names, numbers and contact details are synthetic."""

import csv
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from tests.support.results import evaluate_expression
from wardline.functions import aggregates, dates, notes, personal, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, expected, data_type="string"):
        inputs = [(value,) for value in expected]
        results = evaluate_expression(
            spark, column_fn(F.col("x")), f"x {data_type}", inputs
        )
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_trimming_removes_only_spaces(check):
    check(
        text.trimmed,
        {"   ": None, "": None, None: None, " Ann\t": "Ann\t", "\xa0A ": "\xa0A"},
    )


def test_folder_names_are_sanitised_bounded_and_unique(spark):
    teams = ["team_01", "a/b", "a:b", "", "..", "x" * 300, "x" * 301]
    names = evaluate_expression(
        spark, text.safe_folder_name(F.col("x")), "x string", list(zip(teams))
    )
    assert names[0] == "team_01" and len(set(names)) == len(teams)
    assert all(re.fullmatch("[A-Za-z0-9_~]{1,120}", name) for name in names)


def test_middle_names_skip_blanks(spark):
    inputs = [(None, " Kim "), (" Lee ", "Kim"), ("", " "), ("Lee", None)]
    joined = personal.join_middle_names(F.col("a"), F.col("b"))
    assert evaluate_expression(spark, joined, "a string, b string", inputs) == [
        "Kim",
        "Lee Kim",
        None,
        "Lee",
    ]


def test_format_address_trims_result_and_strips_leading_placeholder(spark):
    expected = {
        (" 1 High St ", "", " Leeds "): "1 High St ,  Leeds",
        (" no address held", None, "York"): "York",
        ("NO ADDRESS", " ", None): None,
        ("1 Mill Rd", "No address", None): "1 Mill Rd, No address",
    }
    address_col = personal.format_address(F.col("a"), [F.col("b"), F.col("c")])
    assert evaluate_expression(
        spark, address_col, "a string, b string, c string", expected
    ) == [*expected.values()]


def test_nino_is_cleaned_but_not_corrected(check):
    expected = {"qq 12 34 56 c": "QQ123456C", "un known": None, "q1": "Q1", "": None}
    check(personal.clean_nino, expected)
    check(
        personal.valid_nino,
        {"qq123456 c": "QQ123456C", "QQ123456E": None, "QQ123456C\n": None},
    )


def test_gender_defaults_to_unknown(check):
    check(
        personal.gender_code,
        {" FEMALE ": "F", "m": "M", "Other": "O", "n/a": "X", None: "X"},
    )


def test_one_line_note_replaces_each_control_character_with_space(check):
    check(personal.one_line_note, {"a\r\nb\tc\n": "a  b c", "\n\t": None})


def test_postcode_issues(check):
    check(
        personal.postcode_issue,
        {
            " zz1 1zz ": None,
            "ZZ11ZZ": "missing_space",
            "ZZ1  1ZZ": "malformed",
            " ": None,
        },
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_overflow_raises_regardless_of_ansi_mode(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    max_amount = Decimal(10**16 - 1)
    check(personal.money, {max_amount: max_amount, None: None}, "decimal(18,0)")
    with pytest.raises(Exception, match="does not fit"):
        check(personal.money, {max_amount + 1: None}, "decimal(18,0)")


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/Sao_Paulo"])
def test_birth_dates_ignore_session_time_zone(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        datetime(2011, 12, 30, 12): "30/12/2011",
        datetime(1950, 1, 31, 23, 59, 59, 999999): "31/01/1950",
        datetime(999, 6, 7): "07/06/0999",
    }
    check(dates.day_month_year, expected, "timestamp_ntz")


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check):
    ages = {date(2025, 2, 28): 64, date(2025, 3, 1): 65, date(2024, 2, 29): 64}
    check(lambda as_of: dates.age_on(F.lit(date(1960, 2, 29)), as_of), ages, "date")


def test_percentages_round_up_exactly(check):
    expected = {0: 0, 1: 1, 20: 1, 21: 2, 10**17 + 1: 5 * 10**15 + 1}
    check(lambda count: aggregates.ceil_percent_of(count, 5), expected, "bigint")


def test_email_and_phone_counts_exclude_partial_matches(check):
    check(
        notes.count_emails,
        {"a@b.example, a@b.example": 2, "a@b": 0, "x@y.z@w.v": 1, " @a.b": 0},
    )
    phone_counts = {
        "+44 7700 900123 or 07700900123": 2,
        "077009001234": 0,
        "107700900123": 0,
    }
    check(notes.count_phones, phone_counts)


def test_terms_match_whole_words_anywhere_in_long_note(check):
    long_note = "x " * 50_000 + "fall"
    expected = {
        "rainfall": False,
        "İfall": False,
        "NOT\r\n coping.": True,
        long_note: True,
    }
    check(lambda note: notes.mentions_any(note, ["Fall", "not coping"]), expected)
