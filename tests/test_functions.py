"""Tests for column expressions, with ANSI mode on and off."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from courselake.functions import dates, numbers, text

VALUE_COLUMN = "value"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper asserting that an expression maps each ``value`` to its expected output."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(expression, expected, dtype="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"{VALUE_COLUMN} {dtype}"
        )
        assert [row[0] for row in input_df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_outputs


def test_parse_int_truncates_fractions_and_returns_null_for_invalid_input(check):
    valid = {
        "12": 12,
        " 12 ": 12,
        "12.7": 12,
        "-12.7": -12,
        "+5": 5,
        "-2147483648.9": -(2**31),
    }
    invalid = ["1,234", "1e3", "abc", "", "3000000000", ".5", "5.", "5\n", "١٢٣", None]
    check(numbers.parse_int(VALUE_COLUMN), valid | dict.fromkeys(invalid))


def test_parse_double_accepts_only_plain_decimals(check):
    invalid = ["4,5", "1e3", "NaN", "Infinity", "4.5d", "0x10"]
    check(
        numbers.parse_double(VALUE_COLUMN),
        {" 4.50": 4.5, "3000000000": 3e9} | dict.fromkeys(invalid),
    )


def test_extract_first_int(check):
    expected = {
        "(1234 ratings)": 1234,
        " 4.5 stars": 4,
        "1,234": 1,
        "-7": 7,
        "٣ then 8": 8,
    }
    check(
        numbers.extract_first_int(VALUE_COLUMN),
        expected | dict.fromkeys(["abc", "99999999999 1", None]),
    )


def test_difference_does_not_overflow(check):
    expected = {(2**31 - 1, -(2**31)): 2**32 - 1, (None, 1): None}
    check(
        numbers.difference("value.new", "value.old"),
        expected,
        "struct<new: int, old: int>",
    )


def test_percent_rounds_half_away_from_zero_and_handles_division_by_zero(check):
    expected = {
        (1, 800): 0.13,
        (-1, 800): -0.13,
        (3, 2): 150.0,
        (1, 0): None,
        (None, 5): None,
    }
    check(
        numbers.percent("value.part", "value.whole"),
        expected,
        "struct<part: int, whole: int>",
    )


def test_update_month_is_zero_padded_but_not_validated(check):
    expected = {"Last updated 3/2023": "03/2023", "x Last updated 13/20234": "13/2023"}
    unmatched = dict.fromkeys(["Published 3/2023", "last updated 3/2023", "", None])
    check(dates.pad_month(dates.extract_month_year(VALUE_COLUMN)), expected | unmatched)


def test_parse_month(check):
    expected = {"3/2023": date(2023, 3, 1), "12/1999": date(1999, 12, 1)}
    invalid = ["13/2023", "00/2021", "01/0000", "1/23", " 3/2023", None]
    check(dates.parse_month(F.col(VALUE_COLUMN)), expected | dict.fromkeys(invalid))


def test_day_range_bounds_are_inclusive(check):
    first, second, third = (date(2024, 3, day) for day in (1, 2, 3))
    check(
        dates.DayRange.only(second).covers(VALUE_COLUMN),
        {first: False, second: True},
        "date",
    )
    check(
        dates.DayRange(last=second).covers(VALUE_COLUMN),
        {first: True, third: False},
        "date",
    )


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    aware_dt = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    from_micros = dates.utc_from_micros(F.lit(int(aware_dt.timestamp()) * 10**6))
    row = spark.range(1).select(dates.utc_literal(aware_dt), from_micros).first()
    assert set(row) == {datetime(2024, 3, 10, 2, 30)}


def test_array_item_supports_positive_and_negative_indexes(check):
    items = text.split_fields(VALUE_COLUMN, "|")
    check(text.array_item(items, 1), {"a| b|": " b", "a": None})
    check(text.array_item(items, -2), {"a||c": "", "a": None})


def test_drop_empty_items_keeps_whitespace_items(check):
    items = text.split_fields(VALUE_COLUMN, "|")
    check(text.drop_empty_items(items), {"a,b||,,| ": ["ab", " "]})


def test_only_ascii_whitespace_is_trimmed(check):
    check(text.trim_whitespace(VALUE_COLUMN), {"\n\t a b \r": "a b", "\xa0a": "\xa0a"})


@pytest.mark.parametrize(
    ("term", "literal", "matching"),
    [
        ("red", False, {"Red rod"}),
        ("Red", False, set()),
        ("r_d%d", False, {"Red rod"}),
        ("\\", False, {"r_d \\ 5%"}),
        ("", False, {"Red rod", "r_d \\ 5%"}),
        ("R_D", True, {"r_d \\ 5%"}),
    ],
)
def test_search_patterns(check, term, literal, matching):
    expected = {title: title in matching for title in ("Red rod", "r_d \\ 5%")}
    check(text.contains_pattern(VALUE_COLUMN, term, literal), expected)


def test_file_extension(check):
    check(
        text.file_extension(VALUE_COLUMN),
        {"a/b.en.VTT": "vtt", "a.b/c": "", "a.": "", ".rc": "rc"},
    )
