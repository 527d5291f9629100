"""Tests for the path, text and time column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from scanroom.functions import paths, text, times
from scanroom.functions.times import Period
from tests.support.rows import NOW, TICK


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*expressions, **columns):
        values = [
            (
                times.timestamp_ntz_lit(value)
                if isinstance(value, datetime)
                else F.lit(value)
            ).alias(name)
            for name, value in columns.items()
        ]
        return list(spark.range(1).select(values).select(*expressions).first())

    return evaluate_expressions


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("a", ["a", 1, "", "top"]),
        ("a/b c/é.tif", ["é.tif", 3, "a/b c", "b c"]),
        ("a//b\n", ["b\n", 3, "a/", ""]),
    ],
)
def test_extracts_path_components(evaluate, path, expected):
    parts = [
        paths.name(),
        paths.depth(),
        paths.parent(),
        paths.parent_folder_name("top"),
    ]
    assert evaluate(*parts, rel_path=path) == expected


def test_slices_path_segments(evaluate):
    slices = [
        paths.take_segments(2),
        paths.segments_from(2),
        paths.segment(3),
        paths.segment(9),
    ]
    assert evaluate(*slices, rel_path="a/b/c/d") == ["a/b", "b/c/d", "c", ""]


@pytest.mark.parametrize(
    ("path", "expected"),
    [("x1/a/x2/b", "x1/a/x2"), ("a\n/x1", "a\n/x1"), ("ax1/x1b", ""), ("x1", "x1")],
)
def test_truncates_path_after_last_matching_segment(evaluate, path, expected):
    assert evaluate(paths.truncate_after_last_match("x[0-9]"), rel_path=path) == [
        expected
    ]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (None, []),
        ("", []),
        ("\n", [""]),
        ("a", ["a"]),
        ("a\r\n\nb\n\n", ["a\r", "", "b", ""]),
    ],
)
def test_splits_text_into_lines(evaluate, value, expected):
    assert evaluate(text.split_lines(F.col("value").cast("string")), value=value) == [
        expected
    ]


def test_format_template_renders_null_as_empty_string(evaluate):
    assert evaluate(text.format_template("{a},{b},{c}!"), a=1, b=None, c="{x}") == [
        "1,,{x}!"
    ]


def test_trim_to_null_strips_only_spaces(evaluate):
    assert evaluate(
        text.trim_to_null("a"), text.trim_to_null("b"), a=" \tx ", b="  "
    ) == ["\tx", None]


@pytest.mark.parametrize("year", [1969, 2024])
def test_seconds_between_truncates_both_timestamps(evaluate, year):
    start = datetime(year, 6, 1) - TICK
    durations = [times.seconds_between("a", "b"), times.seconds_between("b", "a")]
    assert evaluate(*durations, a=start, b=start + TICK) == [1, -1]


def test_time_functions_ignore_daylight_saving(evaluate):
    time_in_dst_gap = datetime(2024, 3, 10, 2, 30)
    expressions = [times.start_of_hour("b"), times.seconds_between("a", "b")]
    assert evaluate(*expressions, a=datetime(2024, 3, 10), b=time_in_dst_gap) == [
        datetime(2024, 3, 10, 2),
        9000,
    ]


def test_age_counts_whole_days(evaluate):
    ages = [times.age_in_days("a", NOW), times.age_in_days("b", NOW)]
    two_days_ago = NOW - timedelta(days=2)
    assert evaluate(*ages, a=two_days_ago, b=two_days_ago + TICK) == [2, 1]


def test_period_boundaries():
    assert Period.day_before(NOW, 31).days() == [date(2024, 1, 15)]
    assert Period.month_before(datetime(2024, 3, 31)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert Period.month_before(datetime(2024, 1, 1)).first == date(2023, 12, 1)
