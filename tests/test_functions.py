"""Column functions tested against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import current_timestamp, lit, unix_millis

from floorpulse.functions import keys, times, values
from tests.rows import HOUR, T0, at

NEW_YEAR_MS = 1_704_067_200_000


def text(value):
    return lit(value).cast("string")


def instant(timestamp_str):
    return times.parse_event_time(text(timestamp_str))


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    "device, feature, prefix",
    [
        ("D1", None, "4A4079"),
        ("D1", " \t", "4A4079"),
        ("D1", "temp", "B1D64F"),
        (None, "", "37A625"),
    ],
)
def test_row_key(evaluate, device, feature, prefix):
    assert (
        evaluate(keys.row_key(text(device), lit(NEW_YEAR_MS), text(feature)))
        == f"{prefix}|{NEW_YEAR_MS}"
    )


def test_key_prefix_truncates_fingerprint(evaluate):
    digest = evaluate(keys.fingerprint(text("D1")))
    assert len(digest) == 32 and digest == digest.upper()
    assert evaluate(keys.key_prefix(text("D1"), digits=10)) == digest[:10]


def test_store_keys_format_null_parts_as_empty_strings(evaluate):
    assert evaluate(keys.whitelist_key(text("E1"), text(None))) == "whiteList:E1:"
    assert (
        evaluate(keys.rule_key(text(None), text("TEMP"), text("a:b")))
        == "rule::TEMP:a:b"
    )
    assert evaluate(keys.point_id(text("E1"), text(None))) is None


@pytest.mark.parametrize(
    "word, digits, bits",
    [
        (5, 8, "00000101"),
        (300, 8, "100101100"),
        (-1, 8, "1" * 32),
        (1, 40, "0" * 39 + "1"),
    ],
)
def test_status_bits(evaluate, word, digits, bits):
    assert evaluate(values.status_bits(lit(word), digits)) == bits


@pytest.mark.parametrize("number", [None, math.nan, math.inf, -math.inf])
def test_null_nan_and_infinity_are_not_finite(evaluate, number):
    assert evaluate(values.is_finite(lit(number).cast("double"))) is False


@pytest.mark.parametrize(
    "ms, layout, written",
    [
        (NEW_YEAR_MS, None, "2024-01-01 00:00:00"),
        (T0 + 5 * HOUR // 2, None, "2024-03-10 02:30:00"),
        (T0 + 5 * HOUR // 2, "dd/MM/yyyy HH:mm", "10/03/2024 02:30"),
        (times.CALENDAR_START_MS, None, "0001-01-01 00:00:00"),
    ],
)
def test_event_time_formats_and_parses_in_utc(evaluate, ms, layout, written):
    assert evaluate(times.format_event_time(lit(ms + 999), layout)) == written
    assert evaluate(times.parse_event_time(text(written), layout)) == ms


@pytest.mark.parametrize(
    "odd",
    [
        None,
        "",
        "null",
        "2023-02-30 00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00\n",
        "1704067200",
    ],
)
def test_invalid_alarm_times_parse_to_null(evaluate, odd):
    assert evaluate(times.parse_alarm_time(text(odd))) is None


def test_missing_event_time_defaults_to_current_time(evaluate):
    assert evaluate(times.fill_event_time(text(""), lit(at(1999)))) == T0 + 1000
    assert evaluate(times.fill_event_time(text("null"), lit(at(0)))) is None
    now = unix_millis(current_timestamp())
    assert 0 <= evaluate(now - times.fill_event_time(text(None))) < 1000


@pytest.mark.parametrize(
    "hours, direction, minutes",
    [
        (1.5, "after", 90),
        (0.01, "after", 0),
        (-1.76, "befour", 105),
        (1, "before", None),
        (1e30, "after", None),
    ],
)
def test_shift_hours_truncates_to_whole_minutes(evaluate, hours, direction, minutes):
    shifted = times.shift_hours(lit(NEW_YEAR_MS), lit(hours), text(direction))
    assert evaluate((shifted - NEW_YEAR_MS) / 60_000) == minutes


@pytest.mark.parametrize(
    "start, unit, count, end",
    [
        ("2024-01-31 10:00:00", "MONTH", 1, "2024-02-29 10:00:00"),
        ("2020-02-29 23:30:00", "YEAR", -1, "2019-02-28 23:30:00"),
        ("2024-03-09 12:00:00", "DAY", 1, "2024-03-10 12:00:00"),
        ("9999-12-31 23:00:00", "HOUR", 1, None),
        ("2024-01-31 10:00:00", "SHIFT", 1, None),
    ],
)
def test_shift_calendar(evaluate, start, unit, count, end):
    shifted = times.shift_calendar(instant(start), text(unit), lit(count))
    assert evaluate(times.format_event_time(shifted)) == end


def test_elapsed_days_counts_24_hour_periods_not_calendar_days(evaluate):
    before_midnight = instant("2024-01-01 23:00:00")
    after_midnight = instant("2024-01-02 01:00:00")
    assert evaluate(times.elapsed_days(before_midnight, after_midnight)) == 0
    assert (
        evaluate(times.elapsed_days(before_midnight, instant("2024-01-03 23:00:00")))
        == 2
    )
    assert evaluate(times.elapsed_days(after_midnight, before_midnight)) is None
