"""Tests for time range codes, custom date bounds and durations."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, unix_seconds

from metricboard import SettingError, resolve_periods
from metricboard.functions import dates
from metricboard.functions.literals import timestamp_literal
from metricboard.operators.calendar import list_past_periods, build_range_calendar
from tests.samples import make_df

WEDNESDAY = "2023-11-15"


@pytest.mark.parametrize(
    ("as_of", "code", "rolls", "date_from", "date_to"),
    [
        (WEDNESDAY, "7d", False, "2023-11-06", "2023-11-13"),
        (WEDNESDAY, "7dp", False, "2023-10-30", "2023-11-06"),
        (WEDNESDAY, "30d", False, "2023-10-01", "2023-11-01"),
        (WEDNESDAY, "30dp", False, "2023-09-01", "2023-10-01"),
        (WEDNESDAY, "q", False, "2023-07-01", "2023-10-01"),
        (WEDNESDAY, "qp", False, "2023-04-01", "2023-07-01"),
        (WEDNESDAY, "ty", False, "2023-01-01", "2023-11-15"),
        (WEDNESDAY, "typ", True, "2022-02-17", "2023-01-01"),
        (WEDNESDAY, "y", False, "2022-01-01", "2023-01-01"),
        (WEDNESDAY, "yp", False, "2021-01-01", "2022-01-01"),
        (WEDNESDAY, "2y", False, "2020-01-01", "2022-01-01"),
        (WEDNESDAY, "2yp", False, "2018-01-01", "2020-01-01"),
        (WEDNESDAY, "a", True, "1970-01-01", "2100-01-01"),
        (WEDNESDAY, "7dp", True, "2023-11-01", "2023-11-08"),
        (WEDNESDAY, "30dp", True, "2023-09-16", "2023-10-16"),
        (WEDNESDAY, "2yp", True, "2019-11-15", "2021-11-15"),
        ("2023-05-31", "q", True, "2023-03-03", "2023-05-31"),
        ("2023-05-31", "qp", True, "2022-12-03", "2023-03-03"),
        ("2024-02-29", "y", True, "2023-03-01", "2024-02-29"),
        ("2024-01-01", "ty", False, "2024-01-01", "2024-01-01"),
        ("2024-01-01", "2y", False, "2022-01-01", "2024-01-01"),
        ("2023-11-19", "7d", False, "2023-11-06", "2023-11-13"),
        ("2023-11-20", "7d", False, "2023-11-13", "2023-11-20"),
    ],
)
def test_range_codes_resolve_to_expected_periods(
    spark, as_of, code, rolls, date_from, date_to
):
    rolling = [code.removesuffix("p")] if rolls else []
    (period,) = resolve_periods(spark, code, date.fromisoformat(as_of), rolling=rolling)
    assert (period.time_range, str(period.date_from), str(period.date_to)) == (
        code,
        date_from,
        date_to,
    )


def test_rolling_is_configured_per_range(spark):
    week, month = resolve_periods(
        spark, " 7d,30d,,7d", date.fromisoformat(WEDNESDAY), rolling=["30d"]
    )
    assert (week.date_to, month.date_to) == (date(2023, 11, 13), date(2023, 11, 15))


def test_comparison_window_uses_period_length_not_calendar_month(spark):
    (october,) = resolve_periods(
        spark, "c", date.today(), date_from="2023-10", date_to="2023-11"
    )
    assert (october.prev_from, october.date_from) == (
        date(2023, 8, 31),
        date(2023, 10, 1),
    )


@pytest.mark.parametrize("time_ranges", ["ap", "7D", "7d,week", "c"])
def test_unknown_codes_and_missing_bounds_are_rejected(spark, time_ranges):
    with pytest.raises(SettingError):
        resolve_periods(spark, time_ranges, date(2023, 11, 15), date_from="2023")
    with pytest.raises(SettingError):
        build_range_calendar(make_df(spark, [], "as_of date"), time_ranges)


def test_past_periods_are_fully_within_date_bounds(spark):
    periods = list_past_periods(spark, "7d,30d,q", date(2024, 1, 2), date(2024, 3, 1))
    assert [period.date_from for period in periods if period.time_range != "7d"] == [
        date(2024, 2, 1)
    ]
    assert [period.date_from for period in periods[1:]] == [
        date(2024, 1, 8) + timedelta(weeks=n) for n in range(7)
    ]


def test_parses_custom_date_bounds(spark):
    valid_times = [
        "",
        " 8",
        " 08",
        " 23:59",
        " 8:00:59",
        " 08:00:00.250",
        "T08:00:00Z",
        "T8:00:00.123456789Z",
    ]
    valid = {
        "2024": date(2024, 1, 1),
        "2024-10": date(2024, 10, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    valid.update({f"2024-10-05{time}": date(2024, 10, 5) for time in valid_times})
    invalid = [None, "", "24", "0000", "20241005", "2024-13", "2024-1-5", "2023-02-29"]
    invalid += [" 2024", "2024\n", "２０２４"]
    invalid_times = [
        " ",
        " 24",
        " 8:5",
        " 08:60",
        "T08:00:00",
        "T08:00:00+02:00",
        " junk",
    ]
    invalid += [f"2024-10-05{time}" for time in invalid_times]
    df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text string")
    parsed_dates = dict(
        df.select("text", dates.parse_date_bound(col("text"))).collect()
    )
    assert parsed_dates == {**valid, **dict.fromkeys(invalid)}


def test_parses_durations(spark):
    valid = {"0": 0, " 48h ": 172800, "1h30m": 5400, "23.5h": 84600, ".5m1.s": 31}
    valid["1ms2us3ns"] = Decimal("0.001002003")
    invalid = [None, "", "2d", "48", "-1h", "1h 30m", "h", "1H", "00"]
    df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text string")
    seconds = dict(
        df.select("text", dates.parse_duration_seconds(col("text"))).collect()
    )
    assert seconds == {**valid, **dict.fromkeys(invalid)}


def test_date_functions_are_independent_of_session_time_zone(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 59, 999999)
    ts = col("ts")
    df = (
        pacific_session.range(1)
        .select(
            timestamp_literal(dst_gap_time.replace(tzinfo=timezone.utc)).alias("ts")
        )
        .select(
            dates.hour_start(ts),
            dates.calendar_columns(ts)["ts_label"],
            dates.instant_to_utc(dates.utc_to_instant(ts)),
            unix_seconds(dates.utc_to_instant(ts)),
            dates.seconds_between(
                timestamp_literal(date(2024, 3, 10)),
                timestamp_literal(date(2024, 3, 11)),
            ),
        )
    )
    assert df.first() == (
        datetime(2024, 3, 10, 2),
        "2024-03-10 02:30:59",
        dst_gap_time,
        1710037859,
        86400,
    )
