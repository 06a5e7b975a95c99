"""Date and time expressions. Timestamps are timezone-naive UTC and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    aggregate,
    concat,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    substring,
    substring_index,
    timestamp_seconds,
    to_date,
    trim,
    trunc,
    unix_micros,
    when,
)

from metricboard.functions.text import matches

# Accepted formats for a custom date bound: yyyy, yyyy-MM, or yyyy-MM-dd optionally followed by " HH", " HH:mm",
# " HH:mm:ss" or "THH:mm:ssZ". Only the hour may omit its leading zero; fractional seconds are allowed.
_HOUR = "(?:[01]?[0-9]|2[0-3])"
_MINUTE = ":[0-5][0-9]"
_SECOND = r":[0-5][0-9](?:\.[0-9]+)?"
_TIME = f" {_HOUR}(?:{_MINUTE}(?:{_SECOND})?)?|T{_HOUR}{_MINUTE}{_SECOND}Z"
BOUND_PATTERN = f"(?!0000)[0-9]{{4}}(?:-[0-9]{{2}}(?:-[0-9]{{2}}(?:{_TIME})?)?)?"

# Seconds per unit for duration strings such as "48h" or "1h30m".
DURATION_UNITS = {
    "ns": "0.000000001",
    "us": "0.000001",
    "ms": "0.001",
    "s": "1",
    "m": "60",
    "h": "3600",
}
_DURATION_PART = rf"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)({'|'.join(DURATION_UNITS)})"
DURATION_PATTERN = f"0|(?:{_DURATION_PART})+"
_SECONDS_TYPE = "decimal(30, 9)"


def shift_months(day: Column, months: Column | int) -> Column:
    """Shift a date by whole months, overflowing excess days into the next month: 31 May minus 3 months is 3 March."""
    return date_add(add_months(trunc(day, "month"), months), dayofmonth(day) - 1)


def comparison_window_start(date_from: Column | str, date_to: Column | str) -> Column:
    """Return the start date of the comparison window, the equal-length period that ends at ``date_from``."""
    return date_sub(date_from, datediff(date_to, date_from))


def parse_date_bound(text: Column) -> Column:
    """Parse a custom bound into a date, or null if it is invalid. A missing month or day defaults to 1."""
    return when(matches(text, BOUND_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_duration_seconds(text: Column) -> Column:
    """Parse a duration such as ``1h30m`` into exact decimal seconds, or null if it is invalid."""
    text = trim(text)
    unit_seconds = expr(
        f"map({', '.join(f'{unit!r}, {seconds}BD' for unit, seconds in DURATION_UNITS.items())})"
    )

    def add_part(acc: Column, part: Column) -> Column:
        amount = regexp_extract(part, _DURATION_PART, 1).try_cast(_SECONDS_TYPE)
        return (
            acc + amount * unit_seconds[regexp_extract(part, _DURATION_PART, 2)]
        ).try_cast(_SECONDS_TYPE)

    parts = regexp_extract_all(text, lit(_DURATION_PART), 0)
    return when(
        matches(text, DURATION_PATTERN),
        aggregate(parts, lit(0).cast(_SECONDS_TYPE), add_part),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp, as required for watermarks."""
    return timestamp_seconds(
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)
    )


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the calendar period starts, adjacent days and text labels for ``timestamp``, keyed by column name."""
    day = to_date(timestamp)
    return {
        "day_start": day,
        "next_day": date_add(day, 1),
        "prev_day": date_sub(day, 1),
        **{
            f"{unit}_start": trunc(day, unit)
            for unit in ("week", "month", "quarter", "year")
        },
        "ts_label": substring_index(timestamp.cast("string"), ".", 1),
        "day_label": concat(lit("'"), day.cast("string"), lit("'")),
    }
