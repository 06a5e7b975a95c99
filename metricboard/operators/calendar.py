"""The reporting calendar: resolves range codes to periods for any table of as-of dates.

Each range has an end date and spans one interval before it. A calendar range ends on the latest boundary of
its unit; a rolling range ends on the as-of date. A ``p`` suffix shifts both bounds back by one interval.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    expr,
    inline,
    lit,
    rtrim,
    when,
)

from metricboard.columns import PERIOD_COLUMNS
from metricboard.errors import SettingError
from metricboard.functions.dates import (
    comparison_window_start,
    parse_date_bound,
    shift_months,
)
from metricboard.functions.literals import (
    date_literal,
    struct_array_literal,
    create_literal_df,
)
from metricboard.functions.text import parse_list_setting

# Range codes: last week, month and quarter, this year, last year, last two years and all time;
# their previous periods (all time has none); and a custom period.
CURRENT_RANGES = ("7d", "30d", "q", "ty", "y", "2y", "a")
PREVIOUS_RANGES = ("7dp", "30dp", "qp", "typ", "yp", "2yp")
ALL_RANGES = (*CURRENT_RANGES, *PREVIOUS_RANGES)
ALL_TIME = "a"
CUSTOM_RANGE = "c"
KNOWN_RANGES = (*ALL_RANGES, CUSTOM_RANGE)
RANGE_SETS = {"all": ALL_RANGES, "all-current": CURRENT_RANGES}

# Ranges that support rolling mode. Enabling it for a range also applies to the range's "p" code.
ROLLING_RANGES = ("7d", "30d", "q", "y", "2y")

ALL_TIME_START = date(1970, 1, 1)
ALL_TIME_END = date(2100, 1, 1)

PERIOD_FIELDS = "time_range string, date_from date, date_to date"


@dataclass(frozen=True, order=True)
class Period:
    """A range code and its dates, from ``date_from`` (inclusive) to ``date_to`` (exclusive)."""

    time_range: str
    date_from: date
    date_to: date

    @property
    def prev_from(self) -> date:
        """The start date of the comparison window, clamped to the valid date range."""
        start_ordinal = 2 * self.date_from.toordinal() - self.date_to.toordinal()
        return date.fromordinal(min(max(start_ordinal, 1), date.max.toordinal()))


def parse_range_codes(selector: str | Iterable[str] | None) -> tuple[str, ...]:
    """Parse ``all``, ``all-current`` or a list into range codes, without validating them."""
    return (
        RANGE_SETS[selector]
        if isinstance(selector, str) and selector in RANGE_SETS
        else parse_list_setting(selector)
    )


def with_period(df: DataFrame, as_of: Column, rolling: Column) -> DataFrame:
    """Set ``date_from`` and ``date_to`` from each row's ``time_range``, or to null if it cannot be resolved."""
    code = col("time_range")
    base_code = when(code.isin(*ALL_RANGES), rtrim(code, lit("p")))
    df = df.withColumns(
        {"_family": base_code, "_day": as_of, "_rolls": coalesce(rolling, lit(False))}
    )
    end_sql = f"""CASE
        WHEN _family = 'a' THEN DATE '{ALL_TIME_END}'
        WHEN _family = 'ty' OR (_rolls AND _family IS NOT NULL) THEN _day
        WHEN _family = '7d' THEN trunc(_day, 'week')
        WHEN _family = '30d' THEN trunc(_day, 'month')
        WHEN _family = 'q' THEN trunc(_day, 'quarter')
        WHEN _family = 'y' THEN trunc(_day, 'year')
        WHEN _family = '2y' THEN make_date(year(_day) DIV 2 * 2, 1, 1)
    END"""
    months_sql = f"""CASE _family
        WHEN '30d' THEN IF(_rolls, 0, 1) WHEN 'q' THEN 3 WHEN 'y' THEN 12 WHEN '2y' THEN 24
        WHEN 'a' THEN {12 * (ALL_TIME_END.year - ALL_TIME_START.year)} ELSE 0
    END"""
    days_sql = """CASE _family
        WHEN '7d' THEN 7 WHEN '30d' THEN IF(_rolls, 30, 0) WHEN 'ty' THEN dayofyear(_day) - 1 ELSE 0
    END"""

    def subtract_interval(day: Column) -> Column:
        return date_sub(shift_months(day, -col("_months")), col("_days"))

    return (
        df.withColumns(
            {
                "_end": expr(end_sql),
                "_months": expr(months_sql),
                "_days": expr(days_sql),
            }
        )
        .withColumn(
            "_end",
            when(code.endswith("p"), subtract_interval(col("_end"))).otherwise(
                col("_end")
            ),
        )
        .withColumns(
            {"date_from": subtract_interval(col("_end")), "date_to": col("_end")}
        )
        .drop("_family", "_day", "_rolls", "_end", "_months", "_days")
    )


def with_comparison_window(periods_df: DataFrame) -> DataFrame:
    """Add ``prev_from``, the start date of each period's comparison window."""
    return periods_df.withColumn(
        "prev_from", comparison_window_start("date_from", "date_to")
    )


def build_range_calendar(
    dates_df: DataFrame,
    time_ranges: str | Iterable[str] = "all",
    rolling: Sequence[bool] = (False, True),
) -> DataFrame:
    """Return one row per ``as_of`` date, range code and rolling mode, with its period and comparison window."""
    codes = _validate_range_codes(time_ranges, ALL_RANGES)
    combinations = (
        {"time_range": code, "rolling": is_rolling}
        for code in codes
        for is_rolling in rolling
    )
    ranges_df = dates_df.select(
        "as_of",
        inline(
            struct_array_literal(combinations, "time_range string, rolling boolean")
        ),
    )
    return with_comparison_window(with_period(ranges_df, col("as_of"), col("rolling")))


def resolve_periods(
    spark: SparkSession,
    time_ranges: str | Iterable[str],
    as_of: date,
    *,
    rolling: Collection[str] = (),
    date_from: str | None = None,
    date_to: str | None = None,
) -> list[Period]:
    """Resolve range codes to periods for one as-of date.

    ``rolling`` lists the ranges that use rolling mode. ``date_from`` and ``date_to`` apply to the custom range ``c``.
    """
    rolling = parse_list_setting(rolling)
    return [
        (
            parse_custom_period(spark, date_from, date_to)
            if code == CUSTOM_RANGE
            else _get_periods_as_of(spark, as_of)[
                code, code.removesuffix("p") in rolling
            ]
        )
        for code in _validate_range_codes(time_ranges, KNOWN_RANGES)
    ]


def parse_custom_period(
    spark: SparkSession, date_from: str | None, date_to: str | None
) -> Period:
    """Parse a custom period from loosely formatted bounds, such as ``2023-10`` and ``2023-11-15 18:30``."""
    bounds_df = create_literal_df(
        spark, [{"text": date_from}, {"text": date_to}], "text string"
    )
    parsed_dates = dict(
        bounds_df.select("text", parse_date_bound(col("text"))).collect()
    )
    for name, text in (("date_from", date_from), ("date_to", date_to)):
        if parsed_dates[text] is None:
            raise SettingError(
                f"range {CUSTOM_RANGE} needs a readable {name}, not {text!r}"
            )
    return Period(CUSTOM_RANGE, parsed_dates[date_from], parsed_dates[date_to])


def list_past_periods(
    spark: SparkSession, time_ranges: str | Iterable[str], start: date, end: date
) -> list[Period]:
    """List the calendar periods of the given ranges that fall entirely between ``start`` and ``end``."""
    dates_df = spark.range((end - start).days + 1, numPartitions=1)
    dates_df = dates_df.select(
        date_add(date_literal(start), col("id").cast("int")).alias("as_of")
    )
    is_within_bounds = (col("date_from") >= date_literal(start)) & (
        col("date_to") <= date_literal(end)
    )
    periods_df = (
        build_range_calendar(dates_df, time_ranges, rolling=[False])
        .where(is_within_bounds)
        .select(*PERIOD_COLUMNS)
        .distinct()
    )
    return sorted(Period(*row) for row in periods_df.collect())


def create_periods_df(spark: SparkSession, periods: Iterable[Period]) -> DataFrame:
    """Create a DataFrame with one row per period."""
    return create_literal_df(spark, map(asdict, periods), PERIOD_FIELDS)


def explode_periods(periods: Iterable[Period]) -> Column:
    """Return a generator column for ``select`` that explodes a row into one row per period, with its columns."""
    return inline(struct_array_literal(map(asdict, periods), PERIOD_FIELDS))


@lru_cache(maxsize=64)
def _get_periods_as_of(
    spark: SparkSession, as_of: date
) -> dict[tuple[str, bool], Period]:
    rows = build_range_calendar(
        create_literal_df(spark, [{"as_of": as_of}], "as_of date")
    ).collect()
    return {
        (row.time_range, row.rolling): Period(
            row.time_range, row.date_from, row.date_to
        )
        for row in rows
    }


def _validate_range_codes(
    selector: str | Iterable[str], allowed_codes: Collection[str]
) -> tuple[str, ...]:
    codes = parse_range_codes(selector)
    for code in codes:
        if code not in allowed_codes:
            raise SettingError(f"unknown time range {code!r}")
    return codes
