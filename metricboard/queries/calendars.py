"""Reporting calendar queries for every date on which activities were ingested."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from metricboard.columns import CONTEXT_COLUMNS
from metricboard.functions.dates import calendar_columns, parse_date_bound
from metricboard.operators import calendar
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import RESULT_TABLE, open_sources


def _calendar(spark: SparkSession, data_dir: str, time_ranges: str) -> DataFrame:
    as_of_dates = (
        open_sources(spark, data_dir)
        .activities.select(to_date("created_at").alias("as_of"))
        .distinct()
    )
    return calendar.build_range_calendar(as_of_dates, time_ranges)


def _calendar_sql(range_codes: Iterable[str]) -> str:
    return sql.statement(
        f"""asked AS (
            SELECT * FROM (SELECT DISTINCT created_at::DATE AS as_of FROM activities),
                (SELECT unnest([{sql.quote_list(range_codes)}]) AS time_range), (SELECT unnest([false, true]) AS rolling))""",
        f"""SELECT as_of, time_range, rolling, period_from AS date_from, period_to AS date_to,
            period_from - (period_to - period_from)::INT AS prev_from
        FROM {sql.dated("asked")}""",
    )


def range_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar and rolling bounds for all 13 ranges, with their comparison windows."""
    return _calendar(spark, data_dir, "all")


def range_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the seven ranges that ``all-current`` expands to."""
    return _calendar(spark, data_dir, "all-current")


def range_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the last full Monday-to-Sunday week (or rolling 7 days) and the previous period."""
    return _calendar(spark, data_dir, "7d,7dp")


def range_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the last full month (or rolling 30 days) and the previous period."""
    return _calendar(spark, data_dir, "30d,30dp")


def range_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the last full quarter (or rolling 3 months) and the previous period."""
    return _calendar(spark, data_dir, "q,qp")


def range_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the year to date and the preceding period of equal length."""
    return _calendar(spark, data_dir, "ty,typ")


def range_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the last full year (or rolling 12 months) and the previous period."""
    return _calendar(spark, data_dir, "y,yp")


def range_two_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds for the two years before the latest even year (or rolling 24 months) and the previous period."""
    return _calendar(spark, data_dir, "2y,2yp")


def range_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time bounds, which are the same for every as-of date."""
    return _calendar(spark, data_dir, "a")


RANGE_CALENDAR_SQL = _calendar_sql(sql.CALENDAR_PERIODS)
RANGE_SETS_SQL = _calendar_sql(sql.CURRENT_RANGES)
RANGE_WEEK_SQL = _calendar_sql(["7d", "7dp"])
RANGE_MONTH_SQL = _calendar_sql(["30d", "30dp"])
RANGE_QUARTER_SQL = _calendar_sql(["q", "qp"])
RANGE_YEAR_TO_DATE_SQL = _calendar_sql(["ty", "typ"])
RANGE_YEAR_SQL = _calendar_sql(["y", "yp"])
RANGE_TWO_YEARS_SQL = _calendar_sql(["2y", "2yp"])
RANGE_ALL_TIME_SQL = _calendar_sql(["a"])


def range_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's string bounds into dates, returning null for missing or invalid values."""
    requests = open_sources(spark, data_dir).table("calc_requests")
    return requests.select(
        "request_id",
        *(parse_date_bound(col(name)).alias(name) for name in ("date_from", "date_to")),
    )


RANGE_CUSTOM_SQL = f"""
    SELECT request_id, {sql.read_bound("r.date_from")} AS date_from, {sql.read_bound("r.date_to")} AS date_to
    FROM calc_requests r
"""


def comparison_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comparison window's start date for each stored context."""
    stored_results = open_sources(spark, data_dir).table(RESULT_TABLE)
    return calendar.with_comparison_window(
        stored_results.select(*CONTEXT_COLUMNS).distinct()
    )


COMPARISON_WINDOW_SQL = f"""
    SELECT DISTINCT {sql.CONTEXT}, date_from - (date_to - date_from)::INT AS prev_from FROM stored_boards
"""


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's day, week, month, quarter and year buckets, with formatted timestamp and date labels."""
    activities = open_sources(spark, data_dir).activities
    return (
        activities.select("id", "ts")
        .withColumns(calendar_columns(col("ts")))
        .drop("ts")
    )


CALENDAR_BUCKETS_SQL = """
    SELECT id, ts::DATE AS day_start, ts::DATE + 1 AS next_day, ts::DATE - 1 AS prev_day,
        date_trunc('week', ts)::DATE AS week_start, date_trunc('month', ts)::DATE AS month_start,
        date_trunc('quarter', ts)::DATE AS quarter_start, date_trunc('year', ts)::DATE AS year_start,
        strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_label, strftime(ts, '''%Y-%m-%d''') AS day_label
    FROM activities
"""
