"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metricboard.metrics import ACTIVITIES
from metricboard.operators.facts import Audience
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    MAIN_TENANT,
    NIGHTLY,
    NOW,
    create_warehouse,
    open_sources,
)
from metricboard.streaming.backlog import retry_backlog, update_retry_backlog
from metricboard.streaming.boards import follow_changes
from metricboard.streaming.late_arrivals import late_arrivals, update_late_arrivals
from metricboard.streaming.rolling import rolling_totals, update_rolling_totals
from metricboard.streaming.weekly import emit_weekly_counts, read_weekly_counts


def stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-contributor counts for each closed weekly window, using only rows that arrived before it closed."""
    warehouse = create_warehouse(spark)
    emit_weekly_counts(
        open_sources(spark, data_dir), warehouse, ACTIVITIES, Audience(MAIN_TENANT), NOW
    )
    return read_weekly_counts(warehouse)


STREAM_WEEKLY_COUNTS_SQL = sql.statement(
    sql.counted(),
    f"""SELECT project_slug, date_trunc('week', ts)::DATE AS date_from, date_from + 7 AS date_to, {sql.IDENTITY},
        count(DISTINCT contribution_key) AS contributions
    FROM counted WHERE metric = 'activities' AND created_at < date_to + 2 AND date_to + 2 <= {sql.NOW_SQL}
    GROUP BY ALL""",
)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current leaderboards for all nine metrics after an initial load and change feed updates."""
    entry = replace(NIGHTLY, name="live", table="live_boards", cleanup=False)
    warehouse = create_warehouse(spark)
    follow_changes(open_sources(spark, data_dir), warehouse, entry, NOW)
    return entry.table_in(warehouse).read().drop("last_calculated_at")


STREAM_REFRESH_SQL = sql.statement(
    sql.CHANGES_CTES,
    sql.counted(activities="changed_activities"),
    sql.periods(),
    sql.contexts(sql.ALL_METRICS),
    sql.boards(),
    f"SELECT {sql.BOARD_COLUMNS} FROM boards WHERE row_number <= 200",
)


def stream_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's totals over seven-day sliding windows, including late-arriving rows."""
    warehouse = create_warehouse(spark)
    update_rolling_totals(
        open_sources(spark, data_dir), warehouse, ACTIVITIES, Audience(MAIN_TENANT)
    )
    return rolling_totals(warehouse).read()


STREAM_ROLLING_TOTALS_SQL = sql.statement(
    sql.counted(),
    f"""SELECT project_slug, ts::DATE - back::INT AS date_from, date_from + 7 AS date_to,
        count(DISTINCT contribution_key) AS contributions, count(DISTINCT [{sql.IDENTITY}]) AS contributors
    FROM counted, range(7) days(back) WHERE metric = 'activities' GROUP BY ALL""",
)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour and project, changes whose event time precedes the week, month, quarter or year of the change."""
    warehouse = create_warehouse(spark)
    update_late_arrivals(open_sources(spark, data_dir), warehouse)
    return late_arrivals(warehouse).read()


STREAM_LATE_ARRIVALS_SQL = sql.statement(
    sql.CHANGES_CTES,
    f"""SELECT date_trunc('hour', changed_at) AS hour_start, project_slug, count(*) AS n_changes,
        count(deleted_at) AS n_deletions,
        count(*) FILTER (ts < date_trunc('week', changed_at)) AS n_past_week,
        count(*) FILTER (ts < date_trunc('month', changed_at)) AS n_past_month,
        count(*) FILTER (ts < date_trunc('quarter', changed_at)) AS n_past_quarter,
        count(*) FILTER (ts < date_trunc('year', changed_at)) AS n_past_year
    FROM changes LEFT JOIN {sql.SEGMENTS} USING (segment_id) GROUP BY ALL""",
)


def stream_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calculations whose latest logged attempt failed or never finished."""
    warehouse = create_warehouse(spark)
    update_retry_backlog(open_sources(spark, data_dir), warehouse)
    return retry_backlog(warehouse).read()


STREAM_RETRY_BACKLOG_SQL = sql.statement(
    """backwards AS (
        SELECT *, row_number() OVER newest_first AS age,
            count(*) FILTER (exit_code IN (0, 66)) OVER newest_first AS successes_since
        FROM (SELECT DISTINCT * FROM task_runs)
        WINDOW newest_first AS (
            PARTITION BY metric_name, project_slug, time_range ORDER BY run_id DESC, attempt DESC))""",
    """SELECT metric_name, project_slug, time_range, run_id, attempt, started_at,
        IF(exit_code IS NULL, 'unfinished', 'failed') AS result,
        count(*) OVER (PARTITION BY metric_name, project_slug, time_range) AS n_bad_attempts
    FROM backwards WHERE successes_since = 0 QUALIFY age = 1""",
)
