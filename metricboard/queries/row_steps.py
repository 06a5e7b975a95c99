"""Row-level leaderboard transformations (filters, joins and keys), each run in isolation on the full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from metricboard.functions import activity, text
from metricboard.metrics import ACTIVITIES
from metricboard.operators import facts, filters
from metricboard.operators.calendar import create_periods_df
from metricboard.operators.periods import PeriodIndex
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    MAIN_PROJECT,
    MAIN_TENANT,
    open_sources,
    periods_today,
)


def _read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_sources(spark, data_dir).activities


def filter_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main tenant's activities."""
    return filters.filter_tenant(_read_activities(spark, data_dir), MAIN_TENANT)


FILTER_TENANT_SQL = f"SELECT * FROM activities WHERE tenant_id = '{MAIN_TENANT}'"


def filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities that are not soft-deleted."""
    return filters.drop_soft_deleted(_read_activities(spark, data_dir))


FILTER_LIVE_SQL = "SELECT * FROM activities WHERE deleted_at IS NULL"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities from the last calendar year (start inclusive, end exclusive)."""
    (last_year,) = periods_today(spark, "y")
    return filters.filter_period(
        _read_activities(spark, data_dir), last_year.date_from, last_year.date_to
    )


FILTER_PERIOD_SQL = "SELECT * FROM activities WHERE year(ts) = 2024"


def filter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull request comments and review thread comments."""
    return filters.filter_types(
        _read_activities(spark, data_dir), activity.REVIEW_COMMENT_TYPES
    )


FILTER_TYPES_SQL = "SELECT * FROM activities WHERE regexp_full_match(type, 'pull_request-(review-thread-)?comment')"


def filter_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue and pull request activities, plus commits on the main branch."""
    return facts.filter_metric_activities(_read_activities(spark, data_dir), ACTIVITIES)


FILTER_CONTRIBUTIONS_SQL = sql.statement(
    sql.TYPES_CTE,
    f"SELECT * FROM activities SEMI JOIN types USING (type) WHERE NOT {sql.IS_COMMIT} OR {sql.IS_MAIN_BRANCH}",
)


def join_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join activities to members to add the bot flag."""
    sources = open_sources(spark, data_dir)
    return facts.join_members(sources.activities, sources.members).select(
        "id", "type", "ts", "member_id", "is_bot"
    )


JOIN_MEMBERS_SQL = f"SELECT id, type, ts, member_id, is_bot FROM activities JOIN {sql.MEMBERS} USING (member_id)"


def filter_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities by non-bot members, excluding members with a null bot flag."""
    return filters.filter_bots(join_members(spark, data_dir), filters.Bots.WITHOUT)


FILTER_BOTS_SQL = f"{JOIN_MEMBERS_SQL} WHERE is_bot IS FALSE"


def join_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join activities to projects to add the project slug."""
    sources = open_sources(spark, data_dir)
    return facts.join_projects(sources.activities, sources.subprojects).select(
        "id", "type", "ts", "project_slug"
    )


JOIN_PROJECTS_SQL = f"SELECT id, type, ts, project_slug FROM activities JOIN {sql.SEGMENTS} USING (segment_id)"


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities from all segments of one project, matched by exact slug."""
    return filters.filter_projects(join_projects(spark, data_dir), [MAIN_PROJECT])


FILTER_PROJECT_SQL = f"{JOIN_PROJECTS_SQL} WHERE project_slug = '{MAIN_PROJECT}'"


def join_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity to every current range whose period or comparison window contains it."""
    index = PeriodIndex(create_periods_df(spark, periods_today(spark)))
    activity_days_df = index.narrow(_read_activities(spark, data_dir)).select(
        "id", to_date("ts").alias("day")
    )
    return index.join(activity_days_df).select("id", "time_range", "is_current")


JOIN_RANGES_SQL = sql.statement(
    sql.periods(),
    """SELECT id, time_range, ts >= date_from AS is_current
    FROM activities JOIN periods ON ts >= date_from - (date_to - date_from)::INT AND ts < date_to""",
)


def contribution_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's key for the ``activities`` metric: the hash for commits, otherwise the activity ID."""
    return _read_activities(spark, data_dir).select(
        "id", "type", activity.activity_key().alias("contribution_key")
    )


CONTRIBUTION_KEY_SQL = f"SELECT id, type, IF({sql.IS_COMMIT}, {sql.COMMIT_KEY}, id) AS contribution_key FROM activities"


def url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's URL with the fragment removed."""
    return _read_activities(spark, data_dir).select(
        "id", activity.url_key().alias("url_key")
    )


URL_KEY_SQL = f"SELECT id, {sql.URL_KEY} AS url_key FROM activities"


def main_branch_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each activity is on the main branch, based on its attributes."""
    return _read_activities(spark, data_dir).select(
        "id", activity.on_main_branch().alias("on_main_branch")
    )


MAIN_BRANCH_FLAG_SQL = (
    f"SELECT id, {sql.IS_MAIN_BRANCH} AS on_main_branch FROM activities"
)


def project_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment with its slug normalized for use in per-project table names."""
    return open_sources(spark, data_dir).subprojects.withColumn(
        "project_key", text.project_key("project_slug")
    )


PROJECT_KEY_SQL = (
    "SELECT *, replace(lower(project_slug), '-', '_') AS project_key FROM subprojects"
)
