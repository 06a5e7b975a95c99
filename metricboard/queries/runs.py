"""Single-entry runs covering each output type and each write mode for existing results."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from metricboard.operators.calendar import ROLLING_RANGES
from metricboard.operators.filters import Bots
from metricboard.plans.entry import Entry, Output
from metricboard.plans.refresh import refresh
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    BOARD_LIMIT,
    MAIN_PROJECT,
    MAIN_TENANT,
    NOW,
    RESULT_TABLE,
    create_warehouse,
    open_sources,
    create_warehouse_with_results,
)

METRIC_SQL_FOLDER = str(Path(__file__).parent / "metric_sql")

_RERUN_ENTRY = Entry(
    "rerun", RESULT_TABLE, ["activities", "commits"], MAIN_TENANT, limit=3, force=True
)

_HEADER_COLUMNS = f"project_slug, time_range, date_from, date_to, row_number, {sql.NOW_SQL} AS last_calculated_at"
_COUNT_ROWS_SQL = f"SELECT {_HEADER_COLUMNS}, logo_url, {sql.IDENTITY}, is_bot, contributions FROM boards"
_TOTAL_ROWS_SQL = f"""SELECT {_HEADER_COLUMNS}, count(DISTINCT contribution_key) AS contributions
    FROM (SELECT *, 1 AS row_number FROM contexts) LEFT JOIN dated USING ({sql.CONTEXT})
    GROUP BY {sql.CONTEXT}, row_number"""


def _activities_entry(name: str, **settings) -> Entry:
    return Entry(
        name=name, table=name, metrics=["activities"], tenant_id=MAIN_TENANT, **settings
    )


def _run_into_new_table(spark: SparkSession, data_dir: str, entry: Entry) -> DataFrame:
    warehouse = create_warehouse(spark)
    refresh(open_sources(spark, data_dir), warehouse, entry, NOW)
    return entry.table_in(warehouse).read()


def _run_into_existing_table(
    spark: SparkSession, data_dir: str, entry: Entry
) -> DataFrame:
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse_with_results(sources)
    refresh(sources, warehouse, entry, NOW)
    return entry.table_in(warehouse).read()


def single_metric_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate one project's leaderboard for last week. A rerun an hour later finds it stored and is a no-op."""
    entry = _activities_entry(
        "weekly_board", projects=MAIN_PROJECT, time_ranges="7d", limit=BOARD_LIMIT
    )
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    for run_at in (NOW, NOW + timedelta(hours=1)):
        refresh(sources, warehouse, entry, run_at)
    return entry.table_in(warehouse).read()


SINGLE_METRIC_RUN_SQL = sql.statement(
    sql.board_ctes(codes=["7d"]),
    f"SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards WHERE project_slug = '{MAIN_PROJECT}' AND row_number <= 200",
)


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write last year's commit leaderboards to a new table partitioned by project, then read them back."""
    entry = Entry(
        "commits",
        "commits",
        ["commits"],
        MAIN_TENANT,
        time_ranges="y",
        limit=BOARD_LIMIT,
        per_project=True,
    )
    return _run_into_new_table(spark, data_dir, entry)


WRITE_RESULTS_SQL = sql.statement(
    sql.board_ctes(["commits"], ["y"]),
    f"SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards WHERE row_number <= 200",
)


def contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-contributor counts for all 13 ranges, with no limit, totals or period comparison."""
    entry = _activities_entry(
        "contributor_counts", output=Output.COUNTS, time_ranges="all"
    )
    return _run_into_new_table(spark, data_dir, entry).drop("metric")


CONTRIBUTOR_COUNTS_SQL = sql.statement(
    sql.board_ctes(codes=sql.CALENDAR_PERIODS), _COUNT_ROWS_SQL
)


def contributor_counts_with_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-contributor counts, including bots, for multi-segment projects selected by a SQL query."""
    entry = _activities_entry(
        "contributor_counts_with_bots",
        output=Output.COUNTS,
        bots=Bots.WITH,
        projects="sql:SELECT project_slug FROM subprojects GROUP BY project_slug HAVING count(*) >= 2",
        time_ranges="7d,30d,7dp,30dp",
    )
    return _run_into_new_table(spark, data_dir, entry).drop("metric")


CONTRIBUTOR_COUNTS_WITH_BOTS_SQL = sql.statement(
    sql.counted(f"{sql.IS_LIVE_MAIN_TENANT} AND is_bot IS NOT NULL"),
    sql.periods(["7d", "30d", "7dp", "30dp"]),
    sql.contexts(
        projects=f"(SELECT project_slug FROM {sql.SEGMENTS} GROUP BY project_slug HAVING count(*) > 1)"
    ),
    sql.boards(),
    _COUNT_ROWS_SQL,
)


def contribution_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's total contributions for the seven current ranges, defaulting to 0."""
    return _run_into_new_table(
        spark, data_dir, _activities_entry("totals", output=Output.TOTALS)
    ).drop("metric")


CONTRIBUTION_TOTAL_SQL = sql.statement(
    sql.counted(), sql.periods(), sql.contexts(), sql.in_period(), _TOTAL_ROWS_SQL
)


def contribution_totals_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's total contributions for the five rolling ranges ending today, defaulting to 0."""
    entry = _activities_entry(
        "rolling_totals",
        output=Output.TOTALS,
        time_ranges=",".join(ROLLING_RANGES),
        rolling=ROLLING_RANGES,
    )
    return _run_into_new_table(spark, data_dir, entry).drop("metric")


CONTRIBUTION_TOTALS_ROLLING_SQL = sql.statement(
    sql.counted(),
    sql.periods(["7d", "30d", "q", "y", "2y"], sql.ROLLING_PERIODS),
    sql.contexts(),
    sql.in_period(),
    _TOTAL_ROWS_SQL,
)


def contribution_totals_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's total contributions for October 2023, a custom period with year-month bounds."""
    bounds = {"date_from": "2023-10", "date_to": "2023-11"}
    entry = _activities_entry(
        "custom_totals", output=Output.TOTALS, time_ranges="c", **bounds
    )
    return _run_into_new_table(spark, data_dir, entry).drop("metric")


CONTRIBUTION_TOTALS_CUSTOM_SQL = sql.statement(
    sql.counted(),
    sql.periods(["c"], {"c": ("2023-10-01", "2023-11-01")}),
    sql.contexts(),
    sql.in_period(),
    _TOTAL_ROWS_SQL,
)


def sql_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user-defined SQL metric per context to summarize activity types in the three most active projects."""
    entry = Entry(
        name="activity_types",
        table="activity_types",
        metrics=["activity-types"],
        tenant_id=MAIN_TENANT,
        projects="top:3",
        time_ranges="30d,q",
        limit=20,
        output=Output.SQL,
        sql_folder=METRIC_SQL_FOLDER,
    )
    return _run_into_new_table(spark, data_dir, entry)


SQL_METRIC_SQL = sql.statement(
    sql.periods(["30d", "q"]),
    f"""kinds AS (
        SELECT project_slug, time_range, date_from, date_to, type, count(*) AS n_activities,
            count(DISTINCT member_id) AS n_members, max(ts) AS last_ts,
            row_number() OVER (PARTITION BY project_slug, time_range ORDER BY count(*) DESC, type)::INT AS row_number
        FROM activities JOIN {sql.SEGMENTS} USING (segment_id) JOIN periods ON ts >= date_from AND ts < date_to
        WHERE {sql.IS_LIVE_MAIN_TENANT} AND project_slug IN (SELECT project_slug FROM {sql.RANKED_PROJECTS} b WHERE b.row_number <= 3)
        GROUP BY project_slug, time_range, date_from, date_to, type)""",
    f"""SELECT 'activity-types' AS metric, {_HEADER_COLUMNS}, type, n_activities, n_members, last_ts
    FROM kinds WHERE row_number <= 20""",
)


def sql_metric_all_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user-defined SQL metric once for all contexts to count each project's activities by platform."""
    entry = Entry(
        name="platforms",
        table="platforms",
        metrics=["platform-mix"],
        tenant_id=MAIN_TENANT,
        output=Output.SQL,
        all_contexts=True,
        sql_folder=METRIC_SQL_FOLDER,
    )
    return _run_into_new_table(spark, data_dir, entry)


SQL_METRIC_ALL_PROJECTS_SQL = sql.statement(
    sql.periods(),
    f"""mix AS (
        SELECT project_slug, time_range, date_from, date_to, platform, count(*) AS n_activities,
            count(DISTINCT member_id) AS n_members,
            row_number() OVER (PARTITION BY project_slug, time_range ORDER BY count(*) DESC, platform)::INT
                AS row_number
        FROM activities JOIN {sql.SEGMENTS} USING (segment_id) JOIN periods ON ts >= date_from AND ts < date_to
        WHERE {sql.IS_LIVE_MAIN_TENANT} GROUP BY project_slug, time_range, date_from, date_to, platform)""",
    f"SELECT 'platform-mix' AS metric, {_HEADER_COLUMNS}, platform, n_activities, n_members FROM mix",
)


def replace_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a rerun of two metrics with limit 3, fully overwriting their contexts, and return the result table."""
    return _run_into_existing_table(spark, data_dir, _RERUN_ENTRY)


REPLACE_RESULTS_SQL = sql.statement(
    sql.board_ctes(["activities", "commits"]),
    f"""SELECT {sql.STORED_COLUMNS} FROM stored_boards ANTI JOIN contexts USING ({sql.CONTEXT})
    UNION ALL SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards WHERE row_number <= 3""",
)


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forced rerun by context and row number, preserving existing timestamps and unmatched rows."""
    return _run_into_existing_table(spark, data_dir, replace(_RERUN_ENTRY, merge=True))


UPSERT_RESULTS_SQL = sql.statement(
    sql.board_ctes(["activities", "commits"]),
    f"""fresh AS (
        SELECT b.*, coalesce(s.last_calculated_at, {sql.NOW_SQL}) AS last_calculated_at
        FROM boards b LEFT JOIN stored_boards s USING ({sql.CONTEXT}, row_number) WHERE b.row_number <= 3)""",
    f"""SELECT {sql.STORED_COLUMNS} FROM stored_boards ANTI JOIN fresh USING ({sql.CONTEXT}, row_number)
    UNION ALL SELECT {sql.STORED_COLUMNS} FROM fresh""",
)


def delete_and_recalculate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all ``activities`` periods per project and range, recalculate the current one and return the table."""
    entry = Entry(
        "cleared",
        RESULT_TABLE,
        ["activities"],
        MAIN_TENANT,
        limit=BOARD_LIMIT,
        delete_keys="ps,tr",
    )
    return _run_into_existing_table(spark, data_dir, entry)


DELETE_AND_RECALCULATE_SQL = sql.statement(
    sql.board_ctes(),
    f"""SELECT {sql.STORED_COLUMNS} FROM stored_boards ANTI JOIN contexts USING (metric, project_slug, time_range)
    UNION ALL SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards WHERE row_number <= 200""",
)


def refresh_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored activity leaderboards and return each context's outcome: calculated, empty or skipped."""
    entry = Entry(
        "activities", RESULT_TABLE, ["activities"], MAIN_TENANT, limit=BOARD_LIMIT
    )
    sources = open_sources(spark, data_dir)
    return refresh(sources, create_warehouse_with_results(sources), entry, NOW).drop(
        "entry_name", "result_table"
    )


REFRESH_OUTCOMES_SQL = sql.statement(
    sql.board_ctes(),
    f"judged AS (SELECT *, {sql.IS_PENDING} AS pending FROM contexts c)",
    f"""SELECT {sql.CONTEXT},
        CASE WHEN NOT pending THEN 'skipped' WHEN count(row_number) > 0 THEN 'calculated' ELSE 'empty' END AS outcome,
        count(row_number) AS rows_written, coalesce(sum(contributions), 0)::BIGINT AS contributions_written
    FROM judged LEFT JOIN (SELECT *, true AS pending FROM boards WHERE row_number <= 200) USING ({sql.CONTEXT}, pending)
    GROUP BY {sql.CONTEXT}, pending""",
)
