"""Queries that validate user requests, serve them and apply requested deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricboard.operators import requests as operators
from metricboard.plans import requests as jobs
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    MAIN_TENANT,
    NOW,
    RESULT_TABLE,
    create_warehouse,
    open_sources,
    create_warehouse_with_results,
)

_RESOLVED_REQUESTS_CTES = f"""asked AS (
    SELECT * EXCLUDE (date_from, date_to) REPLACE (coalesce(rolling, false) AS rolling), requested_at::DATE AS as_of,
        {sql.read_bound("date_from")} AS from_day, {sql.read_bound("date_to")} AS to_day
    FROM calc_requests
), resolved AS (
    SELECT *,
        CASE WHEN coalesce(metric, '') NOT IN ({sql.quote_list(sql.ALL_METRICS)}) THEN 'bad_metric'
            WHEN trim(coalesce(project_slug, ''), ' ') = '' THEN 'bad_project'
            WHEN coalesce(time_range, '') NOT IN ({sql.quote_list(sql.CALENDAR_PERIODS)}, 'c') THEN 'bad_range'
            WHEN time_range = 'c' AND (from_day IS NULL OR to_day IS NULL) THEN 'bad_bounds'
            WHEN least(row_limit, row_offset) < 0 THEN 'bad_page' ELSE 'ok' END AS status,
        IF(status = 'ok', coalesce(period_from, from_day), NULL) AS date_from,
        IF(status = 'ok', coalesce(period_to, to_day), NULL) AS date_to
    FROM {sql.dated("asked")})"""


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and, if valid, its period bounds and comparison window start."""
    resolved_df = operators.resolve_requests(
        open_sources(spark, data_dir).table("calc_requests")
    )
    return resolved_df.select(
        "request_id", "status", "date_from", "date_to", "prev_from"
    )


RESOLVE_REQUESTS_SQL = sql.statement(
    _RESOLVED_REQUESTS_CTES,
    "SELECT request_id, status, date_from, date_to, date_from - (date_to - date_from)::INT AS prev_from FROM resolved",
)


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the requested leaderboard page for each valid request."""
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    jobs.serve_requests(sources, warehouse, sources.table("calc_requests"), MAIN_TENANT)
    return jobs.request_answers(warehouse).read()


SERVE_REQUESTS_SQL = sql.statement(
    _RESOLVED_REQUESTS_CTES,
    sql.counted(f"{sql.IS_LIVE_MAIN_TENANT} AND is_bot IS NOT NULL"),
    "contexts AS (SELECT * FROM resolved WHERE status = 'ok')",
    sql.boards("(with_bots OR NOT is_bot)"),
    "pages AS (SELECT * REPLACE (row_number - coalesce(row_offset, 0) AS row_number) FROM boards)",
    f"SELECT request_id, {sql.BOARD_COLUMNS} FROM pages WHERE row_number BETWEEN 1 AND coalesce(row_limit, row_number)",
)


def delete_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid delete requests to the result table and return the remaining rows."""
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse_with_results(sources)
    result_table = warehouse.results(RESULT_TABLE)
    jobs.apply_delete_requests(
        result_table, warehouse, sources.table("calc_requests"), NOW
    )
    return result_table.read()


DELETE_RESULTS_SQL = sql.statement(
    _RESOLVED_REQUESTS_CTES,
    """deletions AS (
        SELECT *, [trim(item, ' ') FOR item IN string_split(delete_keys, ',') IF trim(item, ' ') <> ''] AS named
        FROM resolved WHERE status = 'ok' AND len(named) > 0 AND list_has_all(['tr', 'ps', 'df', 'dt'], named))""",
    f"""SELECT {sql.STORED_COLUMNS} FROM stored_boards s WHERE NOT EXISTS (
        SELECT 1 FROM deletions d WHERE d.metric = s.metric
            AND (d.time_range = s.time_range OR NOT list_contains(named, 'tr'))
            AND (d.project_slug = s.project_slug OR NOT list_contains(named, 'ps'))
            AND (d.date_from = s.date_from OR NOT list_contains(named, 'df'))
            AND (d.date_to = s.date_to OR NOT list_contains(named, 'dt')))""",
)
