"""Queries for the scheduled sync, including its planning steps and post-run reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name, isnull

from metricboard.metrics import METRIC_NAMES
from metricboard.operators import contexts, projects
from metricboard.operators.ledger import metric_freshness
from metricboard.plans.entry import Entry, entries_from_table
from metricboard.plans.maintenance import (
    project_table_name,
    update_ledger_from_task_log,
)
from metricboard.plans.sync import (
    replay_syncs,
    resolve_entries,
    selected_projects,
    count_planned_tasks,
    sync,
)
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    MAIN_TENANT,
    NIGHTLY,
    NOW,
    RESULT_TABLE,
    create_warehouse,
    open_sources,
    periods_today,
    create_warehouse_with_results,
)
from metricboard.reports.progress import summarize_runs
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources
from metricboard.sources.warehouse import Warehouse

_DURATION_PART_PATTERN = r"(\d+\.?\d*|\.\d+)(h|ms|m|s|us|ns)"
_FRESHNESS_CTE = f"""freshness AS (
    SELECT entry_name, metric, metric_name, last_synced_at, seconds::DOUBLE AS frequency_seconds,
        CASE WHEN frequency = '' THEN 'no_limit' WHEN seconds IS NULL THEN 'bad_frequency'
            WHEN last_synced_at IS NULL THEN 'never_synced'
            WHEN epoch_us({sql.NOW_SQL}) - epoch_us(last_synced_at) > seconds * 1000000 THEN 'stale'
            ELSE 'fresh' END AS status,
        status IN ('no_limit', 'never_synced', 'stale') AS due
    FROM (
        SELECT *, entry_name || ':' || result_table || ':' || metric AS metric_name,
            trim(coalesce(max_frequency, ''), ' ') AS frequency,
            CASE WHEN frequency = '0' THEN 0 WHEN regexp_full_match(frequency, '({_DURATION_PART_PATTERN})+') THEN list_sum([
                regexp_extract(part, '[0-9.]+')::DOUBLE
                    * (MAP {{'h': 3600, 'm': 60, 's': 1, 'ms': 1e-3, 'us': 1e-6, 'ns': 1e-9}})
                        [regexp_extract(part, '[a-z]+')]
                FOR part IN regexp_extract_all(frequency, '{_DURATION_PART_PATTERN}')]) END AS seconds
        FROM (SELECT *, {sql.items("metrics")} AS metric FROM calc_entries)
    ) LEFT JOIN sync_ledger USING (metric_name))"""

# SQL cannot execute a query stored in a table, so the only SQL selector in use is hardcoded here.
_KIT_PROJECTS_SQL = "select project_slug from subprojects where project_slug like '%-kit' or project_slug = 'quindrel'"
_SELECTED_PROJECTS_CTE = f"""selected AS (
    SELECT entry_name, project_slug FROM calc_entries JOIN {sql.PROJECTS} ON project_slugs = 'all'
    UNION SELECT entry_name, project_slug FROM calc_entries JOIN {sql.RANKED_PROJECTS}
        ON regexp_full_match(project_slugs, 'top:[-+]?[0-9]+')
            AND row_number <= greatest(TRY_CAST(project_slugs[5:] AS BIGINT), 1)
    UNION SELECT entry_name, project_slug FROM calc_entries JOIN ({_KIT_PROJECTS_SQL})
        ON project_slugs = $$sql:{_KIT_PROJECTS_SQL}$$
    UNION SELECT entry_name, {sql.items("string_split(project_slugs, ',')")} FROM calc_entries
        WHERE NOT regexp_matches(project_slugs, '^(all$|top:|sql:)'))"""

_TASKS_CTES = f"""{_FRESHNESS_CTE}, {_SELECTED_PROJECTS_CTE}, codes AS (
    SELECT *, {sql.items("listed")} AS time_range FROM (
        SELECT *, CASE time_ranges WHEN 'all' THEN [{sql.quote_list(sql.CALENDAR_PERIODS)}]
            WHEN 'all-current' THEN [{sql.quote_list(sql.CURRENT_RANGES)}] ELSE string_split(time_ranges, ',') END AS listed
        FROM calc_entries)
), asked AS (
    SELECT entry_name, time_range, {sql.TODAY_SQL} AS as_of, date_from AS from_text, date_to AS to_text,
        coalesce(list_contains([trim(code, ' ') FOR code IN rolling], rtrim(time_range, 'p')), false) AS rolling
    FROM codes
), entry_periods AS (
    SELECT entry_name, time_range, IF(time_range = 'c', {sql.read_bound("from_text")}, period_from) AS date_from,
        IF(time_range = 'c', {sql.read_bound("to_text")}, period_to) AS date_to
    FROM {sql.dated("asked")} WHERE date_from IS NOT NULL AND date_to IS NOT NULL
), entry_metrics AS (
    SELECT entry_name, metric, due FROM freshness JOIN calc_entries USING (entry_name)
    WHERE metric IN ({sql.quote_list(sql.ALL_METRICS)}) AND coalesce(row_limit, 0) >= 0
), tasks AS (
    SELECT *, due AND (result_table <> 'stored_boards' OR {sql.IS_PENDING}) AS pending FROM (
        SELECT * FROM (SELECT entry_name, result_table, tenant_id, with_bots, row_limit FROM calc_entries)
        JOIN entry_metrics USING (entry_name) JOIN selected USING (entry_name)
        JOIN entry_periods USING (entry_name)) c)"""


def _create_seeded_warehouse(sources: Sources) -> Warehouse:
    warehouse = create_warehouse_with_results(sources)
    warehouse.ledger().overwrite(sources.table("sync_ledger"))
    return warehouse


def nightly_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly sync and return the result table.

    For metrics that are due, the sync writes pending leaderboards and deletes superseded periods.
    """
    sources = open_sources(spark, data_dir)
    warehouse = _create_seeded_warehouse(sources)
    sync(sources, warehouse, [NIGHTLY], NOW)
    return NIGHTLY.table_in(warehouse).read()


NIGHTLY_SYNC_SQL = sql.statement(
    sql.board_ctes(sql.ALL_METRICS),
    f"""calculated AS (
        SELECT * FROM contexts c WHERE {sql.IS_PENDING} AND 'nightly:stored_boards:' || metric NOT IN (
            SELECT metric_name FROM sync_ledger WHERE last_synced_at >= {sql.NOW_SQL} - INTERVAL 48 HOUR))""",
    f"""SELECT {sql.STORED_COLUMNS} FROM stored_boards s ANTI JOIN calculated USING ({sql.CONTEXT})
    WHERE NOT {sql.is_superseded("calculated")}
    UNION ALL SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards SEMI JOIN calculated USING ({sql.CONTEXT}) WHERE row_number <= 200""",
)


def sync_all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every entry in the config table and return the outcome of each task."""
    sources = open_sources(spark, data_dir)
    entries = entries_from_table(sources.table("calc_entries"))
    return sync(sources, _create_seeded_warehouse(sources), entries, NOW).outcomes


SYNC_ALL_ENTRIES_SQL = sql.statement(
    _TASKS_CTES,
    sql.counted("deleted_at IS NULL AND is_bot IS NOT NULL"),
    "contexts AS (SELECT * FROM tasks WHERE pending)",
    sql.boards("f.tenant_id = c.tenant_id AND (with_bots OR NOT is_bot)"),
    f"""written AS (
        SELECT entry_name, {sql.CONTEXT}, count(*) AS n_rows, sum(contributions)::BIGINT AS total
        FROM boards WHERE row_limit IS NULL OR row_number <= row_limit GROUP BY ALL)""",
    f"""SELECT entry_name, result_table, {sql.CONTEXT},
        CASE WHEN NOT due THEN 'not_due' WHEN NOT pending THEN 'skipped' WHEN n_rows > 0 THEN 'calculated'
            ELSE 'empty' END AS outcome,
        coalesce(n_rows, 0) AS rows_written, coalesce(total, 0) AS contributions_written
    FROM tasks LEFT JOIN written USING (entry_name, {sql.CONTEXT})""",
)


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, due and pending tasks per entry, like ``sync(dry_run=True)``, directly from the input tables."""
    sources = open_sources(spark, data_dir)
    workloads = resolve_entries(
        sources, entries_from_table(sources.table("calc_entries")), NOW
    )
    return count_planned_tasks(
        workloads,
        {RESULT_TABLE: sources.table(RESULT_TABLE)},
        sources.table("sync_ledger"),
        NOW,
    )


SYNC_DRY_RUN_SQL = sql.statement(
    _TASKS_CTES,
    """SELECT entry_name,
        (SELECT count(*) FROM entry_metrics x WHERE x.entry_name = e.entry_name) AS n_metrics,
        (SELECT count(*) FROM selected x WHERE x.entry_name = e.entry_name) AS n_projects,
        (SELECT count(*) FROM entry_periods x WHERE x.entry_name = e.entry_name) AS n_ranges,
        (SELECT count(*) FROM tasks x WHERE x.entry_name = e.entry_name) AS n_tasks,
        (SELECT count(*) FROM tasks x WHERE x.entry_name = e.entry_name AND due) AS n_due,
        (SELECT count(*) FROM tasks x WHERE x.entry_name = e.entry_name AND pending) AS n_pending
    FROM calc_entries e""",
)


def sync_successive_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result table after seven nightly syncs from 2025-04-29, crossing a month and a week boundary."""
    entry = replace(NIGHTLY, metrics=["activities"])
    warehouse = create_warehouse(spark)
    run_times = (datetime(2025, 4, 29) + timedelta(days=offset) for offset in range(7))
    replay_syncs(open_sources(spark, data_dir), warehouse, [entry], run_times)
    return entry.table_in(warehouse).read()


def _nightly_sync_ctes(run_date: str, input_cte: str, output_cte: str) -> str:
    return f"""{output_cte}_work AS (
        SELECT * FROM contexts ANTI JOIN (FROM {input_cte} WHERE time_range <> 'a') USING ({sql.CONTEXT})
        WHERE as_of = '{run_date}'
    ), {output_cte} AS (
        SELECT {sql.STORED_COLUMNS} FROM {input_cte} s ANTI JOIN {output_cte}_work USING ({sql.CONTEXT})
        WHERE NOT {sql.is_superseded(f"{output_cte}_work", f"DATE '{run_date}'")}
        UNION ALL SELECT {sql.STORED_COLUMNS} FROM boards SEMI JOIN {output_cte}_work USING ({sql.CONTEXT}, as_of)
        WHERE row_number <= 200)"""


SYNC_SUCCESSIVE_NIGHTS_SQL = sql.statement(
    sql.counted(f"tenant_id = '{MAIN_TENANT}' AND NOT is_bot"),
    f"""nights AS (
        SELECT as_of::DATE AS as_of, false AS rolling, unnest([{sql.quote_list(sql.CURRENT_RANGES)}]) AS time_range
        FROM (VALUES ('2025-04-29'), ('2025-05-02'), ('2025-05-05')) working(as_of))""",
    f"""periods AS (
        SELECT time_range, period_from AS date_from, period_to AS date_to, as_of, as_of::TIMESTAMP AS last_calculated_at
        FROM {sql.dated("nights")})""",
    sql.contexts(),
    sql.boards("created_at < as_of AND (deleted_at IS NULL OR deleted_at >= as_of)"),
    f"first_night AS (SELECT {sql.STORED_COLUMNS} FROM boards WHERE as_of = '2025-04-29' AND row_number <= 200)",
    _nightly_sync_ctes("2025-05-02", "first_night", "fourth_night"),
    _nightly_sync_ctes("2025-05-05", "fourth_night", "seventh_night"),
    "SELECT * FROM seventh_night",
)


def sync_top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync full leaderboards for the ten most active projects and all 13 time ranges, using per-run overrides."""
    entry = Entry("full_boards", "full_boards", ["activities"], MAIN_TENANT)
    warehouse = create_warehouse(spark)
    sync(
        open_sources(spark, data_dir),
        warehouse,
        [entry],
        NOW,
        projects="top:10",
        time_ranges="all",
    )
    return entry.table_in(warehouse).read()


SYNC_TOP_PROJECTS_SQL = sql.statement(
    sql.counted(),
    sql.periods(sql.CALENDAR_PERIODS),
    sql.contexts(
        projects=f"(SELECT project_slug FROM {sql.RANKED_PROJECTS} WHERE row_number <= 10)"
    ),
    sql.boards(),
    f"SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards",
)


def sync_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-project tables after two syncs a week apart.

    ``rewritten`` flags rows in files written by the second sync.
    """
    entry = replace(
        NIGHTLY, table="boards", time_ranges="7d,30d,q,y,2y", per_project=True
    )
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    table = entry.table_in(warehouse)
    sync(sources, warehouse, [entry], NOW - timedelta(days=7))
    old_files = checkpoint(
        table.read().select(input_file_name().alias("old_file")).distinct()
    )
    sync(sources, warehouse, [entry], NOW)
    results = table.read().select(
        project_table_name(entry.table).alias("table_name"), "*"
    )
    joined = results.withColumn("file", input_file_name()).join(
        old_files, expr("file = old_file"), "left"
    )
    return joined.select(*results.columns, isnull("old_file").alias("rewritten"))


SYNC_PER_PROJECT_SQL = sql.statement(
    sql.board_ctes(sql.ALL_METRICS, ["7dp", "7d", "30d", "q", "y", "2y"]),
    f"""synced AS (
        SELECT *, 'boards_' || replace(lower(project_slug), '-', '_') AS table_name,
            {sql.NOW_SQL} - to_days(IF(time_range = '7d', 0, 7)) AS last_calculated_at
        FROM boards)""",
    f"""SELECT table_name, {sql.STORED_COLUMNS},
        bool_or(time_range IN ('7dp', '7d')) OVER (PARTITION BY table_name) AS rewritten
    FROM synced QUALIFY time_range <> '7dp'""",
)


def select_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry's selector to project slugs. Invalid selectors are logged and match no projects."""
    sources = open_sources(spark, data_dir)
    selections, _ = selected_projects(
        sources, entries_from_table(sources.table("calc_entries")), NOW
    )
    return selections


SELECT_PROJECTS_SQL = sql.statement(_SELECTED_PROJECTS_CTE, "SELECT * FROM selected")


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten projects with the most activities in the last three months."""
    sources = open_sources(spark, data_dir)
    return projects.top_projects(
        projects.recent_activity(sources.activities, sources.subprojects, NOW), 10
    )


TOP_PROJECTS_SQL = f"SELECT * FROM {sql.RANKED_PROJECTS} WHERE row_number <= 10"


def all_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all project slugs."""
    return projects.all_projects(open_sources(spark, data_dir).subprojects)


ALL_PROJECTS_SQL = f"SELECT * FROM {sql.PROJECTS}"


def expand_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of the nine metrics, all projects and the 13 time ranges."""
    return contexts.expand_contexts(
        METRIC_NAMES, all_projects(spark, data_dir), periods_today(spark, "all")
    )


EXPAND_CONTEXTS_SQL = sql.statement(
    sql.periods(sql.CALENDAR_PERIODS),
    sql.contexts(sql.ALL_METRICS),
    "SELECT * FROM contexts",
)


def pending_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contexts that are missing from the result table, or need a daily refresh and have not had one today."""
    stored = open_sources(spark, data_dir).table(RESULT_TABLE)
    return contexts.get_pending_contexts(expand_contexts(spark, data_dir), stored, NOW)


PENDING_CONTEXTS_SQL = sql.statement(
    sql.periods(sql.CALENDAR_PERIODS),
    sql.contexts(sql.ALL_METRICS),
    f"""SELECT {sql.CONTEXT}, IF(count(row_number) = 0, 'missing', 'outdated') AS reason,
        max(last_calculated_at) AS last_calculated_at
    FROM (FROM contexts c WHERE {sql.IS_PENDING}) LEFT JOIN stored_boards USING ({sql.CONTEXT})
    GROUP BY {sql.CONTEXT}""",
)


def stale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness status of each entry's metrics and whether they are due for a sync."""
    sources = open_sources(spark, data_dir)
    return metric_freshness(
        sources.table("calc_entries"), sources.table("sync_ledger"), NOW
    )


STALE_METRICS_SQL = sql.statement(_FRESHNESS_CTE, "SELECT * FROM freshness")

_LAST_ATTEMPTS_CTE = """attempts AS (
    SELECT *, attempt = max(attempt) OVER (PARTITION BY run_id, metric_name, project_slug, time_range) AS is_last
    FROM (SELECT DISTINCT * FROM task_runs))"""


def record_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every metric completed by a logged run into the sync ledger and return the ledger."""
    sources = open_sources(spark, data_dir)
    ledger = create_warehouse(spark).ledger()
    ledger.overwrite(sources.table("sync_ledger"))
    update_ledger_from_task_log(ledger, sources.table("task_runs"))
    return ledger.read()


RECORD_REFRESH_SQL = sql.statement(
    _LAST_ATTEMPTS_CTE,
    """SELECT metric_name, max(last_synced_at) AS last_synced_at FROM (
        SELECT metric_name, last_synced_at FROM sync_ledger
        UNION ALL
        SELECT metric_name, max(finished_at) FROM attempts WHERE is_last GROUP BY run_id, metric_name
        HAVING count(finished_at) FILTER (exit_code IN (0, 66)) = count(*)
    ) GROUP BY metric_name""",
)


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize task outcomes, retries and duration per logged run and metric."""
    return summarize_runs(open_sources(spark, data_dir).table("task_runs"))


SYNC_RUN_REPORT_SQL = sql.statement(
    _LAST_ATTEMPTS_CTE,
    """SELECT run_id, metric_name, count(*) FILTER (is_last) AS n_tasks,
        count(*) FILTER (is_last AND exit_code = 0) AS n_calculated,
        count(*) FILTER (is_last AND exit_code = 66) AS n_skipped,
        count(*) FILTER (is_last AND exit_code IS NULL) AS n_unfinished,
        count(*) FILTER (is_last AND exit_code NOT IN (0, 66)) AS n_failed,
        count(*) FILTER (NOT is_last) AS n_retries,
        coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)), 0) / 1e6 AS busy_seconds,
        min(started_at) AS first_started_at, max(finished_at) AS last_finished_at
    FROM attempts GROUP BY run_id, metric_name""",
)
