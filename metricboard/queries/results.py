"""Queries that serve, partition, clean up, publish, monitor and audit the result table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metricboard.columns import RESULT_KEY_COLUMNS
from metricboard.metrics import ACTIVITIES, METRIC_NAMES, PR_COMMENTS
from metricboard.operators.contexts import expand_contexts
from metricboard.operators.facts import Audience
from metricboard.operators.projects import all_projects
from metricboard.operators.results import get_latest_boards
from metricboard.plans.maintenance import (
    delete_superseded,
    project_table_name,
    store_as_decimals,
)
from metricboard.plans.refresh import refresh
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    BOARD_LIMIT,
    MAIN_TENANT,
    NIGHTLY,
    NOW,
    RESULT_TABLE,
    create_warehouse,
    open_sources,
    periods_today,
    create_warehouse_with_results,
)
from metricboard.reports import health
from metricboard.reports.progress import summarize_recent_progress
from metricboard.session import checkpoint
from metricboard.sources.jdbc import ROW_KEY, embedded_database

_STORED_ROWS_SQL = f"SELECT {sql.STORED_COLUMNS} FROM stored_boards"


def _read_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_sources(spark, data_dir).table(RESULT_TABLE)


def read_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored leaderboard for each metric, project and range, as shown on dashboards."""
    return get_latest_boards(_read_stored_results(spark, data_dir))


READ_LEADERBOARD_SQL = f"""
    SELECT {sql.STORED_COLUMNS}
    FROM (SELECT *, max(last_calculated_at) OVER (PARTITION BY {sql.CONTEXT}) AS latest FROM stored_boards)
    QUALIFY rank() OVER (PARTITION BY metric, project_slug, time_range
        ORDER BY date_to DESC, latest DESC, date_from DESC) = 1
"""


def expire_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the periods superseded by a full run over all 13 ranges and return the remaining rows."""
    sources = open_sources(spark, data_dir)
    table = create_warehouse_with_results(sources).results(RESULT_TABLE)
    delete_superseded(
        table,
        expand_contexts(
            METRIC_NAMES, all_projects(sources.subprojects), periods_today(spark, "all")
        ),
        NOW,
    )
    return table.read()


EXPIRE_RESULTS_SQL = sql.statement(
    sql.periods(sql.CALENDAR_PERIODS),
    sql.contexts(sql.ALL_METRICS),
    f"{_STORED_ROWS_SQL} s WHERE NOT {sql.is_superseded('contexts')}",
)


def per_project_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored results by project and return each row with its per-project table name."""
    table = create_warehouse(spark).results(RESULT_TABLE, per_project=True)
    table.overwrite(_read_stored_results(spark, data_dir))
    return table.read().select(
        project_table_name(RESULT_TABLE).alias("table_name"), "*"
    )


PER_PROJECT_TABLES_SQL = f"""
    SELECT 'stored_boards_' || replace(lower(project_slug), '-', '_') AS table_name, {sql.STORED_COLUMNS} FROM stored_boards
"""


def cluster_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored results for lookups by range, project and metric, then read them back."""
    table = create_warehouse(spark).results(RESULT_TABLE, indexed_columns=["metric"])
    table.overwrite(_read_stored_results(spark, data_dir))
    return table.read()


CLUSTER_RESULTS_SQL = _STORED_ROWS_SQL


def store_decimal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored results to a new table with floats cast to DECIMAL(38, 12), then read them back."""
    table = create_warehouse(spark).results("decimal_boards")
    store_as_decimals(table, _read_stored_results(spark, data_dir), "38,12")
    return table.read()


STORE_DECIMAL_RESULTS_SQL = f"""
    SELECT * REPLACE (
        TRY_CAST(percent_total::TEXT AS DECIMAL(38, 12)) AS percent_total,
        TRY_CAST(change_from_previous::TEXT AS DECIMAL(38, 12)) AS change_from_previous)
    FROM ({_STORED_ROWS_SQL})
"""


def publish_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored results to an embedded database twice to simulate a retry, then read them back."""
    stored_df = _read_stored_results(spark, data_dir)
    with embedded_database(spark) as database:
        for _ in range(2):
            database.publish(stored_df, RESULT_TABLE, RESULT_KEY_COLUMNS)
        return checkpoint(database.read(RESULT_TABLE, slice_by=ROW_KEY))


PUBLISH_JDBC_SQL = _STORED_ROWS_SQL

_PROGRESS_AGGREGATES = """max(row_number) AS max_row, count(*) AS records, max(last_calculated_at) AS calculated_at,
    max(all_contributions) AS all_contributions, max(all_contributors) AS all_contributors,
    avg(percent_total) AS avg_percent_total, avg(change_from_previous) AS avg_change_from_previous"""


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 60 most recently calculated (project, range, metric) groups."""
    return summarize_recent_progress(_read_stored_results(spark, data_dir), 60)


PROGRESS_REPORT_SQL = f"""
    SELECT project_slug, time_range, metric, min(date_from) AS date_from, max(date_to) AS date_to, {_PROGRESS_AGGREGATES}
    FROM stored_boards GROUP BY ALL ORDER BY calculated_at DESC, project_slug, time_range, metric LIMIT 60
"""


def progress_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 50 most recently calculated (project, range) groups across all metrics."""
    return summarize_recent_progress(
        _read_stored_results(spark, data_dir), 50, by_metric=False
    )


PROGRESS_BY_RANGE_SQL = f"""
    SELECT project_slug, time_range, {_PROGRESS_AGGREGATES}
    FROM stored_boards GROUP BY ALL ORDER BY calculated_at DESC, project_slug, time_range LIMIT 50
"""


def audit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored leaderboards for rank gaps, truncation, wrong order, inconsistent totals and duplicate identities."""
    return health.audit_stored_boards(
        _read_stored_results(spark, data_dir), BOARD_LIMIT
    )


AUDIT_RESULTS_SQL = f"""
    SELECT {sql.CONTEXT}, count(*) AS n_rows,
        list_sort(list(row_number::BIGINT)) <> range(1, count(*) + 1) AS has_gaps,
        count(*) < least(200, coalesce(max(all_contributors), 0)) AS cut_short,
        coalesce(list(contributions ORDER BY row_number) FILTER (contributions IS NOT NULL)
            <> list(contributions ORDER BY contributions DESC) FILTER (contributions IS NOT NULL), false)
                AS out_of_order,
        count(DISTINCT all_contributions) > 1 OR count(DISTINCT all_contributors) > 1 AS mixed_totals,
        count(DISTINCT [{sql.IDENTITY}]) < count(*) AS repeated_identity,
        NOT (has_gaps OR cut_short OR out_of_order OR mixed_totals OR repeated_identity) AS sound
    FROM stored_boards GROUP BY {sql.CONTEXT}
"""


def outdated_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contexts whose stored leaderboards are outdated due to late-arriving or deleted activities."""
    sources = open_sources(spark, data_dir)
    return health.outdated(sources, sources.table(RESULT_TABLE), Audience(MAIN_TENANT))


_OUTDATED_CTES = f"""{sql.counted(f"tenant_id = '{MAIN_TENANT}' AND NOT is_bot")}, outdated AS (
    SELECT {sql.CONTEXT}, calculated_at,
        count(*) FILTER (created_at > calculated_at AND deleted_at IS NULL) AS n_late,
        count(*) FILTER (created_at <= calculated_at AND deleted_at > calculated_at) AS n_deleted
    FROM (SELECT {sql.CONTEXT}, max(last_calculated_at) AS calculated_at FROM stored_boards GROUP BY ALL)
    JOIN counted USING (metric, project_slug)
    WHERE ts >= date_from - (date_to - date_from)::INT AND ts < date_to
    GROUP BY ALL HAVING n_late + n_deleted > 0)"""

OUTDATED_CONTEXTS_SQL = sql.statement(_OUTDATED_CTES, "SELECT * FROM outdated")


def recalculate_outdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a refresh of only the outdated current-period leaderboards and return the result table."""
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse_with_results(sources)
    entry = replace(NIGHTLY, force=True, cleanup=False)
    outdated_df = health.outdated(
        sources, entry.table_in(warehouse).read(), Audience(MAIN_TENANT)
    )
    refresh(sources, warehouse, entry, NOW, only=outdated_df)
    return entry.table_in(warehouse).read()


RECALCULATE_OUTDATED_SQL = sql.statement(
    _OUTDATED_CTES,
    sql.periods(),
    f"contexts AS (SELECT {sql.CONTEXT} FROM outdated JOIN periods USING (time_range, date_from, date_to))",
    sql.boards("deleted_at IS NULL"),
    f"""{_STORED_ROWS_SQL} ANTI JOIN contexts USING ({sql.CONTEXT})
    UNION ALL SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards WHERE row_number <= 200""",
)


def stored_board_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored leaderboard with a recalculation over the same period."""
    sources = open_sources(spark, data_dir)
    return health.compute_board_drift(
        sources, sources.table(RESULT_TABLE), Audience(MAIN_TENANT), BOARD_LIMIT
    )


STORED_BOARD_DRIFT_SQL = sql.statement(
    sql.counted(),
    f"""contexts AS (
        SELECT {sql.CONTEXT}, count(*) AS n_stored, max(all_contributions) AS stored_total
        FROM stored_boards GROUP BY ALL)""",
    sql.boards(),
    f"""fresh AS (
        SELECT {sql.CONTEXT}, to_json([{sql.IDENTITY}])::TEXT AS who, contributions AS now_count, all_contributions
        FROM boards WHERE row_number <= 200)""",
    f"""old AS (
        SELECT {sql.CONTEXT}, to_json([{sql.IDENTITY}])::TEXT AS who, contributions AS old_count, true AS is_stored
        FROM stored_boards QUALIFY row_number = min(row_number) OVER (PARTITION BY {sql.CONTEXT}, {sql.IDENTITY}))""",
    f"""SELECT {sql.CONTEXT}, n_stored, count(now_count) AS n_fresh, count(*) FILTER (old_count = now_count) AS n_same,
        count(now_count) FILTER (is_stored AND old_count IS DISTINCT FROM now_count) AS n_changed,
        count(*) FILTER (is_stored IS NULL) AS n_added, count(*) FILTER (now_count IS NULL) AS n_removed,
        stored_total, coalesce(max(all_contributions), 0) AS fresh_total
    FROM (FROM old FULL JOIN fresh USING ({sql.CONTEXT}, who)) JOIN contexts USING ({sql.CONTEXT}) GROUP BY ALL""",
)


def reimport_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current leaderboard rows whose count or rank is wrong because of re-imported duplicate events."""
    sources = open_sources(spark, data_dir)
    return health.reimport_effects(
        sources, [ACTIVITIES, PR_COMMENTS], Audience(MAIN_TENANT), periods_today(spark)
    )


REIMPORT_INFLATION_SQL = sql.statement(
    """marked AS (
        SELECT *, coalesce(source_id, '') = '' OR id = min(id) OVER (
            PARTITION BY type, ts, tenant_id, segment_id, member_id, platform, username, source_id, source_parent_id,
                url, attributes, deleted_at) AS is_original
        FROM activities)""",
    sql.counted(activities="marked"),
    sql.periods(),
    sql.contexts(
        ["activities", "pr-comments"],
        f"{sql.PROJECTS}, (VALUES (false), (true)) versions(corrected)",
    ),
    sql.boards("(is_original OR NOT corrected)"),
    f"versions AS (SELECT *, to_json([{sql.IDENTITY}])::TEXT AS who FROM boards)",
    f"""SELECT {sql.CONTEXT}, b.row_number, b.member_id, b.platform, b.username, b.contributions, b.all_contributions,
        c.row_number AS corrected_row_number, c.contributions AS corrected_contributions,
        c.all_contributions AS corrected_all_contributions
    FROM (FROM versions WHERE NOT corrected) b JOIN (FROM versions WHERE corrected) c USING ({sql.CONTEXT}, who)
    WHERE b.row_number <> c.row_number OR b.contributions <> c.contributions""",
)
