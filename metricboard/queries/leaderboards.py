"""Per-project leaderboards: top contributors, their share of the total and period-over-period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metricboard import metrics
from metricboard.columns import LEADERBOARD_VALUE_COLUMNS, RESULT_KEY_COLUMNS
from metricboard.functions.activity import COMMIT_TYPES
from metricboard.metrics import Metric
from metricboard.operators.boards import leaderboard
from metricboard.operators.calendar import ROLLING_RANGES, Period
from metricboard.operators.facts import Audience
from metricboard.plans.history import TENANT_LAYOUT, backfill, store_tenant_boards
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    BOARD_LIMIT,
    HISTORY_START,
    MAIN_TENANT,
    NOW,
    main_tenant_contributions,
    create_warehouse,
    open_sources,
    periods_today,
)

CUSTOM_METRICS = (
    Metric("issues-discussed", key="url_key", types=("issue-comment",)),
    Metric(
        "branch-commits",
        key="activity_key",
        types=COMMIT_TYPES,
        where="NOT on_main_branch",
    ),
)

_TOP_ROWS_SQL = f"SELECT {sql.BOARD_COLUMNS} FROM boards WHERE row_number <= 200"


def _build_leaderboards(
    spark: SparkSession,
    data_dir: str,
    selected_metrics: Sequence[Metric],
    periods: Sequence[Period] | None = None,
    limit: int = BOARD_LIMIT,
    offset: int = 0,
) -> DataFrame:
    sources = open_sources(spark, data_dir)
    facts = main_tenant_contributions(sources, selected_metrics)
    return leaderboard(
        facts,
        sources.members,
        periods or periods_today(spark),
        limit=limit,
        offset=offset,
    )


def leaderboard_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors across all contribution types, for the current and previous ranges."""
    return _build_leaderboards(
        spark, data_dir, [metrics.ACTIVITIES], periods_today(spark, "all")
    )


def leaderboard_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct main-branch commits authored, committed or co-authored."""
    return _build_leaderboards(spark, data_dir, [metrics.COMMITS])


def leaderboard_issues_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct issues opened."""
    return _build_leaderboards(spark, data_dir, [metrics.ISSUES_OPENED])


def leaderboard_issues_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct issues closed. Closing the same issue twice counts once."""
    return _build_leaderboards(spark, data_dir, [metrics.ISSUES_CLOSED])


def leaderboard_prs_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct pull requests opened."""
    return _build_leaderboards(spark, data_dir, [metrics.PRS_OPENED])


def leaderboard_prs_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct pull requests closed."""
    return _build_leaderboards(spark, data_dir, [metrics.PRS_CLOSED])


def leaderboard_prs_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct pull requests merged."""
    return _build_leaderboards(spark, data_dir, [metrics.PRS_MERGED])


def leaderboard_pr_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by distinct pull requests reviewed. Repeat reviews count once."""
    return _build_leaderboards(spark, data_dir, [metrics.PR_REVIEWS])


def leaderboard_pr_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top contributors by number of pull request and review thread comments."""
    return _build_leaderboards(spark, data_dir, [metrics.PR_COMMENTS])


LEADERBOARD_ACTIVITIES_SQL = sql.statement(
    sql.board_ctes(["activities"], sql.CALENDAR_PERIODS), _TOP_ROWS_SQL
)
LEADERBOARD_COMMITS_SQL = sql.statement(sql.board_ctes(["commits"]), _TOP_ROWS_SQL)
LEADERBOARD_ISSUES_OPENED_SQL = sql.statement(
    sql.board_ctes(["issues-opened"]), _TOP_ROWS_SQL
)
LEADERBOARD_ISSUES_CLOSED_SQL = sql.statement(
    sql.board_ctes(["issues-closed"]), _TOP_ROWS_SQL
)
LEADERBOARD_PRS_OPENED_SQL = sql.statement(
    sql.board_ctes(["prs-opened"]), _TOP_ROWS_SQL
)
LEADERBOARD_PRS_CLOSED_SQL = sql.statement(
    sql.board_ctes(["prs-closed"]), _TOP_ROWS_SQL
)
LEADERBOARD_PRS_MERGED_SQL = sql.statement(
    sql.board_ctes(["prs-merged"]), _TOP_ROWS_SQL
)
LEADERBOARD_PR_REVIEWS_SQL = sql.statement(
    sql.board_ctes(["pr-reviews"]), _TOP_ROWS_SQL
)
LEADERBOARD_PR_COMMENTS_SQL = sql.statement(
    sql.board_ctes(["pr-comments"]), _TOP_ROWS_SQL
)


def leaderboard_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leaderboards for all nine metrics over the five rolling ranges ending today and their previous periods."""
    periods = periods_today(
        spark, "7d,7dp,30d,30dp,q,qp,y,yp,2y,2yp", rolling=ROLLING_RANGES
    )
    return _build_leaderboards(spark, data_dir, metrics.STANDARD_METRICS, periods)


LEADERBOARD_ROLLING_SQL = sql.statement(
    sql.counted(),
    sql.periods(sql.ROLLING_PERIODS, sql.ROLLING_PERIODS),
    sql.contexts(sql.ALL_METRICS),
    sql.boards(),
    _TOP_ROWS_SQL,
)


def leaderboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second 20-row page, renumbered from 1, with the full leaderboard's totals for pagination."""
    return _build_leaderboards(
        spark, data_dir, [metrics.ACTIVITIES], limit=20, offset=20
    )


LEADERBOARD_PAGE_SQL = sql.statement(
    sql.board_ctes(),
    "page AS (SELECT * REPLACE (row_number - 20 AS row_number) FROM boards WHERE boards.row_number BETWEEN 21 AND 40)",
    f"SELECT {sql.BOARD_COLUMNS} FROM page",
)


def leaderboard_custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leaderboards for two user-defined metrics: issues discussed and commits outside the main branch."""
    return _build_leaderboards(spark, data_dir, CUSTOM_METRICS)


LEADERBOARD_CUSTOM_METRIC_SQL = sql.statement(
    f"""counted AS (
        SELECT *, IF({sql.IS_COMMIT}, 'branch-commits', 'issues-discussed') AS metric,
            IF({sql.IS_COMMIT}, {sql.COMMIT_KEY}, {sql.URL_KEY}) AS contribution_key
        FROM activities JOIN {sql.MEMBERS} USING (member_id) JOIN {sql.SEGMENTS} USING (segment_id)
        WHERE {sql.IS_LIVE_MAIN_TENANT} AND NOT is_bot
            AND (type = 'issue-comment' OR {sql.IS_COMMIT} AND NOT {sql.IS_MAIN_BRANCH}))""",
    sql.periods(),
    sql.contexts(["issues-discussed", "branch-commits"]),
    sql.boards(),
    _TOP_ROWS_SQL,
)


def leaderboard_all_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return activity leaderboards for all tenants in one job, partitioned by tenant."""
    table = create_warehouse(spark).table("tenant_boards", TENANT_LAYOUT)
    sources = open_sources(spark, data_dir)
    store_tenant_boards(
        sources,
        table,
        [metrics.ACTIVITIES],
        periods_today(spark),
        NOW,
        limit=BOARD_LIMIT,
    )
    return table.read().select(
        "tenant_id", *RESULT_KEY_COLUMNS, *LEADERBOARD_VALUE_COLUMNS
    )


LEADERBOARD_ALL_TENANTS_SQL = sql.statement(
    sql.counted("deleted_at IS NULL AND NOT is_bot"),
    sql.periods(),
    sql.contexts(
        projects=f"{sql.PROJECTS}, (SELECT DISTINCT tenant_id FROM activities)"
    ),
    sql.boards("f.tenant_id = c.tenant_id"),
    f"SELECT tenant_id, {sql.BOARD_COLUMNS} FROM boards WHERE row_number <= 200",
)


def backfill_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return activity leaderboards for every complete week, month, quarter and year since 2018."""
    table = create_warehouse(spark).results("board_history")
    sources = open_sources(spark, data_dir)
    backfill(
        sources,
        table,
        [metrics.ACTIVITIES],
        Audience(MAIN_TENANT),
        HISTORY_START,
        NOW,
        limit=BOARD_LIMIT,
    )
    return table.read()


BACKFILL_LEADERBOARDS_SQL = sql.statement(
    sql.counted(),
    f"""periods AS (
        SELECT time_range, start::DATE AS date_from, (start + step)::DATE AS date_to
        FROM (
            SELECT *, unnest(generate_series(DATE '2018-01-01', {sql.TODAY_SQL}, step)) AS start
            FROM (VALUES ('7d', INTERVAL 7 DAY), ('30d', INTERVAL 1 MONTH), ('q', INTERVAL 3 MONTH),
                ('y', INTERVAL 1 YEAR)) steps(time_range, step))
        WHERE start + step <= {sql.TODAY_SQL})""",
    sql.contexts(),
    sql.boards(),
    f"SELECT {sql.STORED_COLUMNS_AT_NOW} FROM boards WHERE row_number <= 200",
)
