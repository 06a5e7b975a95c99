"""Period reports that complement the leaderboards: summaries, trends, turnover and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from metricboard.metrics import (
    ACTIVITIES,
    COMMITS,
    METRIC_NAMES,
    PRS_MERGED,
    PRS_OPENED,
    STANDARD_METRICS,
)
from metricboard.operators.contexts import expand_contexts
from metricboard.operators.filters import Bots, filter_period
from metricboard.operators.projects import all_projects
from metricboard.operators.sliding import sliding_totals
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    BOARD_LIMIT,
    HISTORY_START,
    TODAY,
    main_tenant_contributions,
    open_sources,
    periods_today,
)
from metricboard.reports import contributors, projects

_COMPARABLE_RANGES = ["7d", "30d", "q", "ty", "y", "2y"]
_COUNT_DISTINCT_KEYS = "count(DISTINCT contribution_key)"
_COUNT_DISTINCT_IDENTITIES = f"count(DISTINCT [{sql.IDENTITY}])"
_IN_PERIOD = "ts >= date_from AND ts < date_to"
_IN_COMPARISON = "ts >= date_from - (date_to - date_from)::INT AND ts < date_from"


def project_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributions and contributors per project, metric and range, and compare with the previous window."""
    sources = open_sources(spark, data_dir)
    periods = periods_today(spark)
    contexts = expand_contexts(METRIC_NAMES, all_projects(sources.subprojects), periods)
    return projects.compute_period_totals(
        main_tenant_contributions(sources, STANDARD_METRICS), periods, contexts
    )


PROJECT_PERIOD_TOTALS_SQL = sql.statement(
    sql.counted(),
    sql.periods(),
    sql.contexts(sql.ALL_METRICS),
    f"""SELECT {sql.CONTEXT},
        {_COUNT_DISTINCT_KEYS} FILTER ({_IN_PERIOD}) AS contributions, {_COUNT_DISTINCT_IDENTITIES} FILTER ({_IN_PERIOD}) AS contributors,
        {_COUNT_DISTINCT_KEYS} FILTER ({_IN_COMPARISON}) AS prev_contributions,
        {_COUNT_DISTINCT_IDENTITIES} FILTER ({_IN_COMPARISON}) AS prev_contributors,
        CASE WHEN prev_contributions > 0 THEN 100 * ((contributions - prev_contributions) / prev_contributions)
            WHEN contributions > 0 THEN 100 END AS change_from_previous
    FROM contexts LEFT JOIN counted USING (metric, project_slug) GROUP BY {sql.CONTEXT}""",
)


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes, entries and exits on each project's activity leaderboard since the previous range."""
    periods = periods_today(
        spark, ",".join(f"{code},{code}p" for code in _COMPARABLE_RANGES)
    )
    return contributors.rank_changes(
        main_tenant_contributions(open_sources(spark, data_dir)), periods
    )


RANK_MOVEMENT_SQL = sql.statement(
    sql.board_ctes(codes=[code for code in sql.CALENDAR_PERIODS if code != "a"]),
    f"""latest AS (
        SELECT project_slug, time_range, {sql.IDENTITY}, row_number AS place, contributions
        FROM boards WHERE time_range NOT LIKE '%p')""",
    f"""previous AS (
        SELECT project_slug, time_range[:-2] AS time_range, {sql.IDENTITY}, row_number AS prev_place,
            contributions AS prev_range_contributions
        FROM boards WHERE boards.time_range LIKE '%p')""",
    f"""SELECT project_slug, time_range, {sql.IDENTITY},
        CASE WHEN prev_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left' ELSE 'stayed' END AS status,
        place, contributions, prev_place, prev_range_contributions, prev_place - place AS places_gained
    FROM latest FULL JOIN previous USING (project_slug, time_range, {sql.IDENTITY})""",
)


def member_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenant's top members across all projects, aggregating over each member's identities."""
    facts = main_tenant_contributions(open_sources(spark, data_dir), STANDARD_METRICS)
    return contributors.top_members(facts, periods_today(spark), BOARD_LIMIT)


MEMBER_LEADERBOARD_SQL = sql.statement(
    sql.counted(),
    sql.periods(),
    sql.in_period("true"),
    f"""people AS (
        SELECT metric, time_range, member_id, {_COUNT_DISTINCT_KEYS} AS contributions, count(DISTINCT project_slug) AS n_projects,
            {_COUNT_DISTINCT_IDENTITIES} AS n_identities
        FROM dated GROUP BY ALL)""",
    f"""totals AS (
        SELECT metric, time_range, {_COUNT_DISTINCT_KEYS} AS all_contributions, count(DISTINCT member_id) AS all_members
        FROM dated GROUP BY ALL)""",
    """SELECT metric, time_range,
        row_number() OVER (PARTITION BY metric, time_range ORDER BY contributions DESC, member_id)::INT AS row_number,
        member_id, contributions, n_projects, n_identities, all_contributions, all_members,
        100 * (contributions / nullif(all_contributions, 0)) AS percent_total
    FROM people JOIN totals USING (metric, time_range) QUALIFY row_number <= 200""",
)


def contributor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the nine metrics into columns per member and project, for last year and all time."""
    facts = main_tenant_contributions(open_sources(spark, data_dir), STANDARD_METRICS)
    return contributors.scorecards(facts, periods_today(spark, "y,a"), METRIC_NAMES)


CONTRIBUTOR_SCORECARD_SQL = sql.statement(
    sql.counted(),
    sql.periods(["y", "a"]),
    sql.in_period("true"),
    "SELECT project_slug, time_range, member_id, "
    + "".join(
        f"{_COUNT_DISTINCT_KEYS} FILTER (metric = '{name}') AS {name.replace('-', '_')}, "
        for name in sql.ALL_METRICS
    )
    + "min(ts) AS first_ts, max(ts) AS last_ts FROM dated GROUP BY ALL",
)


def contributor_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed contributors per project and range."""
    sources = open_sources(spark, data_dir)
    periods = periods_today(spark, ",".join(_COMPARABLE_RANGES))
    return contributors.turnover(
        main_tenant_contributions(sources), periods, all_projects(sources.subprojects)
    )


CONTRIBUTOR_TURNOVER_SQL = sql.statement(
    sql.counted(),
    sql.periods(_COMPARABLE_RANGES),
    sql.contexts(),
    f"""people AS (
        SELECT project_slug, time_range, member_id,
            bool_or({_IN_PERIOD}) AS active, bool_or({_IN_COMPARISON}) AS recent,
            bool_or(ts < date_from) AS ever
        FROM contexts LEFT JOIN counted USING (metric, project_slug) GROUP BY ALL)""",
    """SELECT project_slug, time_range, count(*) FILTER (active) AS n_active,
        count(*) FILTER (active AND NOT ever) AS n_new,
        count(*) FILTER (active AND recent) AS n_retained,
        count(*) FILTER (active AND ever AND NOT recent) AS n_returning,
        count(*) FILTER (recent AND NOT active) AS n_lapsed
    FROM people GROUP BY ALL""",
)


def contributor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention per project by quarter of first contribution, excluding out-of-range timestamps."""
    facts = main_tenant_contributions(open_sources(spark, data_dir))
    return contributors.cohorts(filter_period(facts, HISTORY_START, TODAY))


CONTRIBUTOR_COHORTS_SQL = sql.statement(
    sql.counted(),
    f"""seen AS (
        SELECT project_slug, member_id, ts,
            date_trunc('quarter', min(ts) OVER (PARTITION BY project_slug, member_id))::DATE AS cohort
        FROM counted WHERE metric = 'activities' AND ts >= DATE '2018-01-01' AND ts < {sql.TODAY_SQL})""",
    "sizes AS (SELECT project_slug, cohort, count(DISTINCT member_id) AS cohort_size FROM seen GROUP BY ALL)",
    """SELECT project_slug, cohort, date_diff('quarter', cohort, ts::DATE)::INT AS quarters_since,
        count(DISTINCT member_id) AS n_active, cohort_size, n_active / cohort_size AS retention
    FROM seen JOIN sizes USING (project_slug, cohort) GROUP BY project_slug, cohort, quarters_since, cohort_size""",
)


def contribution_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each project's activities and commits are among its top contributors."""
    facts = main_tenant_contributions(
        open_sources(spark, data_dir), [ACTIVITIES, COMMITS]
    )
    return projects.compute_concentration(facts, periods_today(spark))


CONTRIBUTION_CONCENTRATION_SQL = sql.statement(
    sql.board_ctes(["activities", "commits"]),
    """running AS (
        SELECT *, sum(contributions) OVER (PARTITION BY board ORDER BY row_number) AS so_far,
            sum(contributions) OVER (PARTITION BY board)::BIGINT AS credited
        FROM boards)""",
    """SELECT metric, project_slug, time_range, count(*) AS n_contributors, credited,
        min(row_number) FILTER (2 * so_far >= credited)::BIGINT AS n_for_half,
        100 * (max(so_far) FILTER (row_number <= 1) / credited) AS top1_percent,
        100 * (max(so_far) FILTER (row_number <= 10) / credited) AS top10_percent,
        100 * (max(so_far) FILTER (row_number <= 200) / credited) AS top200_percent
    FROM running WHERE credited > 0 GROUP BY metric, project_slug, time_range, credited""",
)


def bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's totals without bots, with bots, for bots only and for unclassified members."""
    facts = main_tenant_contributions(
        open_sources(spark, data_dir), STANDARD_METRICS, Bots.ANY
    )
    return projects.compute_bot_shares(facts, periods_today(spark))


BOT_SHARE_SQL = sql.statement(
    sql.counted(sql.IS_LIVE_MAIN_TENANT),
    sql.periods(),
    sql.in_period("true"),
    f"""SELECT metric, project_slug, time_range, {_COUNT_DISTINCT_KEYS} FILTER (NOT is_bot) AS without_bots,
        {_COUNT_DISTINCT_KEYS} FILTER (is_bot) AS bots_only, {_COUNT_DISTINCT_KEYS} FILTER (is_bot IS NOT NULL) AS with_bots,
        {_COUNT_DISTINCT_KEYS} FILTER (is_bot IS NULL) AS unclassified,
        100 * ((with_bots - without_bots) / nullif(with_bots, 0)) AS bot_percent
    FROM dated GROUP BY metric, project_slug, time_range""",
)


def daily_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 7-day, 30-day and year-to-date totals per project for every day since 2018."""
    facts = filter_period(
        main_tenant_contributions(open_sources(spark, data_dir)), None, TODAY
    )
    return sliding_totals(
        facts.withColumn("day", to_date("ts")), first=HISTORY_START, last=TODAY
    )


DAILY_ROLLING_TOTALS_SQL = sql.statement(
    sql.counted(),
    """spread AS (
        SELECT *, ts::DATE + unnest(range(1, coalesce(days, make_date(year(ts), 12, 31) - ts::DATE) + 1))::INT AS as_of
        FROM counted, (VALUES ('7d', 7), ('30d', 30), ('ty', NULL)) windows(time_range, days)
        WHERE metric = 'activities')""",
    f"""SELECT project_slug, time_range, as_of, {_COUNT_DISTINCT_KEYS} AS contributions, {_COUNT_DISTINCT_IDENTITIES} AS contributors
    FROM spread WHERE as_of BETWEEN DATE '2018-01-01' AND {sql.TODAY_SQL} GROUP BY ALL""",
)


def pull_request_merge_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merge counts and time to merge for the pull requests opened in each project and range."""
    facts = main_tenant_contributions(
        open_sources(spark, data_dir), [PRS_OPENED, PRS_MERGED], Bots.WITH
    )
    return projects.compute_merge_times(facts, periods_today(spark))


PULL_REQUEST_MERGE_TIMES_SQL = sql.statement(
    sql.counted(f"{sql.IS_LIVE_MAIN_TENANT} AND is_bot IS NOT NULL"),
    sql.periods(),
    """opened AS (
        SELECT project_slug, contribution_key, min(ts) AS ts FROM counted
        WHERE metric = 'prs-opened' AND contribution_key <> '' GROUP BY ALL)""",
    f"""waits AS (
        SELECT *, (
            SELECT epoch_us(min(m.ts)) - epoch_us(o.ts) FROM counted m
            WHERE m.metric = 'prs-merged' AND {sql.same("project_slug, contribution_key", "m", "o")} AND m.ts >= o.ts
        ) / 3600e6 AS hours FROM opened o)""",
    f"""SELECT project_slug, time_range, count(*) AS n_opened, count(hours) AS n_merged,
        list_sort(list(hours))[ceil(count(hours) / 2)::INT] AS median_hours,
        list_sort(list(hours))[ceil(9 * count(hours) / 10)::INT] AS p90_hours
    FROM waits JOIN periods ON {_IN_PERIOD} GROUP BY project_slug, time_range""",
)
