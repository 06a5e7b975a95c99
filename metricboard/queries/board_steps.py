"""Steps that build each project's activity leaderboards for the seven current ranges, each using a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from metricboard.columns import (
    LEADERBOARD_VALUE_COLUMNS,
    IDENTITY_COLUMNS,
    PERIOD_COLUMNS,
)
from metricboard.functions.ratios import null_to_zero, percent_change, percent_of
from metricboard.metrics import ACTIVITIES
from metricboard.operators import ranking, steps
from metricboard.operators.boards import (
    with_leaderboard_columns,
    leaderboard_sort_order,
)
from metricboard.operators.calendar import Period
from metricboard.operators.periods import assign_periods
from metricboard.operators.results import add_calculation_timestamp, union_results
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    BOARD_LIMIT,
    NOW,
    main_tenant_contributions,
    open_sources,
    periods_today,
)
from metricboard.queries.leaderboards import (
    leaderboard_issues_closed,
    leaderboard_issues_opened,
)
from metricboard.session import checkpoint, with_known_size

_BOARD_KEY = ["project_slug", "time_range"]
_RANKED_COLUMNS = (*_BOARD_KEY, "row_number", *IDENTITY_COLUMNS, "contributions")

_CONTRIBUTOR_KEY = f"project_slug, time_range, {sql.IDENTITY}"
_WINDOW_CTES = f"""{sql.counted()}, {sql.periods()}, {sql.in_period()}, compared AS (
    SELECT * FROM counted JOIN periods ON ts >= date_from - (date_to - date_from)::INT AND ts < date_from
    WHERE metric = 'activities')"""


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = main_tenant_contributions(open_sources(spark, data_dir).sized())
    return facts.select(
        "id", "ts", "project_slug", *IDENTITY_COLUMNS, "contribution_key"
    )


def _assign_current_periods(facts: DataFrame) -> DataFrame:
    return assign_periods(facts, periods_today(facts.sparkSession))


def _assign_previous_periods(facts: DataFrame) -> DataFrame:
    periods = periods_today(facts.sparkSession)
    return assign_periods(
        facts,
        [
            Period(period.time_range, period.prev_from, period.date_from)
            for period in periods
        ],
    )


def _rank_contributors(
    spark: SparkSession, data_dir: str, max_rank: int | None
) -> DataFrame:
    counts = steps.distinct_by_identity(
        _assign_current_periods(_load_facts(spark, data_dir)),
        ["project_slug", *PERIOD_COLUMNS],
    )
    return ranking.add_row_numbers(
        checkpoint(counts), _BOARD_KEY, leaderboard_sort_order(), depth=max_rank
    )


def _build_boards_sql(columns: str, where: str = "true") -> str:
    return sql.statement(
        sql.board_ctes(), f"SELECT {columns} FROM boards b WHERE {where}"
    )


def count_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contribution rows per identity."""
    return steps.count_by_identity(
        _assign_current_periods(_load_facts(spark, data_dir)), _BOARD_KEY
    )


COUNT_BY_IDENTITY_SQL = sql.statement(
    _WINDOW_CTES,
    f"SELECT {_CONTRIBUTOR_KEY}, count(*) AS contributions FROM dated GROUP BY ALL",
)


def distinct_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contributions per identity."""
    return steps.distinct_by_identity(
        _assign_current_periods(_load_facts(spark, data_dir)), _BOARD_KEY
    )


DISTINCT_BY_IDENTITY_SQL = _build_boards_sql(f"{_CONTRIBUTOR_KEY}, contributions")


def total_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contributions per leaderboard. A shared commit counts once."""
    return steps.total_contributions(
        _assign_current_periods(_load_facts(spark, data_dir)), _BOARD_KEY
    )


TOTAL_CONTRIBUTIONS_SQL = _build_boards_sql(
    "DISTINCT project_slug, time_range, all_contributions"
)


def total_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct identities per leaderboard."""
    return steps.total_contributors(
        _assign_current_periods(_load_facts(spark, data_dir)), _BOARD_KEY
    )


TOTAL_CONTRIBUTORS_SQL = _build_boards_sql(
    "DISTINCT project_slug, time_range, all_contributors"
)


def previous_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contributions per identity in the comparison window (the preceding period of equal length)."""
    return steps.distinct_by_identity(
        _assign_previous_periods(_load_facts(spark, data_dir)), _BOARD_KEY
    )


PREVIOUS_COUNTS_SQL = sql.statement(
    _WINDOW_CTES,
    f"SELECT {_CONTRIBUTOR_KEY}, count(DISTINCT contribution_key) AS contributions FROM compared GROUP BY ALL",
)


def semi_join_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the comparison window's activities to identities that are also active in the current range."""
    facts = checkpoint(_load_facts(spark, data_dir))
    return steps.still_active(
        _assign_previous_periods(facts), _assign_current_periods(facts), _BOARD_KEY
    ).select("id", "ts", *_BOARD_KEY, *IDENTITY_COLUMNS)


SEMI_JOIN_CURRENT_SQL = sql.statement(
    _WINDOW_CTES,
    f"SELECT id, ts, {_CONTRIBUTOR_KEY} FROM compared SEMI JOIN dated USING ({_CONTRIBUTOR_KEY})",
)


def join_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each identity's current count to its previous count, which is null if missing."""
    facts = with_known_size(_load_facts(spark, data_dir).drop("id"))
    current, previous = (
        steps.distinct_by_identity(df, _BOARD_KEY)
        for df in (_assign_current_periods(facts), _assign_previous_periods(facts))
    )
    return steps.join_previous(current, previous, _BOARD_KEY)


JOIN_PREVIOUS_SQL = _build_boards_sql(
    f"{_CONTRIBUTOR_KEY}, contributions, IF(was_there, earlier, NULL) AS prev_contributions"
)


def previous_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each identity's current count to its previous count, filling nulls with 0 as on the leaderboard."""
    return join_previous(spark, data_dir).withColumn(
        "prev_contributions", null_to_zero("prev_contributions")
    )


PREVIOUS_OR_ZERO_SQL = _build_boards_sql(
    f"{_CONTRIBUTOR_KEY}, contributions, prev_contributions"
)


def change_from_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's percent change in contributions, or 100 if it has no previous count."""
    change = percent_change(col("contributions"), col("prev_contributions"))
    return join_previous(spark, data_dir).select(
        *_BOARD_KEY, *IDENTITY_COLUMNS, change.alias("change_from_previous")
    )


CHANGE_FROM_PREVIOUS_SQL = _build_boards_sql(
    f"{_CONTRIBUTOR_KEY}, change_from_previous"
)


def join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each identity's count to its leaderboard's totals."""
    return steps.join_totals(
        _assign_current_periods(_load_facts(spark, data_dir)), _BOARD_KEY
    )


JOIN_TOTALS_SQL = _build_boards_sql(
    f"{_CONTRIBUTOR_KEY}, contributions, all_contributions, all_contributors"
)


def percent_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each identity's percentage of the leaderboard total. The sum can exceed 100 due to shared commits."""
    share = percent_of("contributions", "all_contributions").alias("percent_total")
    return join_totals(spark, data_dir).select(*_BOARD_KEY, *IDENTITY_COLUMNS, share)


PERCENT_TOTAL_SQL = _build_boards_sql(f"{_CONTRIBUTOR_KEY}, percent_total")


def project_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all leaderboard columns without ranking the rows."""
    facts = with_known_size(_load_facts(spark, data_dir).drop("id"))
    previous = steps.distinct_by_identity(_assign_previous_periods(facts), _BOARD_KEY)
    counts = steps.join_previous(
        steps.join_totals(_assign_current_periods(facts), _BOARD_KEY),
        previous,
        _BOARD_KEY,
    )
    leaderboard_df = with_leaderboard_columns(
        counts, open_sources(spark, data_dir).members
    )
    return leaderboard_df.select(
        lit(ACTIVITIES.name).alias("metric"), *_BOARD_KEY, *LEADERBOARD_VALUE_COLUMNS
    )


PROJECT_LEADERBOARD_SQL = _build_boards_sql(
    sql.BOARD_COLUMNS.replace("date_from, date_to, row_number, ", "")
)


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all identities within each leaderboard."""
    return _rank_contributors(spark, data_dir, None).select(*_RANKED_COLUMNS)


NUMBER_ROWS_SQL = _build_boards_sql(", ".join(_RANKED_COLUMNS))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 rows of each leaderboard."""
    return _rank_contributors(spark, data_dir, BOARD_LIMIT).select(*_RANKED_COLUMNS)


TOP_CONTRIBUTORS_SQL = _build_boards_sql(
    ", ".join(_RANKED_COLUMNS), "row_number <= 200"
)


def page_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranks 6 to 15 of each leaderboard, renumbered from 1."""
    limit, offset = 10, 5
    ranked_df = _rank_contributors(
        spark, data_dir, ranking.max_rank_for_page(limit, offset)
    )
    return ranking.paginate(ranked_df, limit, offset).select(*_RANKED_COLUMNS)


PAGE_CONTRIBUTORS_SQL = _build_boards_sql(
    f"project_slug, time_range, b.row_number - 5 AS row_number, {sql.IDENTITY}, contributions",
    "b.row_number BETWEEN 6 AND 15",
)


def stamp_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked rows with the result table's leading context and calculation timestamp columns."""
    return add_calculation_timestamp(
        _rank_contributors(spark, data_dir, None).withColumn(
            "metric", lit(ACTIVITIES.name)
        ),
        NOW,
    )


STAMP_CONTEXT_SQL = _build_boards_sql(
    f"{sql.CONTEXT}, row_number, {sql.NOW_SQL} AS last_calculated_at, {sql.IDENTITY}, contributions"
)


def union_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the separately computed leaderboards of the two issue metrics."""
    return union_results(
        query(spark, data_dir)
        for query in (leaderboard_issues_opened, leaderboard_issues_closed)
    )


UNION_METRICS_SQL = sql.statement(
    sql.board_ctes(["issues-opened", "issues-closed"]),
    f"SELECT {sql.BOARD_COLUMNS} FROM boards WHERE row_number <= 200",
)
