"""Common table expressions for the ``..._SQL`` constants, in DuckDB's dialect.

They define the expected results as simply as possible, with hard-coded dates and each context joined to its
own rows, and share no logic with the Spark plans they are compared against.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from metricboard.queries.deployment import MAIN_TENANT, NOW, TODAY

NOW_SQL = f"TIMESTAMP '{NOW}'"
TODAY_SQL = f"DATE '{TODAY}'"
IS_LIVE_MAIN_TENANT = f"tenant_id = '{MAIN_TENANT}' AND deleted_at IS NULL"

ALL_METRICS = "activities commits issues-opened issues-closed prs-opened prs-closed prs-merged pr-reviews pr-comments".split()
CURRENT_RANGES = "7d 30d q ty y 2y a".split()

# Period bounds as of TODAY.
CALENDAR_PERIODS = {
    "7d": ("2025-05-19", "2025-05-26"),
    "7dp": ("2025-05-12", "2025-05-19"),
    "30d": ("2025-04-01", "2025-05-01"),
    "30dp": ("2025-03-01", "2025-04-01"),
    "q": ("2025-01-01", "2025-04-01"),
    "qp": ("2024-10-01", "2025-01-01"),
    "ty": ("2025-01-01", "2025-05-31"),
    "typ": ("2024-08-04", "2025-01-01"),
    "y": ("2024-01-01", "2025-01-01"),
    "yp": ("2023-01-01", "2024-01-01"),
    "2y": ("2022-01-01", "2024-01-01"),
    "2yp": ("2020-01-01", "2022-01-01"),
    "a": ("1970-01-01", "2100-01-01"),
}
ROLLING_PERIODS = {
    "7d": ("2025-05-24", "2025-05-31"),
    "7dp": ("2025-05-17", "2025-05-24"),
    "30d": ("2025-05-01", "2025-05-31"),
    "30dp": ("2025-04-01", "2025-05-01"),
    "q": ("2025-03-03", "2025-05-31"),
    "qp": ("2024-12-03", "2025-03-03"),
    "y": ("2024-05-31", "2025-05-31"),
    "yp": ("2023-05-31", "2024-05-31"),
    "2y": ("2023-05-31", "2025-05-31"),
    "2yp": ("2021-05-31", "2023-05-31"),
}

IDENTITY = "member_id, platform, username"
CONTEXT = "metric, project_slug, time_range, date_from, date_to"
BOARD_COLUMNS = f"""{CONTEXT}, row_number, logo_url, {IDENTITY}, is_bot, contributions, prev_contributions,
    all_contributions, percent_total, change_from_previous, all_contributors"""
STORED_COLUMNS = BOARD_COLUMNS.replace("row_number,", "row_number, last_calculated_at,")
STORED_COLUMNS_AT_NOW = BOARD_COLUMNS.replace(
    "row_number,", f"row_number, {NOW_SQL} AS last_calculated_at,"
)

IS_COMMIT = "type IN ('authored-commit', 'committed-commit', 'co-authored-commit')"
# DuckDB's json_valid allows a trailing comma, which JSON does not.
IS_JSON = r"""json_valid(attributes)
    AND NOT regexp_matches(regexp_replace(attributes, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')"""
IS_MAIN_BRANCH = (
    f"coalesce(IF({IS_JSON}, attributes, 'null') ->> '$.isMainBranch', '') = 'true'"
)
COMMIT_KEY = "IF(type = 'authored-commit', source_id, source_parent_id)"
URL_KEY = "regexp_extract(url, '^[^#]*')"

# Maps each counted activity type to the metric it contributes to in addition to ``activities``, if any.
TYPES_CTE = """types(type, own_metric) AS (VALUES
    ('authored-commit', 'commits'), ('committed-commit', 'commits'), ('co-authored-commit', 'commits'),
    ('issues-opened', 'issues-opened'), ('issues-closed', 'issues-closed'), ('issue-comment', NULL),
    ('pull_request-opened', 'prs-opened'), ('pull_request-closed', 'prs-closed'),
    ('pull_request-merged', 'prs-merged'), ('pull_request-reviewed', 'pr-reviews'),
    ('pull_request-comment', 'pr-comments'), ('pull_request-review-thread-comment', 'pr-comments'))"""

SEGMENTS = "(SELECT id AS segment_id, project_slug FROM subprojects WHERE trim(project_slug, ' ') <> '')"
PROJECTS = f"(SELECT DISTINCT project_slug FROM {SEGMENTS})"
MEMBERS = "(SELECT id AS member_id, logo_url, is_bot FROM members)"
RANKED_PROJECTS = f"""(
    SELECT row_number() OVER (ORDER BY count(*) DESC, project_slug)::INT AS row_number, project_slug,
        count(*) AS n_activities
    FROM activities JOIN {SEGMENTS} USING (segment_id)
    WHERE ts >= TIMESTAMP '2025-02-28 06:00:00' GROUP BY project_slug)"""

CHANGES_CTES = """changes AS (
    SELECT DISTINCT * FROM activity_changes
    WHERE id IS NOT NULL AND type IS NOT NULL AND ts IS NOT NULL AND tenant_id IS NOT NULL AND created_at IS NOT NULL
), changed_activities AS (
    SELECT * FROM activities WHERE id NOT IN (SELECT id FROM changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at) FROM changes
    WHERE change_id IN (SELECT max(change_id) FROM changes GROUP BY id))"""


def statement(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def quote_list(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for an IN clause or an array."""
    return ", ".join(f"'{value}'" for value in values)


def counted(
    where: str = f"{IS_LIVE_MAIN_TENANT} AND NOT is_bot", activities: str = "activities"
) -> str:
    """Build the ``eligible`` (joined activities matching ``where``) and ``counted`` (exploded by metric) CTEs."""
    return f"""{TYPES_CTE}, eligible AS (
        SELECT * FROM {activities} JOIN {MEMBERS} USING (member_id) JOIN {SEGMENTS} USING (segment_id) WHERE {where}
    ), counted AS (
        SELECT *, CASE WHEN {IS_COMMIT} THEN {COMMIT_KEY} WHEN metric IN ('activities', 'pr-comments') THEN id
            ELSE {URL_KEY} END AS contribution_key
        FROM (SELECT *, unnest(['activities', own_metric]) AS metric FROM eligible JOIN types USING (type))
        WHERE metric IS NOT NULL AND (NOT {IS_COMMIT} OR {IS_MAIN_BRANCH}))"""


def periods(
    codes: Iterable[str] = CURRENT_RANGES,
    bounds: Mapping[str, tuple[str, str]] = CALENDAR_PERIODS,
) -> str:
    """Build the ``periods`` CTE from the given range codes and their date bounds."""
    rows = ", ".join(
        f"('{code}', DATE '{bounds[code][0]}', DATE '{bounds[code][1]}')"
        for code in codes
    )
    return f"periods(time_range, date_from, date_to) AS (VALUES {rows})"


def contexts(metrics: Iterable[str] = ("activities",), projects: str = PROJECTS) -> str:
    """Build the ``contexts`` CTE as the cross join of ``metrics``, ``projects`` and ``periods``."""
    return f"contexts AS (SELECT unnest([{quote_list(metrics)}]) AS metric, * FROM {projects}, periods)"


def in_period(where: str = "metric = 'activities'") -> str:
    """Build the ``dated`` CTE, joining ``counted`` rows that match ``where`` to every period containing them."""
    return f"dated AS (SELECT * FROM counted JOIN periods ON ts >= date_from AND ts < date_to WHERE {where})"


def boards(where: str = "true") -> str:
    """Build the ``boards`` CTE: a full leaderboard per context ``c`` from ``counted`` rows ``f`` matching ``where``."""
    return f"""numbered AS MATERIALIZED (SELECT row_number() OVER () AS board, * FROM contexts), pairs AS (
        SELECT board, {IDENTITY}, contribution_key, ts >= date_from AS is_current
        FROM numbered c JOIN counted f USING (metric, project_slug)
        WHERE ts >= date_from - (date_to - date_from)::INT AND ts < date_to AND {where}
    ), people AS (
        SELECT board, {IDENTITY},
            count(DISTINCT contribution_key) FILTER (is_current) AS contributions,
            count(DISTINCT contribution_key) FILTER (NOT is_current) AS earlier,
            bool_or(NOT is_current) AND platform IS NOT NULL AND username IS NOT NULL AS was_there
        FROM pairs GROUP BY board, {IDENTITY} HAVING bool_or(is_current)
    ), board_totals AS (
        SELECT board, count(DISTINCT contribution_key) AS all_contributions FROM pairs WHERE is_current GROUP BY board
    ), boards AS (
        SELECT *,
            row_number() OVER (PARTITION BY board ORDER BY contributions DESC, {IDENTITY})::INT AS row_number,
            count(*) OVER (PARTITION BY board) AS all_contributors,
            IF(was_there, earlier, 0) AS prev_contributions,
            100 * (contributions / nullif(all_contributions, 0)) AS percent_total,
            IF(was_there, 100 * ((contributions - earlier) / nullif(earlier, 0)), 100) AS change_from_previous
        FROM people JOIN board_totals USING (board) JOIN numbered USING (board) JOIN {MEMBERS} USING (member_id))"""


def board_ctes(
    metrics: Iterable[str] = ("activities",), codes: Iterable[str] = CURRENT_RANGES
) -> str:
    """Build ``boards`` and its upstream CTEs for the main tenant and all projects, using calendar periods."""
    return ",\n".join([counted(), periods(codes), contexts(metrics), boards()])


def read_bound(bound_expr: str) -> str:
    """Build an expression that parses a custom period bound to a date, or null if it is invalid."""
    time_pattern = r"(2[0-3]|[01]?\d):[0-5]\d:[0-5]\d(\.\d+)?"
    bound_pattern = rf"\d{{4}}|\d{{4}}-\d\d|\d{{4}}-\d\d-\d\d( (2[0-3]|[01]?\d)(:[0-5]\d)?| {time_pattern}|T{time_pattern}Z)?"
    return f"IF(regexp_full_match({bound_expr}, '{bound_pattern}'), TRY_CAST(left({bound_expr} || '-01-01', 10) AS DATE), NULL)"


def dated(relation: str) -> str:
    """Add ``period_from`` and ``period_to`` to a relation with ``as_of``, ``time_range`` and ``rolling`` columns."""

    def subtract_months(date_expr: str) -> str:
        return f"((date_trunc('month', {date_expr}) - to_months(months))::DATE + (day({date_expr}) - 1)::INT)"

    return f"""(
        SELECT * EXCLUDE (family, months, days, edge0, edge1, edge2),
            IF(time_range = family, edge1, edge2) AS period_from, IF(time_range = family, edge0, edge1) AS period_to
        FROM (
            SELECT *, IF(time_range IN ({quote_list(CALENDAR_PERIODS)}), rtrim(time_range, 'p'), NULL) AS family,
                CASE family WHEN '30d' THEN 1 WHEN 'q' THEN 3 WHEN 'y' THEN 12 WHEN '2y' THEN 24 ELSE 1560
                END AS months,
                CASE WHEN family = '7d' THEN 7 WHEN family = '30d' AND rolling THEN 30
                    WHEN family = 'ty' THEN dayofyear(as_of) - 1 END::INT AS days,
                CASE WHEN family IS NULL THEN NULL WHEN family = 'a' THEN DATE '2100-01-01'
                    WHEN rolling OR family = 'ty' THEN as_of WHEN family = '7d' THEN as_of - (isodow(as_of) - 1)::INT
                    ELSE date_trunc('month', as_of) - to_months(((12 * year(as_of) + month(as_of) - 1) % months)::INT)
                END::DATE AS edge0,
                coalesce(edge0 - days, {subtract_months("edge0")}) AS edge1,
                coalesce(edge1 - days, {subtract_months("edge1")}) AS edge2
            FROM {relation}))"""


def items(array_expr: str) -> str:
    """Build an expression that unnests an array's distinct trimmed items, dropping nulls and blanks."""
    return f"unnest(list_distinct([trim(item, ' ') FOR item IN {array_expr} IF trim(item, ' ') <> '']))"


def same(columns: str, left: str, right: str) -> str:
    """Build an equi-join condition between two table aliases on comma-separated ``columns``."""
    return " AND ".join(
        f"{left}.{name} = {right}.{name}" for name in columns.split(", ")
    )


def is_superseded(contexts_table: str, today: str = TODAY_SQL) -> str:
    """Build a predicate that is true when a context in ``contexts_table`` supersedes the stored row ``s``."""
    return f"""(s.last_calculated_at < {today} AND EXISTS (
        SELECT 1 FROM {contexts_table} c WHERE {same("metric, project_slug, time_range", "c", "s")}
            AND s.date_from < c.date_from AND s.date_to < c.date_to))"""


# True when context ``c`` has no rows in stored_boards, ignoring all-time rows calculated before today.
IS_PENDING = f"""NOT EXISTS (
    SELECT 1 FROM stored_boards s
    WHERE {same(CONTEXT, "s", "c")} AND (s.time_range <> 'a' OR s.last_calculated_at >= {TODAY_SQL}))"""
