"""Ingestion queries: load the fact table, apply incremental changes and report excluded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricboard.metrics import STANDARD_METRICS
from metricboard.operators.facts import Audience
from metricboard.operators.filters import Bots
from metricboard.plans import ingest
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import MAIN_TENANT, create_warehouse, open_sources
from metricboard.reports.intake import exclusions, intake_by_type, monthly_intake


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns of the three source tables and summarize activities by project slug and type."""
    sources = open_sources(spark, data_dir)
    sources.check_columns()
    return intake_by_type(sources)


SCAN_SOURCES_SQL = """
    SELECT project_slug, type, count(*) AS n_rows, count(*) FILTER (is_bot) AS n_bot_rows,
        count(DISTINCT username) AS n_usernames, coalesce(sum(strlen(attributes)), 0)::BIGINT AS attribute_bytes,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM activities a LEFT JOIN members m ON m.id = a.member_id LEFT JOIN subprojects s ON s.id = a.segment_id
    GROUP BY project_slug, type
"""


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sources, write activities partitioned by tenant and month, and summarize the stored data."""
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    ingest.load_activities(sources, warehouse)
    return monthly_intake(ingest.with_stored_activities(sources, warehouse))


LOAD_SOURCES_SQL = """
    SELECT tenant_id, date_trunc('month', ts)::DATE AS month, count(*) AS n_rows, count(deleted_at) AS n_deleted,
        count(*) - count(m.id) AS n_no_member, count(*) - count(s.id) AS n_no_segment,
        count(*) FILTER (created_at - INTERVAL 48 HOUR > ts) AS n_late
    FROM activities a LEFT JOIN members m ON m.id = a.member_id LEFT JOIN subprojects s ON s.id = a.segment_id
    GROUP BY ALL
"""


def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities excluded by each leaderboard filter, per project."""
    return exclusions(open_sources(spark, data_dir), MAIN_TENANT)


EXCLUSION_REPORT_SQL = sql.statement(
    sql.TYPES_CTE,
    f"""SELECT project_slug,
        CASE WHEN tenant_id <> '{MAIN_TENANT}' THEN 'other_tenant' WHEN deleted_at IS NOT NULL THEN 'deleted'
            WHEN project_slug IS NULL THEN 'no_project' WHEN m.member_id IS NULL THEN 'no_member'
            WHEN is_bot THEN 'bot' WHEN is_bot IS NULL THEN 'bot_unknown' WHEN types.type IS NULL THEN 'uncounted_type'
            WHEN NOT {sql.IS_COMMIT} THEN 'counted' WHEN NOT {sql.IS_MAIN_BRANCH} THEN 'off_main_branch'
            WHEN {sql.COMMIT_KEY} IS NULL THEN 'null_key' ELSE 'counted' END AS reason,
        count(*) AS n_rows
    FROM activities LEFT JOIN {sql.MEMBERS} m USING (member_id) LEFT JOIN {sql.SEGMENTS} USING (segment_id)
        LEFT JOIN types USING (type)
    GROUP BY ALL""",
)


def contribution_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per qualifying activity and metric, including bots, for ad hoc analysis."""
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    ingest.write_contributions(
        sources, warehouse, STANDARD_METRICS, Audience(MAIN_TENANT, Bots.WITH)
    )
    return ingest.contribution_table(warehouse).read()


CONTRIBUTION_FACTS_SQL = sql.statement(
    sql.counted(f"{sql.IS_LIVE_MAIN_TENANT} AND is_bot IS NOT NULL"),
    f"SELECT id, metric, project_slug, ts, {sql.IDENTITY}, is_bot, contribution_key FROM counted",
)


def apply_activity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored fact table and return the result."""
    sources = open_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    ingest.apply_changes(sources, warehouse, sources.table("activity_changes"))
    return warehouse.activities().read()


APPLY_ACTIVITY_CHANGES_SQL = sql.statement(
    sql.CHANGES_CTES, "SELECT * FROM changed_activities"
)
