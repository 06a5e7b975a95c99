"""Member analytics: identity resolution, review influence, bot detection, churn prediction and roles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricboard.functions.literals import create_literal_df
from metricboard.metrics import PR_REVIEWS, PRS_OPENED
from metricboard.models.bots import classify_members
from metricboard.models.classifier import ScoringResult
from metricboard.models.lapse import predict_lapses
from metricboard.models.roles import assign_roles, describe_roles
from metricboard.operators.filters import drop_soft_deleted, filter_tenant
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import (
    MAIN_TENANT,
    main_tenant_contributions,
    create_warehouse,
    open_sources,
)
from metricboard.reports import networks
from metricboard.sources.table import TableLayout
from metricboard.sources.warehouse import Warehouse


def _write_report(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    warehouse.table(table_name, TableLayout(key=())).overwrite(df)


def _write_quality_report(
    warehouse: Warehouse, scoring_result: ScoringResult
) -> DataFrame:
    quality_df = create_literal_df(
        warehouse.spark,
        [{"held_out_auc": scoring_result.held_out_auc}],
        "held_out_auc double",
    )
    _write_report(warehouse, "model_quality", quality_df)
    return scoring_result.rows


def linked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members linked by shared accounts into connected components, each representing one contributor."""
    sources = open_sources(spark, data_dir)
    return networks.group_linked_members(
        drop_soft_deleted(filter_tenant(sources.activities, MAIN_TENANT)),
        sources.members,
    )


LINKED_MEMBERS_SQL = sql.statement(
    f"""RECURSIVE uses AS (
        SELECT DISTINCT {sql.IDENTITY} FROM activities JOIN {sql.MEMBERS} USING (member_id)
        WHERE {sql.IS_LIVE_MAIN_TENANT} AND trim(platform, ' ') <> '' AND trim(username, ' ') <> ''
            AND username <> 'former-user')""",
    """links AS (
        SELECT DISTINCT a.member_id AS here, b.member_id AS there
        FROM uses a JOIN uses b USING (platform, username))""",
    """reach(member_id, reached) AS (
        SELECT id, id FROM members UNION SELECT member_id, there FROM reach JOIN links ON here = reached)""",
    "SELECT member_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY member_id",
)


def review_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member's influence using weighted PageRank on the pull request review graph."""
    return networks.influence(
        main_tenant_contributions(
            open_sources(spark, data_dir), [PRS_OPENED, PR_REVIEWS]
        )
    )


REVIEW_INFLUENCE_SQL = sql.statement(
    sql.counted(),
    """authors AS (
        SELECT project_slug, contribution_key, first(member_id ORDER BY ts, member_id) AS author
        FROM counted WHERE metric = 'prs-opened' AND contribution_key <> '' GROUP BY ALL)""",
    """edges AS MATERIALIZED (
        SELECT *, weight / sum(weight) OVER (PARTITION BY author) AS share FROM (
            SELECT author, member_id, count(DISTINCT [project_slug, contribution_key]) AS weight
            FROM counted JOIN authors USING (project_slug, contribution_key)
            WHERE metric = 'pr-reviews' AND member_id <> author GROUP BY ALL))""",
    """scores0 AS MATERIALIZED (
        SELECT node, 1 / count(*) OVER () AS score
        FROM (SELECT author AS node FROM edges UNION SELECT member_id FROM edges))""",
    *(
        f"""scores{iteration + 1} AS MATERIALIZED (
            SELECT node, 0.85 * coalesce(received, 0)
                + (0.15 + 0.85 * sum(IF(node IN (SELECT author FROM edges), 0, score))
                OVER ()) / count(*) OVER () AS score
            FROM scores{iteration} LEFT JOIN (
                SELECT member_id AS node, sum(score * share) AS received
                FROM edges JOIN scores{iteration} s ON s.node = author GROUP BY member_id) USING (node))"""
        for iteration in range(20)
    ),
    """SELECT node AS member_id, coalesce(sum(weight), 0)::BIGINT AS prs_reviewed, score AS influence
    FROM scores20 LEFT JOIN edges ON edges.member_id = node GROUP BY node, score""",
)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active member's bot probability using a model trained on labeled members."""
    warehouse = create_warehouse(spark)
    return _write_quality_report(
        warehouse,
        classify_members(open_sources(spark, data_dir), warehouse.path("bot_model")),
    )


def contributor_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each contributor active in Q4 2024."""
    scoring_result = predict_lapses(
        main_tenant_contributions(open_sources(spark, data_dir)), date(2024, 10, 1)
    )
    return _write_quality_report(create_warehouse(spark), scoring_result)


def contributor_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's contribution mix and the closest of five learned roles."""
    role_assignments = assign_roles(
        main_tenant_contributions(open_sources(spark, data_dir))
    )
    _write_report(
        create_warehouse(spark), "role_summary", describe_roles(role_assignments)
    )
    return role_assignments
