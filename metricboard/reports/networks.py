"""Graph reports that link members through shared accounts and pull request reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from metricboard.columns import IDENTITY_COLUMNS
from metricboard.functions.ratios import null_to_zero
from metricboard.functions.text import has_text
from metricboard.metrics import PR_REVIEWS, PRS_OPENED
from metricboard.operators.graph import connected_components, page_rank
from metricboard.session import checkpoint

# Placeholder usernames shared by many unrelated people.
PLACEHOLDER_USERNAMES = ("former-user",)


def group_linked_members(
    activities: DataFrame,
    members: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_USERNAMES,
) -> DataFrame:
    """Assign each member a ``group_id`` and ``group_size`` from the connected components of shared accounts.

    An account's members are linked to its lowest member id rather than pairwise, so a widely shared account
    adds only one edge per member.
    """
    account_keys = ["platform", "username"]
    member_ids = members.selectExpr("id AS member_id")
    is_valid_account = (
        has_text("platform")
        & has_text("username")
        & ~col("username").isin(list(placeholders))
    )
    identities = checkpoint(
        activities.where(is_valid_account)
        .select(*IDENTITY_COLUMNS)
        .distinct()
        .join(member_ids, "member_id", "left_semi")
    )
    accounts = identities.groupBy(*account_keys).agg(
        F.min("member_id").alias("least"), count("*").alias("users")
    )
    shared_accounts = accounts.where("users > 1")
    components = connected_components(
        identities.join(shared_accounts, account_keys).select("member_id", "least")
    ).toDF("member_id", "group_id")
    non_root_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    return (
        member_ids.join(components, "member_id", "left")
        .withColumn("group_id", coalesce("group_id", "member_id"))
        .join(non_root_counts, "group_id", "left")
        .select(
            "member_id", "group_id", (null_to_zero("others") + 1).alias("group_size")
        )
    )


def build_review_edges(contributions: DataFrame) -> DataFrame:
    """Build edges from author (``source``) to reviewer (``target``), weighted by pull requests reviewed.

    ``contributions`` must include the prs-opened and pr-reviews metrics. The author is the member with the
    earliest open event for the pull request. Self-reviews are excluded.
    """
    pr_keys = ["project_slug", "contribution_key"]
    events = contributions.where("contribution_key != ''").groupBy(
        "metric", *pr_keys, "member_id"
    )
    events = checkpoint(events.agg(F.min("ts").alias("ts")))
    open_events, review_events = (
        events.where(col("metric") == metric.name)
        for metric in (PRS_OPENED, PR_REVIEWS)
    )
    authors = open_events.groupBy(*pr_keys).agg(
        F.min(struct("ts", "member_id"))["member_id"].alias("source")
    )
    edges = (
        review_events.withColumnRenamed("member_id", "target")
        .join(authors, pr_keys)
        .where("source != target")
    )
    return edges.groupBy("source", "target").agg(count("*").alias("weight"))


def influence(contributions: DataFrame, *, iterations: int = 20) -> DataFrame:
    """Return each member's PageRank in the ``build_review_edges`` graph, along with their ``prs_reviewed`` count."""
    edges = checkpoint(build_review_edges(contributions))
    review_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    scores = page_rank(edges, iterations=iterations).join(review_counts, "node", "left")
    return scores.select("node", null_to_zero("weight"), "score").toDF(
        "member_id", "prs_reviewed", "influence"
    )
