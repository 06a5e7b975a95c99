"""Contributor activity and retention reports, built on ``operators.facts.contributions``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rtrim,
    trunc,
    when,
)

from metricboard.columns import IDENTITY_COLUMNS
from metricboard.functions.ratios import percent_of
from metricboard.operators.boards import leaderboard_sort_order, has_full_identity
from metricboard.operators.calendar import Period, explode_periods
from metricboard.operators.counting import count_distinct_keys
from metricboard.operators.periods import PeriodMask, assign_periods
from metricboard.operators.ranking import add_row_numbers
from metricboard.session import checkpoint, repartition_by_input_size


def rank_changes(contributions: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compare one metric's leaderboard ranks between each time range and its previous range (``p`` suffix).

    ``periods`` must include both ranges. Each identity is labeled ``stayed``, ``entered`` or ``left``.
    An identity with a null field never matches across ranges, so it can appear as both ``entered`` and ``left``.
    """
    counts = count_distinct_keys(
        contributions, periods, ["project_slug", *IDENTITY_COLUMNS]
    ).drop("date_from", "date_to")
    ranked = add_row_numbers(
        counts, ["project_slug", "time_range"], leaderboard_sort_order()
    )
    time_range = col("time_range")
    ranked = ranked.withColumns(
        {"earlier": time_range.endswith("p"), "time_range": rtrim(time_range, lit("p"))}
    )
    partial_identity_key = when(~has_full_identity(), col("earlier"))
    comparison = ranked.groupBy(
        "project_slug", "time_range", *IDENTITY_COLUMNS, partial_identity_key
    ).agg(
        expr("max(IF(earlier, NULL, row_number)) AS place"),
        expr("max(IF(earlier, NULL, contributions)) AS contributions"),
        expr("max(IF(earlier, row_number, NULL)) AS prev_place"),
        expr("max(IF(earlier, contributions, NULL)) AS prev_range_contributions"),
    )
    return comparison.selectExpr(
        "project_slug",
        "time_range",
        *IDENTITY_COLUMNS,
        "CASE WHEN place IS NULL THEN 'left' WHEN prev_place IS NULL THEN 'entered' ELSE 'stayed' END AS status",
        "place",
        "contributions",
        "prev_place",
        "prev_range_contributions",
        "prev_place - place AS places_gained",
    )


def top_members(
    contributions: DataFrame, periods: Sequence[Period], limit: int | None
) -> DataFrame:
    """Rank members across all their identities and projects; a commit in two projects counts once."""
    mask = PeriodMask(periods)
    board_keys = ["metric", "time_range"]
    dimensions = (["contribution_key"], ["project_slug"], ["platform", "username"])
    grouping_sets = [
        ["metric", "contribution_key"],
        *(["metric", "member_id", *columns] for columns in dimensions),
    ]
    grouped = mask.tag(contributions).groupingSets(
        grouping_sets, "metric", "contribution_key", "project_slug", *IDENTITY_COLUMNS
    )
    grouped = grouped.agg(
        expr("grouping(platform) = 0 AS is_identity"), mask.union().alias("mask")
    )
    count_conditions = {
        "contributions": "contribution_key IS NOT NULL",
        "n_projects": "project_slug IS NOT NULL",
        "n_identities": "is_identity",
    }
    count_exprs = (
        mask.sums(f"IF({condition}, 1L, 0L)").alias(name)
        for name, condition in count_conditions.items()
    )
    counts = mask.unfold(
        checkpoint(grouped.groupBy("metric", "member_id").agg(*count_exprs))
    )
    counts = counts.selectExpr(
        *board_keys,
        "member_id",
        *(f"{name}[slot] AS {name}" for name in count_conditions),
    )
    counts = counts.where("contributions IS NOT NULL")

    # Every contribution has a member, so a null member_id identifies the leaderboard's total row.
    totals = counts.groupBy(*board_keys).agg(
        expr("max(IF(member_id IS NULL, contributions, NULL)) AS all_contributions"),
        expr("count(member_id) AS all_members"),
    )
    members = counts.where("member_id IS NOT NULL")
    ranked = add_row_numbers(
        members, board_keys, [desc("contributions"), "member_id"], depth=limit
    )
    return (
        ranked.select(*board_keys, "row_number", "member_id", *count_conditions)
        .join(totals, board_keys)
        .withColumn("percent_total", percent_of("contributions", "all_contributions"))
    )


def scorecards(
    contributions: DataFrame, periods: Sequence[Period], metric_names: Sequence[str]
) -> DataFrame:
    """Return one row per project, time range and member, with a count per metric and first and last activity times."""
    group_keys = ("project_slug", "time_range", "member_id")
    partitioned = repartition_by_input_size(
        assign_periods(contributions, periods), [*group_keys, "metric"]
    )
    deduplicated = partitioned.groupBy(*group_keys, "metric", "contribution_key")
    deduplicated = deduplicated.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    count_exprs = (
        count(when(col("metric") == name, col("contribution_key"))).alias(
            name.replace("-", "_")
        )
        for name in metric_names
    )
    return deduplicated.groupBy(*group_keys).agg(
        *count_exprs,
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def turnover(
    contributions: DataFrame, periods: Sequence[Period], projects: DataFrame
) -> DataFrame:
    """Count active (new, retained or returning) and lapsed members per project and time range.

    Retained and lapsed members were active in the comparison window; returning members were active
    before that window but not during it.
    """
    mask = PeriodMask(periods, compare=True)
    group_keys = ["project_slug", "time_range"]
    members = contributions.withColumn("mask", mask.column()).groupBy(
        "project_slug", "member_id"
    )
    members = members.agg(mask.union().alias("mask"), F.min("ts").alias("first_ts"))
    is_active = mask.in_period()
    was_active = mask.in_comparison()
    is_new = expr("first_ts >= date_from")
    count_conditions = {
        "n_active": is_active,
        "n_new": is_active & is_new,
        "n_retained": is_active & was_active,
        "n_returning": is_active & ~was_active & ~is_new,
        "n_lapsed": was_active & ~is_active,
    }
    counts = (
        mask.unfold(members)
        .groupBy(*group_keys)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    project_periods = projects.select("project_slug", explode_periods(periods)).select(
        *group_keys
    )
    return project_periods.join(counts, group_keys, "left").fillna(0)


def cohorts(contributions: DataFrame) -> DataFrame:
    """Compute quarterly cohort retention per project, grouping members by their first active quarter."""
    quarters = contributions.select(
        "project_slug", "member_id", trunc("ts", "quarter").alias("quarter")
    ).distinct()
    quarters = quarters.withColumn(
        "cohort", F.min("quarter").over(Window.partitionBy("project_slug", "member_id"))
    )
    quarters_since = expr(
        "4 * (year(quarter) - year(cohort)) + quarter(quarter) - quarter(cohort) AS quarters_since"
    )
    return (
        quarters.groupBy("project_slug", "cohort", quarters_since)
        .agg(count("*").alias("n_active"))
        .withColumn(
            "cohort_size",
            F.max("n_active").over(Window.partitionBy("project_slug", "cohort")),
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )
