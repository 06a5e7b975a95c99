"""Leaderboards, contributor counts and totals for every metric, project and period in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, when

from metricboard.columns import (
    LEADERBOARD_VALUE_COLUMNS,
    CONTEXT_COLUMNS,
    COUNT_VALUE_COLUMNS,
    IDENTITY_COLUMNS,
    SCOPE_COLUMNS,
)
from metricboard.functions.ratios import null_to_zero, percent_change, percent_of
from metricboard.operators.calendar import Period
from metricboard.operators.compact import MEMBER_SURROGATE_KEY
from metricboard.operators.counting import (
    LeaderboardCounts,
    count_distinct_keys,
    aggregate_by_period,
)
from metricboard.operators.ranking import add_row_numbers, max_rank_for_page, paginate


def leaderboard_sort_order() -> list[Column]:
    """Order by contributions descending, breaking ties by identity for a deterministic order across runs and pages."""
    return [desc("contributions"), *map(asc_nulls_last, IDENTITY_COLUMNS)]


def leaderboard(
    contributions: DataFrame,
    members: DataFrame,
    periods: Sequence[Period],
    *,
    limit: int | None = None,
    offset: int = 0,
    by: Sequence[str] = SCOPE_COLUMNS,
) -> DataFrame:
    """Rank identities per ``by`` group and period, with their share of the total and period-over-period change.

    ``limit`` and ``offset`` select a page, whose rows are numbered from 1. Totals always cover the full leaderboard.
    """
    ranked_df = rank_tally(
        aggregate_by_period(contributions, periods, by),
        depth=max_rank_for_page(limit, offset),
    )
    return with_leaderboard_columns(paginate(ranked_df, limit, offset), members)


def rank_tally(
    tally: LeaderboardCounts,
    *,
    depth: int | None = None,
    contexts: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``depth`` identities per context, with row numbers and the context's totals.

    If given, ``contexts`` is inner-joined: each of its rows selects one leaderboard and adds its other columns.
    """
    context_cols = list(tally.context)
    totals_df = tally.totals()
    if contexts is not None:
        totals_df = totals_df.join(contexts, context_cols)
    return add_row_numbers(
        tally.identities(), context_cols, leaderboard_sort_order(), depth=depth
    ).join(totals_df, context_cols)


def with_leaderboard_columns(ranked_df: DataFrame, members: DataFrame) -> DataFrame:
    """Add member details, share of the total and period-over-period change to ranked counts.

    An identity with a null column cannot be matched in the comparison window, so it is treated as new.
    """
    current_count = col("contributions")
    previous_count = when(has_full_identity(), col("prev_contributions"))
    enriched_df = with_member_details(ranked_df, members).withColumns(
        {
            "prev_contributions": null_to_zero(previous_count),
            "percent_total": percent_of(current_count, "all_contributions"),
            "change_from_previous": percent_change(current_count, previous_count),
        }
    )
    return _move_columns_to_end(enriched_df, LEADERBOARD_VALUE_COLUMNS)


def contributor_counts(
    contributions: DataFrame,
    members: DataFrame,
    periods: Sequence[Period],
    *,
    depth: int | None = None,
) -> DataFrame:
    """Rank identities per context by contribution count, without totals or a previous-period comparison."""
    counts_df = count_distinct_keys(
        contributions, periods, [*SCOPE_COLUMNS, *IDENTITY_COLUMNS]
    )
    ranked_df = add_row_numbers(
        counts_df, CONTEXT_COLUMNS, leaderboard_sort_order(), depth=depth
    )
    return _move_columns_to_end(
        with_member_details(ranked_df, members), COUNT_VALUE_COLUMNS
    )


def contribution_totals(
    contributions: DataFrame, periods: Sequence[Period], contexts: DataFrame
) -> DataFrame:
    """Return each row of ``contexts`` with its distinct key count as ``contributions``, or 0 if nothing matches."""
    totals_df = contexts.join(
        count_distinct_keys(contributions, periods, SCOPE_COLUMNS),
        list(CONTEXT_COLUMNS),
        "left",
    )
    return totals_df.selectExpr(
        *contexts.columns,
        "1 AS row_number",
        "coalesce(contributions, 0) AS contributions",
    )


def has_full_identity() -> Column:
    """Return a predicate that is true when all identity columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in IDENTITY_COLUMNS))


def with_member_details(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``logo_url`` and ``is_bot``. They are joined last to keep them out of aggregation and ranking.

    If ``members`` comes from ``assign_member_surrogate_keys``, ``member_id`` holds the surrogate key in the
    input and the original id in the output.
    """
    if MEMBER_SURROGATE_KEY not in members.columns:
        return df.join(
            members.selectExpr("id AS member_id", "logo_url", "is_bot"),
            "member_id",
            "left",
        )
    details_df = members.selectExpr(
        MEMBER_SURROGATE_KEY, "id AS member_id", "logo_url", "is_bot"
    )
    return (
        df.withColumnRenamed("member_id", MEMBER_SURROGATE_KEY)
        .join(details_df, MEMBER_SURROGATE_KEY, "left")
        .drop(MEMBER_SURROGATE_KEY)
    )


def _move_columns_to_end(df: DataFrame, trailing_cols: Sequence[str]) -> DataFrame:
    return df.select(
        *(name for name in df.columns if name not in trailing_cols), *trailing_cols
    )
