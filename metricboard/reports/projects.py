"""Per-project reports for each period. Each takes the output of ``operators.facts.contributions``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, when

from metricboard.columns import CONTEXT_COLUMNS, IDENTITY_COLUMNS, SCOPE_COLUMNS
from metricboard.functions.dates import seconds_between
from metricboard.functions.ratios import percent_of
from metricboard.metrics import PRS_MERGED, PRS_OPENED
from metricboard.operators.calendar import Period
from metricboard.operators.counting import count_distinct_keys
from metricboard.operators.periods import PeriodMask, assign_periods
from metricboard.operators.ranking import add_row_numbers
from metricboard.session import checkpoint

_BOARD_KEY_COLUMNS = (*SCOPE_COLUMNS, "time_range")


def compute_period_totals(
    contributions: DataFrame, periods: Sequence[Period], contexts: DataFrame
) -> DataFrame:
    """Count distinct keys and identities per context, for its period and its comparison window.

    Missing counts default to 0. If the comparison window is empty, the percent change is 100, or null
    if the period is also empty.
    """
    mask = PeriodMask(periods, compare=True)
    entity_masks = (
        mask.tag(contributions)
        .groupingSets(
            [[*SCOPE_COLUMNS, "contribution_key"], [*SCOPE_COLUMNS, *IDENTITY_COLUMNS]],
            *SCOPE_COLUMNS,
            "contribution_key",
            *IDENTITY_COLUMNS,
        )
        .agg(
            F.expr("grouping(contribution_key) = 1 AS is_identity"),
            mask.union().alias("mask"),
        )
    )
    counts_by_mask = entity_masks.groupBy(*SCOPE_COLUMNS, "mask").agg(
        count("contribution_key").alias("contributions"),
        count_if("is_identity").alias("contributors"),
    )
    sum_exprs = {
        f"{prefix}{name}": F.sum(when(in_window, col(name)))
        for prefix, in_window in (
            ("", mask.in_period()),
            ("prev_", mask.in_comparison()),
        )
        for name in ("contributions", "contributors")
    }
    totals = (
        mask.unfold(counts_by_mask)
        .groupBy(*CONTEXT_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
    )
    current = col("contributions")
    previous = col("prev_contributions")
    percent_change = coalesce(
        percent_of(current - previous, previous), when(current > 0, 100.0)
    )
    return (
        contexts.join(totals, list(CONTEXT_COLUMNS), "left")
        .fillna(0, list(sum_exprs))
        .withColumn("change_from_previous", percent_change)
    )


def compute_bot_shares(
    contributions: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Count distinct keys for humans, bots, both combined, and unclassified members.

    ``contributions`` must be built with ``Bots.ANY``. ``bot_percent`` is the percentage of keys with no
    human contributor.
    """
    mask = PeriodMask(periods)
    member_filters = {
        "without_bots": "NOT is_bot",
        "bots_only": "is_bot",
        "with_bots": "is_bot IS NOT NULL",
        "unclassified": "is_bot IS NULL",
    }
    mask_exprs = (
        mask.union(condition).alias(name) for name, condition in member_filters.items()
    )
    masks_df = (
        mask.tag(contributions)
        .groupBy(*SCOPE_COLUMNS, "contribution_key")
        .agg(*mask_exprs)
    )
    masks_df = masks_df.groupBy(*SCOPE_COLUMNS, *member_filters).agg(
        count("contribution_key").alias("keys")
    )
    counts = (
        mask.unfold(masks_df)
        .where(mask.in_period("with_bots") | mask.in_period("unclassified"))
        .groupBy(*_BOARD_KEY_COLUMNS)
        .agg(
            *(
                F.sum(when(mask.in_period(name), col("keys")).otherwise(0)).alias(name)
                for name in member_filters
            )
        )
    )
    return counts.withColumn(
        "bot_percent", percent_of(col("with_bots") - col("without_bots"), "with_bots")
    )


def compute_concentration(
    contributions: DataFrame,
    periods: Sequence[Period],
    tops: Sequence[int] = (1, 10, 200),
) -> DataFrame:
    """Compute contributor concentration for each leaderboard.

    Returns the minimum number of identities that account for half of the credited contributions, and
    the share of the top N identities for each N in ``tops``.

    Identities are grouped into a histogram by contribution count to avoid ranking the full leaderboard.
    A leaderboard with n credited contributions has at most about sqrt(2n) distinct counts.
    """
    histogram = count_distinct_keys(
        contributions, periods, [*SCOPE_COLUMNS, *IDENTITY_COLUMNS]
    ).groupBy(*_BOARD_KEY_COLUMNS, "contributions")
    histogram = histogram.agg(
        F.expr("count(*) AS people"), F.expr("sum(contributions) AS credit")
    )
    board_window = Window.partitionBy(*_BOARD_KEY_COLUMNS)
    cumulative_window = board_window.orderBy(desc("contributions"))
    histogram = histogram.withColumns(
        {
            "people_above": F.sum("people").over(cumulative_window) - col("people"),
            "credit_above": F.sum("credit").over(cumulative_window) - col("credit"),
            "credited": F.sum("credit").over(board_window),
        }
    )
    histogram = histogram.where("credited > 0").withColumn(
        "lacking", F.expr("(credited + 1) DIV 2 - credit_above")
    )
    n_for_half_sql = "IF(lacking BETWEEN 1 AND credit, people_above + (lacking - 1) DIV contributions + 1, NULL)"
    top_n_credit_sql = (
        "sum(contributions * least(people, greatest({} - people_above, 0)))"
    )
    return histogram.groupBy(*_BOARD_KEY_COLUMNS).agg(
        F.expr("sum(people) AS n_contributors"),
        F.expr("sum(credit) AS credited"),
        F.expr(f"max({n_for_half_sql}) AS n_for_half"),
        *(
            percent_of(F.expr(top_n_credit_sql.format(top_n)), F.sum("credit")).alias(
                f"top{top_n}_percent"
            )
            for top_n in tops
        ),
    )


def compute_merge_times(
    contributions: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute the merge count and exact median and p90 hours to merge for pull requests opened in each period.

    ``contributions`` must include the prs-opened and prs-merged metrics. Time to merge runs from the
    earliest open event to the first merge at or after it, even if that merge falls outside the period.
    """
    pr_keys = ["project_slug", "contribution_key"]
    board_keys = ["project_slug", "time_range"]
    is_merge = col("metric") == PRS_MERGED.name
    events = contributions.where(
        (col("contribution_key") != "")
        & (is_merge | (col("metric") == PRS_OPENED.name))
    )
    events = events.groupBy(*pr_keys, when(is_merge, col("ts")).alias("merged_at")).agg(
        F.min("ts").alias("ts")
    )
    events = checkpoint(events)
    open_events = events.where("merged_at IS NULL").drop("merged_at")
    merge_events = events.where("merged_at IS NOT NULL").drop("ts")
    merge_times = (
        open_events.join(merge_events, pr_keys, "left")
        .groupBy(*pr_keys, "ts")
        .agg(F.expr("min(IF(merged_at >= ts, merged_at, NULL)) AS merged_at"))
        .withColumn(
            "hours", seconds_between(col("ts"), col("merged_at")).cast("double") / 3600
        )
    )
    merge_times = checkpoint(
        assign_periods(merge_times, periods).select(*board_keys, "hours")
    )
    ranked = add_row_numbers(
        merge_times.where("hours IS NOT NULL"), board_keys, ["hours"]
    )
    counts = merge_times.groupBy(*board_keys).agg(
        F.expr("count(*) AS n_opened"), F.expr("count(hours) AS n_merged")
    )
    quantile_ranks_sql = "stack(2, 'median', (n_merged + 1) DIV 2, 'p90', (9 * n_merged + 9) DIV 10) AS (quantile, row_number)"
    return (
        counts.selectExpr("*", quantile_ranks_sql)
        .join(ranked, [*board_keys, "row_number"], "left")
        .groupBy(*board_keys, "n_opened", "n_merged")
        .agg(
            *(
                F.expr(f"max(IF(quantile = '{name}', hours, NULL)) AS {name}_hours")
                for name in ("median", "p90")
            )
        )
    )
