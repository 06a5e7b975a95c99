"""Exact distinct counts of contribution keys, for many overlapping periods at once.

To avoid skew, the first shuffle of every count includes the contribution key. This spreads a large project or
a very active member across all tasks, while map-side aggregation merges duplicates of a hot key before the
shuffle. Later stages only sum partial counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, posexplode, struct, to_date

from metricboard.columns import IDENTITY_COLUMNS, PERIOD_COLUMNS, SCOPE_COLUMNS
from metricboard.operators.calendar import Period, create_periods_df
from metricboard.operators.compact import split_contribution_key
from metricboard.operators.periods import PeriodIndex, PeriodMask
from metricboard.session import checkpoint, with_known_size

# Above this many periods, each identity is active in only a few, so a range join is cheaper than one sum per period.
_FEW_PERIODS_THRESHOLD = 64


@dataclass(frozen=True)
class LeaderboardCounts:
    """Aggregated counts used to build a set of leaderboards.

    ``rows`` has one row per context and identity that is active in the period, and one ``is_total`` row
    per context. ``prev_contributions`` is null for an identity that was absent from the comparison window.
    """

    context: tuple[str, ...]
    rows: DataFrame

    def identities(self) -> DataFrame:
        """Return each identity's ``contributions`` and ``prev_contributions``."""
        return self.rows.where("NOT is_total").drop("is_total")

    def totals(self) -> DataFrame:
        """Return the distinct key and identity counts for each context.

        A commit shared by several identities counts once, so the total is not the sum of their counts.
        """
        return self.rows.groupBy(*self.context).agg(
            expr("max(IF(is_total, contributions, NULL)) AS all_contributions"),
            expr("count_if(NOT is_total) AS all_contributors"),
        )


def count_distinct_keys(
    contributions: DataFrame, periods: Sequence[Period], group_cols: Sequence[str]
) -> DataFrame:
    """Count distinct non-null keys as ``contributions`` for each group and period that has rows."""
    mask = PeriodMask(periods)
    counts_df = mask.unfold(
        _count_per_window(contributions, mask, group_cols, with_identities=False)
    )
    return counts_df.selectExpr(
        *group_cols, *PERIOD_COLUMNS, "counts[slot] AS contributions"
    ).where("contributions IS NOT NULL")


def aggregate_by_period(
    contributions: DataFrame,
    periods: Sequence[Period],
    group_cols: Sequence[str] = SCOPE_COLUMNS,
) -> LeaderboardCounts:
    """Aggregate every group over the same periods, using one scan and, when there are few periods, two shuffles."""
    if len(periods) > _FEW_PERIODS_THRESHOLD:
        periods_df = create_periods_df(
            contributions.sparkSession, dict.fromkeys(periods)
        )
        return _aggregate_by_first_day(
            contributions, PeriodIndex(periods_df, slices=64), group_cols, on=()
        )
    mask = PeriodMask(periods, compare=True)
    counts_df = mask.unfold(
        _count_per_window(contributions, mask, group_cols, with_identities=True)
    ).selectExpr(
        *group_cols,
        *PERIOD_COLUMNS,
        "is_total",
        *IDENTITY_COLUMNS,
        "counts[slot] AS contributions",
        "counts[prev_slot] AS prev_contributions",
    )
    return LeaderboardCounts(
        (*group_cols, *PERIOD_COLUMNS), counts_df.where("contributions IS NOT NULL")
    )


def aggregate_by_context(
    contributions: DataFrame,
    contexts: DataFrame,
    group_cols: Sequence[str] = SCOPE_COLUMNS,
) -> LeaderboardCounts:
    """Aggregate contributions for a table of distinct contexts, where each group has its own periods."""
    return _aggregate_by_first_day(
        contributions,
        PeriodIndex(contexts.select(*group_cols, *PERIOD_COLUMNS)),
        group_cols,
        on=group_cols,
    )


def with_previous_day(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``previous_day``, the preceding date for the same key, to distinct (key, ``day``) rows.

    Within a date range, only a key's first day has no previous day in that range, so a distinct count over
    any range reduces to a sum. Each window partition has at most one row per date.
    """
    return df.withColumn(
        "previous_day", lag("day").over(Window.partitionBy(*key_cols).orderBy("day"))
    )


def _count_per_window(
    contributions: DataFrame,
    mask: PeriodMask,
    group_cols: Sequence[str],
    *,
    with_identities: bool,
) -> DataFrame:
    """Compute and checkpoint ``counts``: each group's distinct key count per mask slot, null for empty slots."""
    output_group_cols = (
        (*group_cols, "is_total", *IDENTITY_COLUMNS) if with_identities else group_cols
    )

    def count_keys(facts: DataFrame) -> DataFrame:
        tagged_df = mask.tag(facts).selectExpr(
            *(name for name in output_group_cols if name != "is_total"),
            "mask",
            "shared_key",
            "IF(key_is_id, mask, NULL) AS own_mask",
            "key_is_id <=> false AS lookalike",
        )
        has_uuid_like_key = expr("bool_or(lookalike) AS lookalike")
        agg_exprs = [
            mask.union().alias("mask"),
            expr("count(own_mask) AS own_ids"),
            has_uuid_like_key,
        ]
        key_cols = [*group_cols, "shared_key", "own_mask"]
        keys_df = (
            _aggregate_with_totals(tagged_df, key_cols, *agg_exprs)
            if with_identities
            else tagged_df.groupBy(*key_cols).agg(*agg_exprs)
        )
        keys_df = keys_df.withColumn(
            "keys", expr("IF(shared_key IS NULL, own_ids, 1L)")
        )
        needs_recount = expr("bool_or(lookalike) AND max(own_ids) > 0 AS doubtful")
        return checkpoint(
            keys_df.groupBy(*output_group_cols).agg(
                mask.sums("keys").alias("counts"), needs_recount
            )
        )

    return _count_unique_ids_separately(contributions, group_cols, count_keys)


def _count_unique_ids_separately(
    contributions: DataFrame,
    group_cols: Sequence[str],
    count_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``count_keys`` to contributions with the columns from ``split_contribution_key``.

    Most keys are the activity's own UUID. These are unique, so their rows are counted before the first
    shuffle without deduplication, which halves the shuffle size. This would overcount if another row's key,
    such as a commit hash, collided with one of those ids. ``count_keys`` therefore flags a group as ``doubtful``
    if it has both activity ids and other UUID-like keys, and that group is recounted with full deduplication.
    """

    def count_with_full_dedup(facts: DataFrame) -> DataFrame:
        key_exprs = {
            "key_is_id": lit(None).cast("boolean"),
            "shared_key": col("contribution_key"),
        }
        return count_keys(facts.withColumns(key_exprs))

    if "id" not in contributions.columns:
        return count_with_full_dedup(contributions)
    if "shared_key" not in contributions.columns:
        contributions = contributions.select(
            "*", *split_contribution_key(col("contribution_key"))
        )
    counts_df = count_keys(contributions)
    if not counts_df.where("doubtful").count():
        return counts_df
    flagged_groups_df = with_known_size(
        counts_df.where("doubtful")
        .select(struct(*group_cols).alias("group"))
        .distinct()
    )
    join_condition = struct(*group_cols) == col("group")
    recounted_df = count_with_full_dedup(
        contributions.join(flagged_groups_df, join_condition, "left_semi")
    )
    return counts_df.join(flagged_groups_df, join_condition, "left_anti").unionByName(
        recounted_df
    )


def _aggregate_by_first_day(
    contributions: DataFrame,
    index: PeriodIndex,
    group_cols: Sequence[str],
    on: Sequence[str],
) -> LeaderboardCounts:
    """Count each key only on its first day in a window; see ``with_previous_day``.

    Each key's distinct dates are collected in the only shuffle that includes the key.
    """
    output_group_cols = (*group_cols, "is_total", *IDENTITY_COLUMNS)

    def count_keys(facts: DataFrame) -> DataFrame:
        dated_df = index.narrow(facts).withColumn("day", to_date("ts"))
        dated_df = dated_df.withColumn("day", index.first_equivalent_day("day"))
        unique_id_day = expr("IF(key_is_id, day, NULL)")
        dated_df = dated_df.withColumns(
            {"contribution_key": col("shared_key"), "own_day": unique_id_day}
        )
        keys_df = _aggregate_with_totals(
            dated_df,
            [*group_cols, "contribution_key", "own_day"],
            expr("sort_array(collect_set(day)) AS days"),
            expr("count(own_day) AS own_ids"),
            expr("bool_or(key_is_id <=> false) AS lookalike"),
        )
        key_days_df = keys_df.select("*", posexplode("days").alias("nth", "day"))
        key_days_df = key_days_df.withColumn("previous_day", expr("get(days, nth - 1)"))
        daily_counts_df = key_days_df.groupBy(
            *output_group_cols, "day", "previous_day"
        ).agg(
            expr("count(contribution_key) + sum(own_ids) AS keys"),
            expr("bool_or(own_ids > 0) AS has_own_ids"),
            expr("bool_or(lookalike) AS lookalike"),
        )
        new_keys_sql = (
            "IF(previous_day >= IF(is_current, date_from, prev_from), 0L, keys)"
        )
        counts_df = (
            index.join(daily_counts_df, on, together=group_cols)
            .groupBy(*output_group_cols, *PERIOD_COLUMNS)
            .agg(
                expr(f"sum(IF(is_current, {new_keys_sql}, NULL)) AS contributions"),
                expr(
                    f"sum(IF(is_current, NULL, {new_keys_sql})) AS prev_contributions"
                ),
                expr("bool_or(lookalike) AND bool_or(has_own_ids) AS doubtful"),
            )
        )
        return checkpoint(counts_df.where("contributions IS NOT NULL"))

    return LeaderboardCounts(
        (*group_cols, *PERIOD_COLUMNS),
        _count_unique_ids_separately(contributions, group_cols, count_keys).drop(
            "doubtful"
        ),
    )


def _aggregate_with_totals(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``group_cols`` both with and without the identity columns; ``is_total`` marks the subtotals."""
    grouped = df.groupingSets(
        [[*group_cols, *IDENTITY_COLUMNS], [*group_cols]],
        *group_cols,
        *IDENTITY_COLUMNS,
    )
    return grouped.agg(expr("grouping(member_id) = 1 AS is_total"), *agg_exprs)
