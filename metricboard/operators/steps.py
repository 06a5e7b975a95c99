"""Composable leaderboard steps, for building variants that ``Metric`` cannot express.

Each step takes rows with identity columns and groups them by the caller's ``context`` columns. Chaining them
gives the same results as ``boards.leaderboard``, which is faster because it fuses them into a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from metricboard.columns import IDENTITY_COLUMNS
from metricboard.operators.counting import LeaderboardCounts
from metricboard.session import checkpoint, repartition_by_input_size


def count_by_identity(rows: DataFrame, context: Sequence[str]) -> DataFrame:
    """Count rows per identity as ``contributions``."""
    return rows.groupBy(*context, *IDENTITY_COLUMNS).agg(
        count("*").alias("contributions")
    )


def distinct_by_identity(
    rows: DataFrame, context: Sequence[str], key: Column | str = "contribution_key"
) -> DataFrame:
    """Count distinct non-null keys per identity as ``contributions``."""
    rows, key = _repartition_by_key(rows, [*context, *IDENTITY_COLUMNS], key)
    return rows.groupBy(*context, *IDENTITY_COLUMNS).agg(
        count_distinct(key).alias("contributions")
    )


def total_contributions(
    rows: DataFrame, context: Sequence[str], key: Column | str = "contribution_key"
) -> DataFrame:
    """Count distinct non-null keys per context as ``all_contributions``."""
    rows, key = _repartition_by_key(rows, context, key)
    return rows.groupBy(*context).agg(count_distinct(key).alias("all_contributions"))


def total_contributors(rows: DataFrame, context: Sequence[str]) -> DataFrame:
    """Count distinct identities per context as ``all_contributors``, including those with null fields."""
    return (
        rows.select(*context, *IDENTITY_COLUMNS)
        .distinct()
        .groupBy(*context)
        .agg(count("*").alias("all_contributors"))
    )


def still_active(
    previous_df: DataFrame, current_df: DataFrame, context: Sequence[str]
) -> DataFrame:
    """Return the previous rows whose identity also has a current row. Null join keys never match."""
    join_keys = [*context, *IDENTITY_COLUMNS]
    return previous_df.join(
        current_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def join_previous(
    current_df: DataFrame, previous_df: DataFrame, context: Sequence[str]
) -> DataFrame:
    """Add each identity's previous count as ``prev_contributions``; null if unmatched or if a join key is null."""
    join_keys = [*context, *IDENTITY_COLUMNS]
    return current_df.join(
        previous_df.select(
            *join_keys, col("contributions").alias("prev_contributions")
        ),
        join_keys,
        "left",
    )


def join_totals(
    rows: DataFrame, context: Sequence[str], key: Column | str = "contribution_key"
) -> DataFrame:
    """Return each identity's ``contributions`` with its context's ``all_contributions`` and ``all_contributors``.

    Per-identity counts and totals are computed in a single pass over ``rows``.
    """
    rows, key = _repartition_by_key(rows, context, key)
    # Unlike grouping sets, explode preserves the partitioning, which avoids a second shuffle of the keys.
    rows = rows.withColumn("is_total", explode(lit([False, True])))
    identity_cols = (
        when(~col("is_total"), col(name)).alias(name)
        for name in IDENTITY_COLUMNS
        if name not in context
    )
    counts_df = rows.groupBy(*context, *identity_cols, "is_total").agg(
        count_distinct(key).alias("contributions")
    )
    counts = LeaderboardCounts(tuple(context), checkpoint(counts_df))
    return counts.identities().join(counts.totals(), list(context))


def _repartition_by_key(
    rows: DataFrame, group_cols: Sequence[str], key: Column | str
) -> tuple[DataFrame, str]:
    """Repartition by group and key to avoid skew from large groups. Return the rows and the key column's name."""
    key_name = "_contribution_key"
    return (
        repartition_by_input_size(
            rows.withColumn(key_name, col(key) if isinstance(key, str) else key),
            [*group_cols, key_name],
        ),
        key_name,
    )
