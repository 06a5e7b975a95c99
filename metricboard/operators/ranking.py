"""Assign row numbers within groups without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from metricboard.session import checkpoint, with_known_size

# Up to this rank limit, Spark keeps only each task's top rows before the shuffle (window group limit).
SHALLOW_RANK_THRESHOLD = 1000

# The largest group that one task ranks in full.
ROWS_PER_TASK = 100_000

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    depth: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based ``row_number`` within each group and keep the first ``depth`` rows; None keeps all.

    A shallow ranking shuffles at most ``depth`` rows per group and task. A deeper one first computes group
    sizes, which costs an extra scan of ``df``, and uses a distributed sort for groups above ``rows_per_task``.
    Group columns must not be null.
    """
    group_by = list(group_by)

    def rank_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            "row_number",
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )

    def rank_with_distributed_sort(subset: DataFrame) -> DataFrame:
        sorted_df = subset.repartitionByRange(
            *group_by, *order_by
        ).sortWithinPartitions(*group_by, *order_by)
        return positions_to_row_numbers(checkpoint(with_position(sorted_df)), group_by)

    large_groups = (
        df.groupBy(*group_by)
        .agg(expr("count(*) AS _size"))
        .where(f"_size > {rows_per_task}")
    )
    if (
        depth is not None and depth <= SHALLOW_RANK_THRESHOLD
    ) or not large_groups.count():
        ranked = rank_with_window(df)
    elif group_by:
        large_groups = with_known_size(large_groups)
        small_group_rows, large_group_rows = (
            df.join(large_groups, group_by, how) for how in ("left_anti", "left_semi")
        )
        ranked = rank_with_window(small_group_rows).unionByName(
            rank_with_distributed_sort(large_group_rows)
        )
    else:
        ranked = rank_with_distributed_sort(df)
    return ranked if depth is None else ranked.where(col("row_number") <= depth)


def with_position(df: DataFrame) -> DataFrame:
    """Record the current row order in ``_position``, for use by ``positions_to_row_numbers``."""
    return df.withColumn("_position", monotonically_increasing_id())


def positions_to_row_numbers(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Convert the positions in checkpointed ``with_position`` output to a 1-based ``row_number`` per group.

    A group's rows must be contiguous within each partition. The window processes only one row per group
    and partition, to compute a running count of the group's rows in preceding partitions.
    """
    df = df.withColumn("_partition", shiftright("_position", _POSITION_BITS))
    partition_stats = df.groupBy(*group_by, "_partition").agg(
        F.min("_position").alias("first"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy("_partition")
    ) - col("size")
    offsets = partition_stats.select(
        *group_by, "_partition", (preceding_count + 1 - col("first")).alias("_shift")
    )
    return (
        df.join(with_known_size(offsets), [*group_by, "_partition"])
        .withColumn("row_number", (col("_position") + col("_shift")).cast("int"))
        .drop("_partition", "_position", "_shift")
    )


def max_rank_for_page(limit: int | None, offset: int = 0) -> int | None:
    """Return the maximum rank needed to fill a page, or None if there is no limit."""
    return None if limit is None else offset + limit


def paginate(
    ranked: DataFrame, limit: Column | int | None, offset: Column | int = 0
) -> DataFrame:
    """Skip ``offset`` ranks, keep the next ``limit`` (null keeps the rest) and renumber them from 1."""
    page_row_number = col("row_number") - offset
    limit = lit(limit)
    page = ranked.where(
        (page_row_number >= 1) & (limit.isNull() | (page_row_number <= limit))
    )
    return page.withColumn("row_number", page_row_number.cast("int"))
