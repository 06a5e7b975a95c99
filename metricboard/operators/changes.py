"""Change data capture (CDC) for the fact table. Each change record contains the activity's full new row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    row_number,
    when,
)

# Columns that must be non-null in every activity.
REQUIRED_COLUMNS = ("id", "type", "ts", "tenant_id", "created_at")


def is_valid_change() -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, with a ``reason`` listing the required columns that are null."""
    missing_cols = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    return (
        changes.where(~is_valid_change())
        .distinct()
        .withColumn("reason", concat(lit("missing "), missing_cols))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each activity.

    Spark keeps only the top row per id in each task before the shuffle, so frequent updates do not cause skew.
    """
    recency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("change_id"))
    )
    return (
        changes.where(is_valid_change())
        .withColumn("newness", recency_rank)
        .where("newness = 1")
        .drop("newness")
    )


def upsert_activities(activities: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``activities`` by id. ``updates`` must have one row per id."""
    unchanged_df = activities.join(updates.select("id"), "id", "left_anti")
    return unchanged_df.unionByName(updates.select(*activities.columns))
