"""Row filters that select the activities for a leaderboard. All of them are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from metricboard.functions.literals import timestamp_literal
from metricboard.sources.warehouse import TIME_PARTITION_UNITS


class Bots(Enum):
    """Bot filter mode. Only ``ANY`` keeps members whose bot flag is null."""

    WITHOUT = "without"
    WITH = "with"
    ONLY = "only"
    ANY = "any"


_BOT_PREDICATES = {
    Bots.WITHOUT: "is_bot = false",
    Bots.WITH: "is_bot IS NOT NULL",
    Bots.ONLY: "is_bot",
    Bots.ANY: "true",
}


def filter_tenant(activities: DataFrame, tenant_id: str | None) -> DataFrame:
    """Keep one tenant's rows. None matches nothing."""
    return activities.where(col("tenant_id") == tenant_id)


def drop_soft_deleted(activities: DataFrame) -> DataFrame:
    """Drop soft-deleted rows."""
    return activities.where(col("deleted_at").isNull())


def filter_period(
    activities: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows with ``start <= ts < end``, pruning month or year partitions. None leaves that side unbounded."""
    partition_units = {
        name: unit
        for name, unit in TIME_PARTITION_UNITS.items()
        if name in activities.columns
    }
    conditions = []
    if start is not None:
        conditions.append(col("ts") >= timestamp_literal(start))
        conditions += [
            col(name) >= trunc(timestamp_literal(start), unit)
            for name, unit in partition_units.items()
        ]
    if end is not None:
        conditions += [
            col(name) < timestamp_literal(end) for name in ("ts", *partition_units)
        ]
    return reduce(lambda df, condition: df.where(condition), conditions, activities)


def filter_bots(df: DataFrame, bots: Bots | Column) -> DataFrame:
    """Filter members, or activities joined to members, by a bot mode or a custom predicate."""
    return df.where(_BOT_PREDICATES[bots] if isinstance(bots, Bots) else bots)


def filter_projects(df: DataFrame, projects: Iterable[str] | DataFrame) -> DataFrame:
    """Keep the rows whose ``project_slug`` exactly matches a slug in the given iterable or DataFrame."""
    if isinstance(projects, DataFrame):
        return df.join(projects.select("project_slug"), "project_slug", "left_semi")
    return df.where(col("project_slug").isin(list(projects)))


def filter_types(activities: DataFrame, types: Iterable[str]) -> DataFrame:
    """Keep the rows whose ``type`` is exactly one of ``types``."""
    return activities.where(col("type").isin(list(types)))
