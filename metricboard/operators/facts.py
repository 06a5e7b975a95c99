"""Build contributions from activities: the filtered, joined and keyed rows that feed every aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    lit,
    struct,
    when,
)

from metricboard.errors import SettingError
from metricboard.functions.activity import (
    activity_key,
    is_commit,
    on_main_branch,
    url_key,
)
from metricboard.functions.text import has_text
from metricboard.metrics import Metric
from metricboard.operators.compact import (
    MEMBER_SURROGATE_KEY,
    split_contribution_key,
    with_contribution_key,
)
from metricboard.operators.filters import (
    Bots,
    filter_bots,
    drop_soft_deleted,
    filter_projects,
    filter_tenant,
    filter_types,
)
from metricboard.operators.periods import reach_of
from metricboard.session import with_known_size
from metricboard.sources.inputs import Sources


@dataclass(frozen=True)
class Audience:
    """Tenant and bot filters for activities. ``every_tenant`` disables the tenant filter."""

    tenant_id: str | None = None
    bots: Bots = Bots.WITHOUT
    every_tenant: bool = False


def join_members(
    activities: DataFrame, members: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each activity's ``is_bot``. An inner join drops activities without a known member.

    If ``members`` comes from ``assign_member_surrogate_keys``, the surrogate key replaces ``member_id``.
    """
    surrogate_key_cols = (
        [MEMBER_SURROGATE_KEY] if MEMBER_SURROGATE_KEY in members.columns else []
    )
    joined = activities.join(
        members.select(col("id").alias("member_id"), "is_bot", *surrogate_key_cols),
        "member_id",
        how,
    )
    return (
        joined.drop("member_id").withColumnRenamed(MEMBER_SURROGATE_KEY, "member_id")
        if surrogate_key_cols
        else joined
    )


def join_projects(
    activities: DataFrame, subprojects: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each activity's ``project_slug``. Segments with a null or blank slug belong to no project."""
    segments = subprojects.where(has_text("project_slug")).select(
        col("id").alias("segment_id"), "project_slug"
    )
    return activities.join(segments, "segment_id", how)


def contributions(
    sources: Sources,
    metrics: Sequence[Metric],
    audience: Audience,
    *,
    projects: Iterable[str] | DataFrame | None = None,
    keep_deleted: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Return one row per eligible activity and matching metric, using a single scan of the fact table.

    Adds ``project_slug``, ``is_bot``, ``metric`` and ``contribution_key`` to the activity columns.
    Rows with a null key are kept: they put a contributor on a leaderboard without adding to a count.
    ``compact`` replaces keys with digests, which are sufficient for counting.
    """
    keyed = with_metric_keys(
        sources.activities,
        metrics,
        audience,
        keep_deleted=keep_deleted,
        compact=compact,
    )
    return attribute_activities(keyed, sources, audience, projects=projects)


def with_metric_keys(
    activities: DataFrame,
    metrics: Sequence[Metric],
    audience: Audience,
    *,
    keep_deleted: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Filter activities and add ``hits``. This step of ``contributions`` has no joins, so it supports streaming.

    Keys are computed early to avoid shuffling long strings. ``compact`` hashes them with ``split_contribution_key``.
    """
    if len({metric.name for metric in metrics}) != len(metrics) or not metrics:
        raise SettingError("give one or more metrics, each with a name of its own")
    if not audience.every_tenant:
        activities = filter_tenant(activities, audience.tenant_id)
    if not keep_deleted:
        activities = drop_soft_deleted(activities)
    return _with_hits(activities, metrics, compact=compact)


def attribute_activities(
    keyed: DataFrame,
    sources: Sources,
    audience: Audience,
    *,
    projects: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Join the project and member dimensions, then explode ``hits``. This is the second step of ``contributions``.

    Both dimensions grow with the data, so neither has a broadcast hint. Spark broadcasts a dimension if
    it is small enough, and otherwise splits the skewed join partition of a hot segment or member.
    """
    segments = sources.subprojects
    if projects is not None:
        segments = with_known_size(filter_projects(segments, projects))
    return _explode_metric_hits(
        join_members(
            join_projects(keyed, segments), filter_bots(sources.members, audience.bots)
        )
    )


def attribute_activities_for_contexts(
    keyed: DataFrame, sources: Sources, audience: Audience, contexts: DataFrame
) -> DataFrame:
    """Like ``attribute_activities``, but limited to the metrics, projects and date ranges that ``contexts`` span.

    The first join both looks up the project and drops out-of-scope rows, so few rows reach the member join.
    """
    segments = sources.subprojects.where(has_text("project_slug")).selectExpr(
        "id AS segment_id", "project_slug"
    )
    bounds_by_metric = F.expr(
        "map_from_entries(collect_list(struct(metric, struct(_start, _end)))) AS _reach"
    )
    segment_bounds = with_known_size(
        reach_of(contexts)
        .groupBy("project_slug")
        .agg(bounds_by_metric)
        .join(segments, "project_slug")
    )
    hits_in_range = F.expr(
        "filter(hits, hit -> ts >= _reach[hit.metric]._start AND ts < _reach[hit.metric]._end)"
    )
    filtered = (
        keyed.join(segment_bounds, "segment_id")
        .withColumn("hits", hits_in_range)
        .where("size(hits) > 0")
        .drop("_reach")
    )
    return _explode_metric_hits(
        join_members(filtered, filter_bots(sources.members, audience.bots))
    )


def filter_metric_activities(activities: DataFrame, metric: Metric) -> DataFrame:
    """Keep the activities that match ``metric``, regardless of contributor."""
    return (
        _with_hits(activities, [metric]).where(col("hits")[0].isNotNull()).drop("hits")
    )


def _with_hits(
    activities: DataFrame, metrics: Sequence[Metric], *, compact: bool = False
) -> DataFrame:
    """Add ``hits``, an array of (metric name, key) structs. Non-matching metrics are null or omitted."""
    if all(metric.types is not None for metric in metrics):
        activities = filter_types(
            activities,
            dict.fromkeys(name for metric in metrics for name in metric.types),
        )
    helper_cols = {
        "is_commit": is_commit(),
        "on_main_branch": is_commit() & on_main_branch(),
        "activity_key": activity_key(),
        "url_key": url_key(),
    }
    hits = array(*(_build_metric_hit(metric, compact) for metric in metrics))
    if compact and len(metrics) > 1:
        hits = array_compact(hits)
    return (
        activities.withColumns(helper_cols).withColumn("hits", hits).drop(*helper_cols)
    )


def _explode_metric_hits(keyed: DataFrame) -> DataFrame:
    # Use inline_outer to stop Spark from copying the whole ``hits`` expression into an inferred filter.
    return with_contribution_key(
        keyed.select("*", inline_outer("hits")).drop("hits").where("metric IS NOT NULL")
    )


def _build_metric_hit(metric: Metric, compact: bool) -> Column:
    predicate, key = (
        F.expr(expr) if isinstance(expr, str) else expr
        for expr in (metric.where, metric.key)
    )
    if metric.types is not None:
        predicate = col("type").isin(*metric.types) & predicate
    key = key.cast("string")
    key_cols = (
        split_contribution_key(key, digested=True)
        if compact
        else [key.alias("contribution_key")]
    )
    return when(predicate, struct(lit(metric.name).alias("metric"), *key_cols))
