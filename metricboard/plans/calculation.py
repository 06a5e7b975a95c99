"""Calculate pending tasks, sharing one fact table scan among tasks with the same audience."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, when

from metricboard.columns import CONTEXT_COLUMNS, IDENTITY_COLUMNS, SCOPE_COLUMNS
from metricboard.metrics import STANDARD_METRICS, Metric
from metricboard.operators.boards import (
    with_leaderboard_columns,
    contribution_totals,
    contributor_counts,
    rank_tally,
)
from metricboard.operators.calendar import ALL_TIME, Period
from metricboard.operators.compact import (
    assign_member_surrogate_keys,
    with_contribution_key,
)
from metricboard.operators.counting import LeaderboardCounts, aggregate_by_period
from metricboard.operators.facts import (
    Audience,
    contributions,
    attribute_activities,
    attribute_activities_for_contexts,
    with_metric_keys,
)
from metricboard.operators.filters import filter_bots, drop_soft_deleted
from metricboard.operators.ranking import max_rank_for_page, paginate
from metricboard.operators.results import union_results
from metricboard.plans.entry import Entry, Output
from metricboard.plans.sql_metric import SqlMetric, run_sql_metric
from metricboard.session import checkpoint, hint_no_broadcast, with_known_size
from metricboard.sources.inputs import Sources, activities_as_of

ENTRY_NAME_COL = "_entry_name"

# Given metrics and an audience, returns compact contributions for all projects and the members with surrogate keys.
ContributionProvider = Callable[
    [Sequence[Metric], Audience], tuple[DataFrame, DataFrame]
]


@dataclass(frozen=True, eq=False)
class PendingWork:
    """One entry's pending ``tasks``, and the metrics and periods they cover.

    If ``spans_all_projects`` is false or ``is_sparse`` is true, most activities belong to no pending task,
    so it is cheaper to filter them out before the member join. ``has_gaps`` means that some boards for
    these periods are already stored.
    """

    entry: Entry
    tasks: DataFrame
    metrics: Sequence[Metric | SqlMetric]
    periods: Sequence[Period]
    spans_all_projects: bool = False
    is_sparse: bool = False
    has_gaps: bool = False

    def narrowed(self, metrics: Sequence[Metric | SqlMetric]) -> PendingWork:
        """Return this work restricted to a subset of its metrics."""
        if len(metrics) == len(self.metrics):
            return self
        tasks = self.tasks.where(
            col("metric").isin([metric.name for metric in metrics])
        )
        return replace(self, tasks=tasks, metrics=metrics)


class ContributionHistory:
    """Cache of contributions with creation and deletion timestamps, for point-in-time runs over the same sources.

    An activity's key, project and member do not depend on the as-of time, so they are computed once, on first
    use. This only holds for standard metrics: custom metrics may reference ``deleted_at``.
    """

    _COLUMNS = (
        *SCOPE_COLUMNS,
        *IDENTITY_COLUMNS,
        "id",
        "ts",
        "key_is_id",
        "shared_key",
        "created_at",
        "deleted_at",
    )

    def __init__(self, sources: Sources) -> None:
        self._sources = sources
        self._lock = threading.Lock()
        self._numbered: Sources | None = None
        self._kept: dict[tuple[frozenset[Metric], Audience], DataFrame] = {}

    def as_of(
        self, as_of_time: datetime, metrics: Sequence[Metric], audience: Audience
    ) -> tuple[DataFrame, DataFrame]:
        """Return the compact contributions visible at ``as_of_time`` and the members with surrogate keys."""
        with self._lock:
            self._numbered = self._numbered or assign_member_surrogate_keys(
                self._sources
            )
            df = self._covering(metrics, audience)
        df = df.where(col("metric").isin([metric.name for metric in metrics]))
        return (
            with_contribution_key(drop_soft_deleted(activities_as_of(df, as_of_time))),
            self._numbered.members,
        )

    def _covering(self, metrics: Sequence[Metric], audience: Audience) -> DataFrame:
        for (cached_metrics, cached_audience), df in self._kept.items():
            if cached_audience == audience and cached_metrics.issuperset(metrics):
                return df
        df = contributions(
            self._numbered, metrics, audience, keep_deleted=True, compact=True
        )
        # The id is only needed when it serves as the contribution key.
        df = df.withColumn("id", when(col("key_is_id"), col("id"))).select(
            *self._COLUMNS
        )
        return self._kept.setdefault(
            (frozenset(metrics), audience), with_known_size(df)
        )


def group_by_scan(work_items: Iterable[PendingWork]) -> list[list[PendingWork]]:
    """Group the work items that can be calculated together. Entries with custom metrics never share a scan."""
    groups = defaultdict(list)
    for work in work_items:
        entry = work.entry
        all_standard = all(metric in STANDARD_METRICS for metric in work.metrics)
        groups[
            (entry.output, entry.tenant_id, entry.bots) if all_standard else entry.name
        ].append(work)
    return list(groups.values())


def calculate(
    sources: Sources,
    group: Sequence[PendingWork],
    keyed: DataFrame | None = None,
    credited: ContributionProvider | None = None,
) -> DataFrame:
    """Calculate and checkpoint one group from ``group_by_scan``, with each row's entry name in ``ENTRY_NAME_COL``.

    ``keyed`` is the precomputed output of ``with_metric_keys`` for the source activities. ``credited`` avoids
    scanning and joining the activities when the group covers all projects and all time.
    """
    if group[0].entry.output is Output.SQL:
        return checkpoint(
            union_results(_calculate_sql_metric_rows(sources, work) for work in group)
        )
    return checkpoint(
        _calculate_board_rows(sources, group, keyed, credited).withColumnRenamed(
            "entry_name", ENTRY_NAME_COL
        )
    )


def _calculate_board_rows(
    sources: Sources,
    group: Sequence[PendingWork],
    keyed: DataFrame | None,
    credited: ContributionProvider | None,
) -> DataFrame:
    """Aggregate once for all of the group's metrics and periods, then paginate the result per task."""
    metrics = list(dict.fromkeys(metric for work in group for metric in work.metrics))
    periods = sorted({period for work in group for period in work.periods})
    max_ranks = [
        max_rank_for_page(work.entry.limit, work.entry.offset) for work in group
    ]
    max_rank = None if None in max_ranks else max(max_ranks)
    tasks = union_results(map(_with_page_columns, group))

    first_entry = group[0].entry
    audience = Audience(first_entry.tenant_id, first_entry.bots)
    is_sparse = all(work.is_sparse for work in group)
    spans_all_projects = any(work.spans_all_projects for work in group)
    needs_full_scan = (
        spans_all_projects
        and not is_sparse
        and any(period.time_range == ALL_TIME for period in periods)
    )
    if (
        credited
        and needs_full_scan
        and all(metric in STANDARD_METRICS for metric in metrics)
    ):
        facts, members = credited(metrics, audience)
    else:
        keyed = (
            with_metric_keys(sources.activities, metrics, audience, compact=True)
            if keyed is None
            else keyed
        )
        sources = assign_member_surrogate_keys(sources)
        members = sources.members
        if is_sparse:
            facts = attribute_activities_for_contexts(keyed, sources, audience, tasks)
        else:
            projects = (
                None if spans_all_projects else tasks.select("project_slug").distinct()
            )
            facts = attribute_activities(keyed, sources, audience, projects=projects)
    tasks = hint_no_broadcast(tasks)
    if first_entry.output is Output.LEADERBOARD:
        counts = _filter_requested_boards(aggregate_by_period(facts, periods), group)
        result_df = with_leaderboard_columns(
            rank_tally(counts, depth=max_rank, contexts=tasks), members
        )
    elif first_entry.output is Output.COUNTS:
        result_df = contributor_counts(facts, members, periods, depth=max_rank).join(
            tasks, list(CONTEXT_COLUMNS)
        )
    else:
        result_df = contribution_totals(facts, periods, tasks)
    return paginate(result_df, col("row_limit"), col("row_offset")).drop(
        "row_limit", "row_offset"
    )


def _filter_requested_boards(
    counts: LeaderboardCounts, group: Sequence[PendingWork]
) -> LeaderboardCounts:
    """Before ranking, drop the boards that combine one entry's metric with another entry's period or project.

    A single entry has no such combinations, but some of its boards may already be stored.
    """
    if len(group) == 1:
        return (
            _filter_pending_ranges(counts, group[0].tasks)
            if group[0].has_gaps
            else counts
        )
    requested_for_all_projects = _matches_any_work(
        work for work in group if work.spans_all_projects
    )
    requested_df = counts.rows.where(requested_for_all_projects)
    if project_scoped_work := [work for work in group if not work.spans_all_projects]:
        contexts = with_known_size(
            union_results(work.tasks for work in project_scoped_work)
            .select(*CONTEXT_COLUMNS)
            .distinct()
        )
        candidates_df = counts.rows.where(
            _matches_any_work(project_scoped_work) & ~requested_for_all_projects
        )
        requested_df = requested_df.unionByName(
            candidates_df.join(contexts, list(CONTEXT_COLUMNS), "left_semi")
        )
    return replace(counts, rows=requested_df)


def _filter_pending_ranges(
    counts: LeaderboardCounts, tasks: DataFrame
) -> LeaderboardCounts:
    """Filter to each project's pending ranges. One empty board keeps a range pending even if all others are stored."""
    pending_ranges = with_known_size(
        tasks.groupBy(*SCOPE_COLUMNS).agg(collect_set("time_range").alias("_pending"))
    )
    pending_df = counts.rows.join(pending_ranges, list(SCOPE_COLUMNS)).where(
        "array_contains(_pending, time_range)"
    )
    return replace(counts, rows=pending_df.select(*counts.rows.columns))


def _matches_any_work(work_items: Iterable[PendingWork]) -> Column:
    """Build a predicate that is true when any work item includes both the row's metric and its period."""
    predicate = lit(False)
    for work in work_items:
        in_periods = lit(False)
        for period in work.periods:
            dates_match = expr(
                f"date_from = DATE '{period.date_from}' AND date_to = DATE '{period.date_to}'"
            )
            in_periods |= dates_match & (col("time_range") == period.time_range)
        predicate |= in_periods & col("metric").isin(
            [metric.name for metric in work.metrics]
        )
    return predicate


def _with_page_columns(work: PendingWork) -> DataFrame:
    page_cols = {
        "row_limit": lit(work.entry.limit).cast("bigint"),
        "row_offset": lit(work.entry.offset),
    }
    return work.tasks.withColumns(page_cols)


def _calculate_sql_metric_rows(sources: Sources, work: PendingWork) -> DataFrame:
    entry = work.entry
    tenant_params = {} if entry.tenant_id is None else {"tenant_id": entry.tenant_id}
    parameters = {"bots": entry.bots.value, **entry.parameters, **tenant_params}
    options = {
        name: getattr(entry, name)
        for name in ("all_contexts", "limit", "offset", "guess_types")
    }
    if any("counted_members" in metric.sql.lower() for metric in work.metrics):
        sources = sources.replace(
            counted_members=filter_bots(sources.members, entry.bots)
        )
    results = []
    for metric in work.metrics:
        contexts = work.tasks.where(col("metric") == metric.name)
        results.append(run_sql_metric(sources, metric, contexts, parameters, **options))
    return union_results(results).withColumn(ENTRY_NAME_COL, lit(entry.name))
