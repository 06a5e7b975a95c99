"""Scheduled sync: refresh each entry's due metrics, then record them in the ledger.

The ledger is written after the results, and stored contexts are not recalculated. Rerunning the same
command therefore resumes after any failure, using only the result tables and the ledger as state.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from metricboard.errors import SettingError, SyncError
from metricboard.functions.literals import as_utc, create_literal_df, timestamp_literal
from metricboard.operators.calendar import KNOWN_RANGES, parse_range_codes
from metricboard.operators.ledger import TASK_KEY_COLUMNS, ledger_key
from metricboard.operators.projects import ProjectResolver
from metricboard.operators.results import union_results
from metricboard.plans.calculation import ContributionHistory, ContributionProvider
from metricboard.plans.entry import Entry, ConfigProblem, Workload
from metricboard.plans.refresh import Precheck, RefreshRun
from metricboard.plans.tasks import TASK_KEY, count_tasks, due_metrics, plan_tasks
from metricboard.session import checkpoint, run_concurrently
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Result of a sync: configuration problems, plus per-task ``outcomes`` or dry-run task counts in ``sizes``.

    ``lost_decimals`` counts the failed float-to-decimal casts per entry.
    """

    problems: list[ConfigProblem]
    outcomes: DataFrame | None = None
    sizes: DataFrame | None = None
    lost_decimals: Mapping[str, int] = field(default_factory=dict)


def sync(
    sources: Sources,
    warehouse: Warehouse,
    entries: Sequence[Entry],
    now: datetime,
    *,
    projects: str | None = None,
    time_ranges: str | None = None,
    dry_run: bool = False,
    rebuild: bool = False,
    metrics_per_pass: int | None = None,
    retries: int = 0,
    precheck: Precheck | None = None,
    run_id: int | None = None,
    credited: ContributionProvider | None = None,
) -> SyncReport:
    """Sync ``entries`` as of ``now``. Invalid entry settings are reported and the remaining work still runs.

    ``projects`` and ``time_ranges`` override the settings of every entry. ``dry_run`` counts tasks without
    writing. ``rebuild`` overwrites the entries' tables whether or not they are due, skipping any table with a
    misconfigured entry. ``metrics_per_pass`` writes and records metrics in batches of that size, ordered by name,
    which costs more scans but loses less work if the run is interrupted.

    A failed metric is retried up to ``retries`` times. If it still fails, the others are written and recorded
    before ``SyncError`` is raised. ``precheck`` can fail an attempt before its scan, e.g. when upstream data is
    late. Every attempt is appended to ``task_log`` under ``run_id`` (default: current epoch time in microseconds).

    ``credited`` provides precomputed contributions for the sources as of ``now``, as used by ``replay_syncs``.
    """
    now = as_utc(now)
    if metrics_per_pass is not None and (rebuild or metrics_per_pass < 1):
        raise SettingError(
            "metrics_per_pass must be positive, and a rebuild takes a single pass"
        )
    if retries < 0:
        raise SettingError("retries cannot be negative")
    run_id = time.time_ns() // 1000 if run_id is None else run_id
    workloads = resolve_entries(sources, entries, now, projects, time_ranges)
    ledger = warehouse.ledger()
    if rebuild:
        _validate_rebuilds(workloads)
    problems = [problem for workload in workloads for problem in workload.problems]
    if dry_run:
        results = {
            w.entry.table: _read_without_recovery(w.entry.table_in(warehouse))
            for w in workloads
            if w.metrics
        }
        task_counts = (
            count_planned_tasks(workloads, {}, None, now)
            if rebuild
            else count_planned_tasks(
                workloads, results, _read_without_recovery(ledger), now
            )
        )
        return SyncReport(problems, sizes=task_counts)

    due = due_metrics(workloads, None if rebuild else ledger.read_for_update(), now)
    run = RefreshRun(
        sources, warehouse, workloads, now, due=due, rebuild=rebuild, credited=credited
    )
    metric_names = sorted({metric for _, metric in due})
    for batch in batched(metric_names, metrics_per_pass or len(metric_names) or 1):
        run.execute(batch, retries=retries, precheck=precheck)
        _update_ledger(ledger, entries, run, batch, now)
    outcomes = checkpoint(run.outcomes())
    logs = {
        outcome_log(warehouse): outcomes.withColumn(
            "synced_at", timestamp_literal(now)
        ),
        task_log(warehouse): run.attempt_log(outcomes, run_id),
    }
    run_concurrently(sources.spark, lambda table: table.append(logs[table]), logs)
    if run.failures:
        failed = sorted(run.failures)
        metric_names = ", ".join(
            f"{metric} of {entry_name}" for entry_name, metric in failed
        )
        raise SyncError(f"these metrics failed: {metric_names}") from run.failures[
            failed[0]
        ]
    return SyncReport(problems, outcomes=outcomes, lost_decimals=run.lost_decimals)


def count_planned_tasks(
    workloads: Sequence[Workload],
    results: Mapping[str, DataFrame | None],
    ledger: DataFrame | None,
    now: datetime,
) -> DataFrame:
    """Count each entry's total, due and pending tasks for a sync against the given results and ledger."""
    return count_tasks(
        workloads,
        plan_tasks(workloads, results, now, due_metrics(workloads, ledger, now)),
    )


def replay_syncs(
    sources: Sources,
    warehouse: Warehouse,
    entries: Sequence[Entry],
    run_times: Iterable[datetime],
) -> None:
    """Backfill past scheduled syncs, each using a point-in-time view of the activities.

    Run times with no due metrics are skipped. Runs covering all projects and the full history share one scan.
    """
    run_times = sorted(map(as_utc, run_times))
    history = (
        ContributionHistory(sources.as_of(run_times[-1]))
        if len(run_times) > 1
        else None
    )
    for run_time in run_times:
        snapshot = sources.as_of(run_time)
        if due_metrics(
            resolve_entries(snapshot, entries, run_time),
            warehouse.ledger().read_for_update(),
            run_time,
        ):
            sync(
                snapshot,
                warehouse,
                entries,
                run_time,
                credited=history and partial(history.as_of, run_time),
            )


def outcome_log(warehouse: Warehouse) -> Table:
    """Return the table where each sync appends its task outcomes, with its logical run time as ``synced_at``."""
    return warehouse.table("sync_outcomes", TableLayout(key=("synced_at", *TASK_KEY)))


def task_log(warehouse: Warehouse) -> Table:
    """Return the table where each sync appends its attempts. It can also serve as the ``task_runs`` input table."""
    return warehouse.table("task_runs", TableLayout(key=(*TASK_KEY_COLUMNS, "attempt")))


def resolve_entries(
    sources: Sources,
    entries: Sequence[Entry],
    now: datetime,
    projects: str | None = None,
    time_ranges: str | None = None,
) -> list[Workload]:
    """Resolve each entry to a workload as of ``now``. Log configuration problems and raise on an invalid override."""
    if len({entry.name for entry in entries}) != len(entries) or not entries:
        raise SettingError("give one or more entries, each with a name of its own")
    resolver = ProjectResolver(sources, now)
    if projects:
        resolver.select(projects)
        entries = [replace(entry, projects=projects) for entry in entries]
    if time_ranges:
        if not set(parse_range_codes(time_ranges)) <= set(KNOWN_RANGES):
            raise SettingError(f"unknown time range in {time_ranges!r}")
        entries = [replace(entry, time_ranges=time_ranges) for entry in entries]
    workloads = [Workload(sources, entry, now, resolver) for entry in entries]
    _log_problems(problem for workload in workloads for problem in workload.problems)
    return workloads


def selected_projects(
    sources: Sources,
    entries: Sequence[Entry],
    now: datetime,
    *,
    projects: str | None = None,
) -> tuple[DataFrame, list[ConfigProblem]]:
    """Return the selected (``entry_name``, ``project_slug``) rows and a problem for each invalid selector."""
    resolver = ProjectResolver(sources, now)
    problems = []
    selections = [
        create_literal_df(sources.spark, [], "entry_name string, project_slug string")
    ]
    for entry in entries:
        try:
            selections.append(
                resolver.select(projects or entry.projects).withColumn(
                    "entry_name", lit(entry.name)
                )
            )
        except SettingError as error:
            problems.append(ConfigProblem(entry.name, "projects", str(error)))
    _log_problems(problems)
    return union_results(selections), problems


def _validate_rebuilds(workloads: Sequence[Workload]) -> None:
    """Reject the rebuild of any table with a misconfigured entry, whose rows would be dropped but not recalculated."""
    invalid_by_table = {
        workload.entry.table: workload.entry.name
        for workload in workloads
        if workload.problems
    }
    for workload in workloads:
        if workload.entry.table in invalid_by_table:
            workload.refuse(
                "table",
                f"not rebuilt while entry {invalid_by_table[workload.entry.table]} has an unusable setting",
            )
            _log_problems(workload.problems[-1:])


def _read_without_recovery(table: Table) -> DataFrame | None:
    """Read a table without rolling back an incomplete write. Return None if it does not exist."""
    return table.read() if table.exists() else None


def _log_problems(problems: Iterable[ConfigProblem]) -> None:
    for problem in problems:
        log.warning("%s", problem)


def _update_ledger(
    ledger: Table,
    entries: Sequence[Entry],
    run: RefreshRun,
    metrics: Collection[str],
    now: datetime,
) -> None:
    """Upsert ledger rows for the due metrics whose tasks all succeeded or were skipped."""
    completed = run.completed()
    records = (
        {"entry_name": entry.name, "result_table": entry.table, "metric": metric}
        for entry in entries
        for metric in metrics
        if (entry.name, metric) in completed
    )
    df = create_literal_df(
        ledger.spark, records, "entry_name string, result_table string, metric string"
    )
    ledger.upsert(
        df.select(
            ledger_key().alias("metric_name"),
            timestamp_literal(now).alias("last_synced_at"),
        )
    )
