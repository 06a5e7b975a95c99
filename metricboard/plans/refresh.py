"""Incrementally refresh result tables: find pending tasks, calculate them in bulk and write the results.

Tasks are DataFrame rows rather than separate jobs, so the number of Spark jobs does not grow with the task count.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from metricboard.columns import CONTEXT_COLUMNS, RESULT_KEY_COLUMNS
from metricboard.functions.literals import as_utc, create_literal_df, timestamp_literal
from metricboard.functions.ratios import null_to_zero
from metricboard.operators.contexts import expand_contexts
from metricboard.operators.ledger import (
    EXIT_CALCULATED,
    EXIT_FAILED,
    EXIT_SKIPPED,
    ledger_key,
)
from metricboard.operators.projects import ALL_PROJECTS
from metricboard.operators.results import (
    count_failed_decimal_casts,
    parse_delete_keys,
    cast_floats_to_decimals,
    preserve_calculation_timestamp,
    find_matching_rows,
    add_calculation_timestamp,
    find_superseded_rows,
    union_results,
)
from metricboard.plans.calculation import (
    ENTRY_NAME_COL,
    ContributionProvider,
    PendingWork,
    calculate,
    group_by_scan,
)
from metricboard.plans.entry import Entry, Output, Workload
from metricboard.plans.tasks import TASK_KEY, plan_tasks
from metricboard.session import checkpoint, hint_no_broadcast, run_concurrently
from metricboard.sources.inputs import Sources
from metricboard.sources.table import Table
from metricboard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Called with (entry, metric name, attempt number). Raising an exception fails the attempt.
Precheck = Callable[[Entry, str, int], None]

_ATTEMPT_FIELDS = """
    entry_name string, metric string, attempt int, started_at timestamp_ntz, finished_at timestamp_ntz,
    error_text string
"""
_MAX_ERROR_CHARS = 2000


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    entry: Entry,
    now: datetime,
    *,
    rebuild: bool = False,
    only: DataFrame | None = None,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Calculate and write an entry's pending contexts as of ``now``, and return the outcome of each context.

    Invalid settings raise before anything is written. ``rebuild`` overwrites the table, including its schema,
    once the new rows are complete. ``only`` restricts the run to the given contexts. ``keyed`` is the
    entry's ``with_metric_keys`` output, which is aggregated instead of the source activities.
    """
    now = as_utc(now)
    workloads = [Workload(sources, entry, now).checked()]
    run = RefreshRun(
        sources, warehouse, workloads, now, rebuild=rebuild, only=only, keyed=keyed
    )
    run.execute()
    for error in run.failures.values():
        raise error
    return run.outcomes()


class RefreshRun:
    """A refresh of one or more entries. Tasks are planned against the table state at construction time.

    ``failures`` maps each (entry name, metric) that has not succeeded to its latest error.
    ``lost_decimals`` counts the failed float-to-decimal casts per entry.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        workloads: Sequence[Workload],
        now: datetime,
        *,
        due: Collection[tuple[str, str]] | None = None,
        rebuild: bool = False,
        only: DataFrame | None = None,
        keyed: DataFrame | None = None,
        credited: ContributionProvider | None = None,
    ) -> None:
        self._sources = sources
        self._warehouse = warehouse
        self._workloads = workloads
        self._now = now
        self._rebuild = rebuild
        self._narrowed = only is not None
        self._keyed = keyed
        self._credited = credited
        self._unstored: dict[str, list[DataFrame]] = {}
        self._written: list[DataFrame] = []
        self._attempts: list[dict] = []
        self.failures: dict[tuple[str, str], Exception] = {}
        self.lost_decimals: Counter[str] = Counter()

        started_at = _utc_now()
        by_table = _group_by_table(
            workload for workload in workloads if workload.metrics
        )
        results = (
            {}
            if rebuild
            else {
                name: _read_existing_results(warehouse, group)
                for name, group in by_table.items()
            }
        )
        tasks = plan_tasks(workloads, results, now, due)
        self._tasks = checkpoint(
            tasks
            if only is None
            else tasks.join(only, list(CONTEXT_COLUMNS), "left_semi")
        )
        # Safe to collect: at most three rows per entry, metric and time range, regardless of data volume.
        self._states = (
            self._tasks.groupBy("entry_name", "metric", "time_range", "state")
            .count()
            .collect()
        )
        entries_with_tasks = {row.entry_name for row in self._states}
        self._new_and_empty = {name for name in by_table if results.get(name) is None}
        self._new_and_empty -= {
            w.entry.table for w in workloads if w.entry.name in entries_with_tasks
        }
        self._judging = {
            "started_at": started_at,
            "finished_at": max(started_at, _utc_now()),
        }

    def completed(self) -> set[tuple[str, str]]:
        """Return the (entry name, metric) pairs that are due, have at least one task and have not failed."""
        return {
            (row.entry_name, row.metric)
            for row in self._states
            if row.state != "not_due"
        } - set(self.failures)

    def execute(
        self,
        metric_names: Collection[str] | None = None,
        *,
        retries: int = 0,
        precheck: Precheck | None = None,
    ) -> None:
        """Calculate pending tasks and write their results, optionally only for ``metric_names``.

        A failed metric does not block the others and is retried up to ``retries`` times.
        """
        work_items = [
            work
            for workload in self._workloads
            if (work := self._pending_work(workload, metric_names))
        ]
        for attempt in range(1, retries + 2):
            self._attempt(work_items, attempt, precheck)
            work_items = self._parts(work_items, failed=True)

    def outcomes(self) -> DataFrame:
        """Return the ``outcome``, ``rows_written`` and ``contributions_written`` of each task.

        The outcome is ``not_due``, ``skipped``, ``calculated``, ``empty`` or ``failed``.
        """
        empty_df = self._tasks.limit(0).selectExpr(*TASK_KEY, "0L AS contributions")
        write_stats = union_results([empty_df, *self._written]).groupBy(*TASK_KEY)
        write_stats = write_stats.agg(
            expr("count(*) AS n_rows"), expr("sum(contributions) AS contributions")
        )
        outcome = (
            when(col("state") != "pending", col("state"))
            .when(col("n_rows") > 0, "calculated")
            .when(
                concat_ws("\0", "entry_name", "metric").isin(
                    list(map("\0".join, self.failures))
                ),
                "failed",
            )
            .otherwise("empty")
        )
        return self._tasks.join(write_stats, list(TASK_KEY), "left").select(
            "entry_name",
            "result_table",
            *CONTEXT_COLUMNS,
            outcome.alias("outcome"),
            null_to_zero("n_rows").alias("rows_written"),
            null_to_zero("contributions").alias("contributions_written"),
        )

    def attempt_log(self, outcomes: DataFrame, run_id: int) -> DataFrame:
        """Return one log row per attempt of each task in ``outcomes``, with ``rows_written`` and ``error_text``.

        Tasks that ran together share start and end times. Skipped tasks use the times of the planning phase.
        """
        attempts = create_literal_df(
            outcomes.sparkSession, self._attempts, _ATTEMPT_FIELDS
        )
        executed_df = outcomes.where("outcome NOT IN ('not_due', 'skipped')").join(
            attempts, ["entry_name", "metric"]
        )
        planning_times = {
            name: timestamp_literal(timestamp)
            for name, timestamp in self._judging.items()
        }
        skipped_df = outcomes.where("outcome = 'skipped'").withColumns(
            {"attempt": lit(1), **planning_times}
        )
        exit_code = f"IF(error_text IS NULL, IF(rows_written > 0, {EXIT_CALCULATED}, {EXIT_SKIPPED}), {EXIT_FAILED})"
        return executed_df.unionByName(skipped_df, allowMissingColumns=True).select(
            lit(run_id).cast("bigint").alias("run_id"),
            ledger_key().alias("metric_name"),
            *("project_slug", "time_range", "attempt", "started_at", "finished_at"),
            expr(f"{exit_code} AS exit_code"),
            expr("IF(error_text IS NULL, rows_written, 0) AS rows_written"),
            "error_text",
        )

    def _pending_work(
        self, workload: Workload, metric_names: Collection[str] | None
    ) -> PendingWork | None:
        entry = workload.entry
        pending_metrics = set()
        counts = Counter()
        for entry_name, metric, time_range, state, n_tasks in self._states:
            if entry_name == entry.name and (
                metric_names is None or metric in metric_names
            ):
                counts[time_range, state] += n_tasks
                if state == "pending":
                    pending_metrics.add(metric)
        tasks = self._tasks.where("state = 'pending'").where(
            col("entry_name") == entry.name
        )
        tasks = tasks.where(col("metric").isin(sorted(pending_metrics))).select(
            *TASK_KEY
        )
        if not pending_metrics:
            # A new table must be created with its schema even when there are no projects to calculate.
            needs_table = entry.table in self._new_and_empty and not workload.problems
            return (
                PendingWork(entry, tasks, list(workload.metrics.values()), periods=[])
                if needs_table
                else None
            )
        periods = [
            period
            for period in workload.periods
            if counts[period.time_range, "pending"]
        ]
        longest_range = max(
            periods, key=lambda period: period.date_to - period.date_from
        ).time_range
        return PendingWork(
            entry,
            tasks,
            metrics=[workload.metrics[name] for name in sorted(pending_metrics)],
            periods=periods,
            spans_all_projects=entry.projects == ALL_PROJECTS and not self._narrowed,
            is_sparse=self._narrowed
            or counts[longest_range, "pending"] < counts[longest_range, "skipped"],
            has_gaps=any(counts[period.time_range, "skipped"] for period in periods),
        )

    def _attempt(
        self, work_items: Sequence[PendingWork], attempt: int, precheck: Precheck | None
    ) -> None:
        started_at = _utc_now()
        self._unstored = {work.entry.name: [] for work in work_items}
        for pair in _entry_metric_pairs(work_items):
            self.failures.pop(pair, None)
        for work in _split_by_metric(work_items) if precheck else ():
            with self._noting_failure([work]):
                precheck(work.entry, work.metrics[0].name, attempt)
        run_concurrently(
            self._sources.spark,
            self._calculate,
            group_by_scan(self._parts(work_items, failed=False)),
        )
        run_concurrently(
            self._sources.spark, self._store, _group_by_table(work_items).values()
        )

        timing = {
            "attempt": attempt,
            "started_at": started_at,
            "finished_at": max(started_at, _utc_now()),
        }
        for entry_name, metric in _entry_metric_pairs(work_items):
            error = self.failures.get((entry_name, metric))
            error_text = (
                None
                if error is None
                else f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS]
            )
            self._attempts.append(
                {
                    "entry_name": entry_name,
                    "metric": metric,
                    **timing,
                    "error_text": error_text,
                }
            )

    def _parts(
        self, work_items: Iterable[PendingWork], *, failed: bool
    ) -> list[PendingWork]:
        """Filter each work item to its failed metrics, or to the remaining ones if ``failed`` is False."""
        filtered = []
        for work in work_items:
            metrics = [
                metric
                for metric in work.metrics
                if ((work.entry.name, metric.name) in self.failures) == failed
            ]
            filtered += [work.narrowed(metrics)] if metrics else []
        return filtered

    def _calculate(self, group: Sequence[PendingWork]) -> None:
        """Calculate and stage each entry's results. If a shared scan fails, fall back to one scan per metric."""
        try:
            df = calculate(self._sources, group, self._keyed, self._credited)
        except Exception as error:
            if len(_entry_metric_pairs(group)) == 1:
                self._fail(group, error)
            else:
                run_concurrently(
                    self._sources.spark,
                    self._calculate,
                    [[work] for work in _split_by_metric(group)],
                )
        else:
            for work in group:
                self._unstored[work.entry.name].append(
                    df.where(col(ENTRY_NAME_COL) == work.entry.name).drop(
                        ENTRY_NAME_COL
                    )
                )

    def _store(self, work_items: Sequence[PendingWork]) -> None:
        """Write the results of one table's entries sequentially. A rebuild is a single all-or-nothing write."""
        if not self._rebuild:
            for work in self._parts(work_items, failed=False):
                with self._noting_failure([work]):
                    _store_rows(
                        work.entry.table_in(self._warehouse),
                        work,
                        self._storable(work.entry),
                        self._now,
                    )
                    self._note_written(work.entry)
            return
        with self._noting_failure(self._parts(work_items, failed=False)):
            if self._parts(work_items, failed=True):
                raise RuntimeError(
                    f"another metric of {work_items[0].entry.table} failed during its rebuild"
                )
            work_items[0].entry.table_in(self._warehouse).overwrite(
                self._rebuilt(work_items)
            )
            for work in work_items:
                self._note_written(work.entry)

    def _rebuilt(self, work_items: Sequence[PendingWork]) -> DataFrame:
        """Union the results of one table's entries. Later entries take precedence for overlapping contexts."""
        df = self._storable(work_items[0].entry)
        for work in work_items[1:]:
            df = df.join(work.tasks, list(CONTEXT_COLUMNS), "left_anti").unionByName(
                self._storable(work.entry)
            )
        return df

    def _storable(self, entry: Entry) -> DataFrame:
        df = add_calculation_timestamp(
            union_results(self._unstored[entry.name]), self._now
        )
        return cast_floats_to_decimals(df, entry.decimals) if entry.decimals else df

    def _note_written(self, entry: Entry) -> None:
        df = union_results(self._unstored[entry.name])
        count_expr = "0L" if entry.output is Output.SQL else "contributions"
        entry_name_col = lit(entry.name).alias("entry_name")
        self._written.append(
            df.select(
                entry_name_col, *CONTEXT_COLUMNS, expr(f"{count_expr} AS contributions")
            )
        )
        if entry.decimals and (
            n_failed_casts := count_failed_decimal_casts(df, entry.decimals)
        ):
            self.lost_decimals[entry.name] += n_failed_casts
            log.warning(
                "entry %s: %d values could not be stored as decimals and are null",
                entry.name,
                n_failed_casts,
            )
        log.info("entry %s: %s is up to date", entry.name, entry.table)

    @contextmanager
    def _noting_failure(self, work_items: Sequence[PendingWork]) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._fail(work_items, error)

    def _fail(self, work_items: Sequence[PendingWork], error: Exception) -> None:
        for entry_name, metric in _entry_metric_pairs(work_items):
            log.error("entry %s, metric %s failed: %s", entry_name, metric, error)
            self.failures[entry_name, metric] = error


def _utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def _entry_metric_pairs(work_items: Iterable[PendingWork]) -> list[tuple[str, str]]:
    return [
        (work.entry.name, metric.name) for work in work_items for metric in work.metrics
    ]


def _split_by_metric(work_items: Iterable[PendingWork]) -> list[PendingWork]:
    return [work.narrowed([metric]) for work in work_items for metric in work.metrics]


def _group_by_table[Item: (Workload, PendingWork)](
    items: Iterable[Item],
) -> dict[str, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[item.entry.table].append(item)
    return groups


def _read_existing_results(
    warehouse: Warehouse, workloads: Sequence[Workload]
) -> DataFrame | None:
    """Read the rows needed to identify a table's pending tasks, or return None if the table does not exist."""
    table = workloads[0].entry.table_in(warehouse)
    incremental = [w for w in workloads if not w.entry.ignores_stored_rows]
    if any(w.entry.projects == ALL_PROJECTS for w in incremental) or not table.exists():
        return table.read_for_update()
    context_dfs = (
        expand_contexts(w.metrics if w in incremental else (), w.projects, w.periods)
        for w in workloads
    )
    return table.read_for_update(near=union_results(context_dfs))


def _store_rows(
    table: Table, work: PendingWork, new_df: DataFrame, now: datetime
) -> None:
    """Insert new rows and delete those they replace in a single write, so old rows are never removed first."""
    entry = work.entry
    contexts = hint_no_broadcast(work.tasks)
    if entry.lacks_tenant:
        # The leaderboards are empty due to a missing tenant setting, not a lack of activity, so keep existing rows.
        contexts = contexts.limit(0)
    spans_all_partitions = entry.per_project and work.spans_all_projects
    can_prune = not entry.delete_keys or {"time_range", "project_slug"} <= set(
        parse_delete_keys(entry.delete_keys)
    )
    existing_df = table.read_for_update(
        near=work.tasks if can_prune and not spans_all_partitions else None
    )
    if existing_df is None:
        table.overwrite(new_df)
        return
    delete_dfs, key_cols = [], RESULT_KEY_COLUMNS
    if not entry.merge:
        # Rows from the same calculation of a context are kept or deleted together, so deduplicate to one key each.
        key_cols = (*CONTEXT_COLUMNS, "last_calculated_at")
        existing_df = existing_df.select(*key_cols).distinct()
    if entry.delete_keys:
        delete_dfs.append(find_matching_rows(existing_df, contexts, entry.delete_keys))
    elif entry.merge:
        new_df = checkpoint(preserve_calculation_timestamp(new_df, existing_df))
        delete_dfs.append(new_df)
    replaces_contexts = not delete_dfs
    if entry.cleanup:
        delete_dfs.append(
            find_superseded_rows(existing_df, contexts, now, with_own=replaces_contexts)
        )
    elif replaces_contexts:
        delete_dfs.append(find_matching_rows(existing_df, contexts))
    table.update(
        insert=new_df,
        delete=union_results(df.select(*key_cols) for df in delete_dfs),
        delete_by=key_cols,
    )
