"""Task planning: one row per entry and context, with a state indicating whether it needs to be calculated."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, inline, lit

from metricboard.columns import CONTEXT_COLUMNS
from metricboard.functions.literals import struct_array_literal, create_literal_df
from metricboard.operators.calendar import PERIOD_FIELDS
from metricboard.operators.contexts import with_calculation_reason
from metricboard.operators.ledger import metric_freshness
from metricboard.operators.results import union_results
from metricboard.plans.entry import Workload

TASK_KEY = ("entry_name", *CONTEXT_COLUMNS)

_TASK_SPEC_FIELDS = f"entry_name string, result_table string, metric string, {PERIOD_FIELDS}, due boolean, forced boolean"


def due_metrics(
    workloads: Sequence[Workload], ledger: DataFrame | None, now: datetime
) -> set[tuple[str, str]]:
    """Return the (entry name, metric) pairs due for a sync. ``ledger`` is None if it does not exist."""
    settings = (
        {
            "entry_name": workload.entry.name,
            "result_table": workload.entry.table,
            "metrics": list(workload.metrics),
            "max_frequency": workload.entry.max_frequency,
        }
        for workload in workloads
    )
    schema = "entry_name string, result_table string, metrics array<string>, max_frequency string"
    freshness = metric_freshness(
        create_literal_df(workloads[0].spark, settings, schema), ledger, now
    )
    return {(row.entry_name, row.metric) for row in freshness.collect() if row.due}


def plan_tasks(
    workloads: Sequence[Workload],
    results: Mapping[str, DataFrame | None],
    now: datetime,
    due: Collection[tuple[str, str]] | None = None,
) -> DataFrame:
    """Return every task with its ``result_table`` and ``state`` (``not_due``, ``skipped`` or ``pending``).

    ``results`` maps table names to existing rows. ``due`` comes from ``due_metrics``; by default all metrics are due.
    """
    specs_by_projects = defaultdict(list)
    existing_by_table = {}
    for workload in workloads:
        entry, forced = workload.entry, workload.entry.ignores_stored_rows
        if not forced and results.get(entry.table) is not None:
            existing_by_table[entry.table] = results[entry.table]
        base_spec = {
            "entry_name": entry.name,
            "result_table": entry.table,
            "forced": forced,
        }
        specs_by_projects[workload.projects] += [
            {
                **base_spec,
                "metric": metric,
                **asdict(period),
                "due": due is None or (entry.name, metric) in due,
            }
            for metric in workload.metrics
            for period in workload.periods
        ]
    tasks = union_results(
        projects.select(
            "project_slug", inline(struct_array_literal(specs, _TASK_SPEC_FIELDS))
        )
        for projects, specs in specs_by_projects.items()
    )
    existing_dfs = [
        df.select(
            lit(name).alias("result_table"), *CONTEXT_COLUMNS, "last_calculated_at"
        )
        for name, df in existing_by_table.items()
    ]
    tasks_with_reason = with_calculation_reason(
        tasks,
        union_results(existing_dfs) if existing_dfs else None,
        now,
        within=["result_table"],
    )
    state_expr = "CASE WHEN NOT due THEN 'not_due' WHEN forced OR reason IS NOT NULL THEN 'pending' ELSE 'skipped' END"
    return tasks_with_reason.selectExpr(
        "entry_name", "result_table", *CONTEXT_COLUMNS, f"{state_expr} AS state"
    )


def count_tasks(workloads: Sequence[Workload], tasks: DataFrame) -> DataFrame:
    """Count the metrics, projects, time ranges and tasks (total, due and pending) for each entry."""
    entry_counts = (
        {
            "entry_name": workload.entry.name,
            "n_metrics": len(workload.metrics),
            "n_ranges": len(workload.periods),
        }
        for workload in workloads
    )
    names_by_projects = defaultdict(list)
    for workload in workloads:
        names_by_projects[workload.projects].append(workload.entry.name)
    selections = union_results(
        projects.select(explode(lit(names)).alias("entry_name"))
        for projects, names in names_by_projects.items()
    )
    task_counts = tasks.groupBy("entry_name").agg(
        expr("count(*) AS n_tasks"),
        expr("count_if(state != 'not_due') AS n_due"),
        expr("count_if(state = 'pending') AS n_pending"),
    )
    return (
        create_literal_df(
            tasks.sparkSession,
            entry_counts,
            "entry_name string, n_metrics bigint, n_ranges bigint",
        )
        .join(
            selections.groupBy("entry_name").agg(expr("count(*) AS n_projects")),
            "entry_name",
            "left",
        )
        .join(task_counts, "entry_name", "left")
        .select(
            "entry_name",
            "n_metrics",
            "n_projects",
            "n_ranges",
            "n_tasks",
            "n_due",
            "n_pending",
        )
        .fillna(0)
    )
