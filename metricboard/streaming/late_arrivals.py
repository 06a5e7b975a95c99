"""Hourly counts of late-arriving changes that affect already reported periods."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date, trunc

from metricboard.functions.dates import hour_start
from metricboard.operators.changes import is_valid_change
from metricboard.operators.facts import join_projects
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import Warehouse
from metricboard.streaming.runner import run_available_now

_TABLE = "late_arrivals"
_LAYOUT = TableLayout(
    ("hour_start", "project_slug"),
    ("day",),
    derived={"day": lambda: to_date("hour_start")},
)


def late_arrivals(warehouse: Warehouse) -> Table:
    """Return the table that stores ``late_change_counts`` by hour and project."""
    return warehouse.table(_TABLE, _LAYOUT)


def late_change_counts(changes: DataFrame) -> DataFrame:
    """Count valid changes, deletions and late changes per hour and segment.

    A change is late for a calendar unit if ``ts`` precedes the week, month, quarter or year of ``changed_at``.

    ``changes`` may be a streaming or batch DataFrame. Duplicates can arrive arbitrarily late, so a stream keeps
    every ``change_id`` in state. Partial aggregation in each task prevents skew from high-volume segments.
    """
    valid_changes = changes.where(is_valid_change()).select(
        "change_id", "changed_at", "ts", "deleted_at", "segment_id"
    )
    return (
        valid_changes.dropDuplicates(["change_id"])
        .groupBy(hour_start("changed_at").alias("hour_start"), "segment_id")
        .agg(
            count("*").alias("n_changes"),
            count("deleted_at").alias("n_deletions"),
            *(
                count_if(to_date("ts") < trunc("changed_at", unit)).alias(
                    f"n_past_{unit}"
                )
                for unit in ("week", "month", "quarter", "year")
            ),
        )
    )


def aggregate_by_project(counts: DataFrame, subprojects: DataFrame) -> DataFrame:
    """Sum ``late_change_counts`` by hour and project. Unmatched segments are grouped under a null project."""
    sums = (
        F.sum(column).alias(column)
        for column in counts.columns
        if column.startswith("n_")
    )
    return (
        join_projects(counts, subprojects, "left")
        .groupBy("hour_start", "project_slug")
        .agg(*sums)
    )


def update_late_arrivals(
    sources: Sources, warehouse: Warehouse, *, files_per_batch: int | None = None
) -> None:
    """Process new changes and overwrite the counts for the affected hours.

    The streaming query has no joins. Projects are joined to its output, which has one row per hour and segment.
    """
    project_table = late_arrivals(warehouse)
    segment_table = warehouse.table(
        f"{_TABLE}_by_segment", replace(_LAYOUT, key=("hour_start", "segment_id"))
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        segment_table.upsert(batch)
        affected_hours = checkpoint(batch.select("hour_start").distinct())
        counts = aggregate_by_project(
            segment_table.read(near=affected_hours).join(
                affected_hours, "hour_start", "left_semi"
            ),
            sources.subprojects,
        )
        stored_counts = project_table.read_for_update(near=affected_hours)
        stale_counts = (
            None
            if stored_counts is None
            else stored_counts.join(affected_hours, "hour_start", "left_semi")
        )
        project_table.update(insert=checkpoint(counts), delete=stale_counts)

    changes = sources.stream("activity_changes", files_per_batch=files_per_batch)
    run_available_now(
        late_change_counts(changes),
        process_batch,
        warehouse,
        _TABLE,
        mode="update",
        stateful=True,
    )
