"""Ingestion jobs: load the fact table, apply incremental changes, and derive the contribution table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricboard.columns import IDENTITY_COLUMNS, SCOPE_COLUMNS
from metricboard.metrics import Metric
from metricboard.operators.changes import (
    get_invalid_changes,
    upsert_activities,
    get_latest_changes,
)
from metricboard.operators.facts import Audience, contributions
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import CHANGE_LAYOUT, CONTRIBUTION_LAYOUT, Warehouse


def load_activities(sources: Sources, warehouse: Warehouse) -> None:
    """Validate the columns and ids of the three sources, then write the activities partitioned by tenant and month."""
    sources.check_columns()
    sources.check_ids()
    warehouse.activities().overwrite(sources.activities)


def with_stored_activities(sources: Sources, warehouse: Warehouse) -> Sources:
    """Return sources backed by the warehouse's fact table, so jobs can prune partitions by tenant and month."""
    return sources.replace(activities=warehouse.activities().read(with_derived=True))


def rejected_changes(warehouse: Warehouse) -> Table:
    """Return the quarantine table, which holds each invalid change once with its rejection reason."""
    return warehouse.table(
        "rejected_changes", replace(CHANGE_LAYOUT, key=("change_id",))
    )


def apply_changes(sources: Sources, warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a batch from the change feed into the warehouse's copy of the fact table.

    Only affected tenant/month partitions are rewritten. A missing table is initialized from ``sources``.
    Batches may be replayed or arrive out of order: a state table tracks each activity's highest ``change_id``.
    It is written first, so stale changes are ignored even after a failure, and retrying the batch completes it.
    """
    rejected_changes(warehouse).upsert(get_invalid_changes(changes))
    table = warehouse.activities()
    latest_changes = checkpoint(get_latest_changes(changes))
    state_table = warehouse.table(
        "newest_changes", TableLayout(key=("id",), bucket_by="id")
    )
    state_df = state_table.read_for_update(near=latest_changes)
    if state_df is not None:
        is_stale = expr("new.id = old.id AND new.change_id < old.change_id")
        latest_changes = checkpoint(
            latest_changes.alias("new").join(
                state_df.alias("old"), is_stale, "left_anti"
            )
        )
    state_table.upsert(latest_changes.select("id", "change_id"))
    existing_df = table.read_for_update()
    if existing_df is None:
        table.overwrite(upsert_activities(sources.activities, latest_changes))
    else:
        # A correction can move an activity to another tenant or month, so match the existing row on id alone.
        table.update(
            insert=latest_changes.select(*existing_df.columns),
            delete=existing_df.join(latest_changes, "id", "left_semi"),
        )


def contribution_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per counted activity and metric, partitioned by metric and ``ts_year``."""
    return warehouse.table("contribution_facts", CONTRIBUTION_LAYOUT)


def write_contributions(
    sources: Sources,
    warehouse: Warehouse,
    metrics: Sequence[Metric],
    audience: Audience,
) -> None:
    """Write the contribution table. Every counting operator accepts it in place of ``contributions``."""
    facts = contributions(sources, metrics, audience)
    contribution_table(warehouse).overwrite(
        facts.select(
            "id", *SCOPE_COLUMNS, "ts", *IDENTITY_COLUMNS, "is_bot", "contribution_key"
        )
    )
