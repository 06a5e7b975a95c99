"""Batch jobs for user requests. Invalid requests are quarantined with their status and never fail the batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from metricboard.columns import CONTEXT_COLUMNS
from metricboard.operators.contexts import get_pending_contexts
from metricboard.operators.requests import (
    answer_requests,
    find_rows_to_delete,
    resolve_deletions,
    resolve_requests,
)
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import Warehouse

_REQUEST_LAYOUT = TableLayout(key=("request_id",), bucket_by="request_id")


def request_answers(warehouse: Warehouse) -> Table:
    """Return the table of result rows for each request."""
    return warehouse.table(
        "request_answers",
        TableLayout(key=("request_id", "row_number"), bucket_by="request_id"),
    )


def rejected_requests(warehouse: Warehouse) -> Table:
    """Return the quarantine table of rejected calculation requests and their statuses."""
    return warehouse.table("rejected_requests", _REQUEST_LAYOUT)


def rejected_deletions(warehouse: Warehouse) -> Table:
    """Return the quarantine table of rejected delete requests and their statuses."""
    return warehouse.table("rejected_deletions", _REQUEST_LAYOUT)


def pending_after_deletion(warehouse: Warehouse) -> Table:
    """Return the table of contexts from the latest batch of delete requests that need recalculation."""
    return warehouse.table("pending_after_deletion", TableLayout(key=CONTEXT_COLUMNS))


def serve_requests(
    sources: Sources, warehouse: Warehouse, requests: DataFrame, tenant_id: str
) -> None:
    """Process a batch of calculation requests, replacing any previous results with the same ``request_id``."""
    resolved_df = checkpoint(resolve_requests(requests))
    _quarantine_invalid_requests(resolved_df, rejected_requests(warehouse))
    table = request_answers(warehouse)
    answers_df = answer_requests(sources, resolved_df, tenant_id)
    existing_df = table.read_for_update(near=resolved_df)
    if existing_df is None:
        table.overwrite(answers_df)
    else:
        table.update(
            insert=checkpoint(answers_df),
            delete=existing_df.join(resolved_df, "request_id", "left_semi"),
        )


def apply_delete_requests(
    results: Table, warehouse: Warehouse, requests: DataFrame, now: datetime
) -> None:
    """Delete rows matching each request's ``delete_keys`` and record which requested contexts are now pending."""
    deletions = checkpoint(resolve_deletions(requests))
    _quarantine_invalid_requests(deletions, rejected_deletions(warehouse))
    existing_df = results.read_for_update()
    if existing_df is not None:
        results.update(delete=find_rows_to_delete(existing_df, deletions))
    contexts = deletions.where("status = 'ok'").select(*CONTEXT_COLUMNS).distinct()
    pending_after_deletion(warehouse).overwrite(
        get_pending_contexts(contexts, results.read_for_update(), now)
    )


def _quarantine_invalid_requests(resolved_df: DataFrame, quarantine: Table) -> None:
    quarantine.upsert(
        resolved_df.where("status != 'ok'").drop("date_from", "date_to", "prev_from")
    )
