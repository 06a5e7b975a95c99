"""Leaderboard jobs outside the scope of a single entry: historical backfills and multi-tenant runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql.functions import col

from metricboard.columns import PERIOD_COLUMNS, RESULT_KEY_COLUMNS, SCOPE_COLUMNS
from metricboard.functions.literals import as_utc
from metricboard.metrics import Metric
from metricboard.operators.boards import leaderboard
from metricboard.operators.calendar import Period, list_past_periods, create_periods_df
from metricboard.operators.compact import assign_member_surrogate_keys
from metricboard.operators.facts import Audience, contributions
from metricboard.operators.results import add_calculation_timestamp
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table

# Partition by tenant so that each tenant's boards can be read or shared independently.
TENANT_LAYOUT = TableLayout(
    key=("tenant_id", *RESULT_KEY_COLUMNS),
    partition_by=("tenant_id", "metric", "time_range"),
    sort_by=("project_slug", "date_from", "row_number"),
)


def backfill(
    sources: Sources,
    table: Table,
    metrics: Sequence[Metric],
    audience: Audience,
    start: date,
    now: datetime,
    *,
    time_ranges: str = "7d,30d,q,y",
    limit: int | None = None,
) -> None:
    """Backfill every project's board for each complete week, month, quarter and year from ``start`` until today.

    All periods share one scan of the fact table. Existing rows for these metrics and periods are replaced.
    """
    periods = list_past_periods(sources.spark, time_ranges, start, as_utc(now).date())
    _store_boards(sources, table, metrics, audience, periods, SCOPE_COLUMNS, now, limit)


def store_tenant_boards(
    sources: Sources,
    table: Table,
    metrics: Sequence[Metric],
    periods: Sequence[Period],
    now: datetime,
    *,
    limit: int | None = None,
) -> None:
    """Store every tenant's boards in a ``TENANT_LAYOUT`` table. Tenants share one scan but are otherwise isolated."""
    _store_boards(
        sources,
        table,
        metrics,
        Audience(every_tenant=True),
        periods,
        ("tenant_id", *SCOPE_COLUMNS),
        now,
        limit,
    )


def _store_boards(
    sources: Sources,
    table: Table,
    metrics: Sequence[Metric],
    audience: Audience,
    periods: Sequence[Period],
    group_cols: Sequence[str],
    now: datetime,
    limit: int | None,
) -> None:
    sources = assign_member_surrogate_keys(sources)
    facts = contributions(sources, metrics, audience, compact=True)
    boards = leaderboard(facts, sources.members, periods, limit=limit, by=group_cols)
    delete_df = table.read_for_update()
    if delete_df is not None:
        delete_df = delete_df.where(
            col("metric").isin([metric.name for metric in metrics])
        )
        delete_df = delete_df.join(
            create_periods_df(sources.spark, periods), list(PERIOD_COLUMNS), "left_semi"
        )
    table.update(
        insert=checkpoint(add_calculation_timestamp(boards, now)), delete=delete_df
    )
