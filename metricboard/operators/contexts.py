"""Build the table of contexts (metric, project and period) and find those that still need to be calculated."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when

from metricboard.columns import CONTEXT_COLUMNS
from metricboard.functions.literals import struct_array_literal, timestamp_literal
from metricboard.operators.calendar import ALL_TIME, PERIOD_FIELDS, Period
from metricboard.session import hint_no_broadcast


def expand_contexts(
    metric_names: Iterable[str], projects: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return the Cartesian product of metrics, projects and periods."""
    metric_periods = (
        {"metric": name, **asdict(period)}
        for name in metric_names
        for period in periods
    )
    contexts = projects.select(
        "project_slug",
        inline(struct_array_literal(metric_periods, f"metric string, {PERIOD_FIELDS}")),
    )
    return hint_no_broadcast(contexts.select(*CONTEXT_COLUMNS))


def get_stored_contexts(results: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each context in a result table with its latest ``last_calculated_at``."""
    return results.groupBy(*within, *CONTEXT_COLUMNS).agg(
        F.max("last_calculated_at").alias("last_calculated_at")
    )


def with_calculation_reason(
    contexts: DataFrame,
    results: DataFrame | None,
    now: datetime,
    *,
    force: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the ``reason`` to calculate each context (null if it can be skipped) and its ``last_calculated_at``.

    A context is ``missing`` if it has no stored row. The all-time period has fixed bounds, so it is ``outdated``
    if it was last calculated before today. Any other context is ``forced`` when ``force`` is set.

    Pass None as ``results`` if the table does not exist. ``within`` lists additional join keys, such as the
    table name when checking several tables at once.
    """
    if results is None:
        status_df = contexts.withColumn(
            "last_calculated_at", lit(None).cast("timestamp_ntz")
        )
    else:
        status_df = contexts.join(
            get_stored_contexts(results, within), [*within, *CONTEXT_COLUMNS], "left"
        )
    calculated_at = col("last_calculated_at")
    reason = (
        when(calculated_at.isNull(), "missing")
        .when(
            (col("time_range") == ALL_TIME)
            & (calculated_at < timestamp_literal(now.date())),
            "outdated",
        )
        .when(lit(force), "forced")
    )
    return status_df.select(*contexts.columns, reason.alias("reason"), calculated_at)


def get_pending_contexts(
    contexts: DataFrame,
    results: DataFrame | None,
    now: datetime,
    *,
    force: bool = False,
) -> DataFrame:
    """Return the contexts that need to be calculated: missing, outdated or forced."""
    return with_calculation_reason(contexts, results, now, force=force).where(
        col("reason").isNotNull()
    )
