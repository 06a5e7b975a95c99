"""Rolling seven-day totals, updated incrementally with no cutoff for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, explode, sequence, to_date, trunc, year

from metricboard.columns import IDENTITY_COLUMNS
from metricboard.metrics import Metric
from metricboard.operators.facts import Audience, contributions
from metricboard.operators.sliding import sliding_totals
from metricboard.session import checkpoint, with_known_size
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import Warehouse
from metricboard.streaming.runner import run_available_now

_TABLE = "rolling_totals"
_OBSERVATION_KEY_COLUMNS = (
    "project_slug",
    "day",
    *IDENTITY_COLUMNS,
    "contribution_key",
)
_OBSERVATION_LAYOUT = TableLayout(
    _OBSERVATION_KEY_COLUMNS,
    ("quarter",),
    derived={"quarter": lambda: trunc("day", "quarter")},
)
_WINDOW_KEY_COLUMNS = ("project_slug", "date_from")
_TOTAL_LAYOUT = TableLayout(
    _WINDOW_KEY_COLUMNS,
    ("year",),
    sort_by=_WINDOW_KEY_COLUMNS,
    derived={"year": lambda: year("date_from")},
)


def rolling_totals(warehouse: Warehouse) -> Table:
    """Return the table of distinct key and identity counts per project and non-empty seven-day window."""
    return warehouse.table(_TABLE, _TOTAL_LAYOUT)


def update_rolling_totals(
    sources: Sources,
    warehouse: Warehouse,
    metric: Metric,
    audience: Audience,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Process new activities and recompute the affected windows.

    Windows never close, so a state store would retain fourteen copies of every row indefinitely. Instead,
    each observation is stored once in a history table, and a batch reads only the days around its own dates.
    All counts are distinct counts, so reprocessing a batch is idempotent.
    """
    history_table = warehouse.table(f"{_TABLE}_sightings", _OBSERVATION_LAYOUT)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        facts = contributions(sources.replace(activities=batch), [metric], audience)
        new_observations = checkpoint(
            facts.withColumn("day", to_date("ts")).select(*_OBSERVATION_KEY_COLUMNS)
        )
        if history_table.read_for_update() is None:
            totals = sliding_totals(new_observations, ["7d"])
        else:
            lookup_days = with_known_size(
                _expand_day_range(new_observations, -6, 6).withColumn(
                    "quarter", trunc("day", "quarter")
                )
            )
            stored_observations = (
                history_table.read(with_derived=True)
                .join(lookup_days, lookup_days.columns, "left_semi")
                .select(*_OBSERVATION_KEY_COLUMNS)
            )
            affected_windows = _expand_day_range(
                new_observations, 1, 7
            ).withColumnRenamed("day", "as_of")
            totals = sliding_totals(
                new_observations.union(stored_observations), ["7d"]
            ).join(affected_windows, affected_windows.columns, "left_semi")
        columns = (
            "project_slug",
            "as_of - 7 AS date_from",
            "as_of AS date_to",
            "contributions",
            "contributors",
        )
        rolling_totals(warehouse).upsert(totals.selectExpr(*columns))
        history_table.append(new_observations)

    run_available_now(
        sources.stream("activities", files_per_batch=files_per_batch),
        process_batch,
        warehouse,
        _TABLE,
    )


def _expand_day_range(
    observations: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    days = observations.select("project_slug", "day").distinct()
    expanded_day = explode(
        sequence(date_add("day", start_offset), date_add("day", end_offset))
    )
    return days.select("project_slug", expanded_day.alias("day")).distinct()
