"""Shared settings and helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from metricboard.metrics import ACTIVITIES, METRIC_NAMES, Metric
from metricboard.operators.calendar import Period, resolve_periods
from metricboard.operators.facts import Audience, contributions
from metricboard.operators.filters import Bots
from metricboard.plans.entry import Entry
from metricboard.session import apply_defaults, new_scratch_path
from metricboard.sources.inputs import Sources
from metricboard.sources.warehouse import Warehouse

# Use a fixed timestamp so query results are reproducible regardless of the run date.
NOW = datetime(2025, 5, 31, 6)
TODAY = NOW.date()
HISTORY_START = date(2018, 1, 1)

MAIN_TENANT = "7e0a11c4-5b2d-4f60-9c31-0d8e6a42b001"
MAIN_PROJECT = "velmora-mesh"
BOARD_LIMIT = 200
RESULT_TABLE = "stored_boards"

NIGHTLY = Entry(
    name="nightly",
    table=RESULT_TABLE,
    metrics=METRIC_NAMES,
    tenant_id=MAIN_TENANT,
    limit=BOARD_LIMIT,
    max_frequency="48h",
    cleanup=True,
)


def open_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Apply the session defaults and return the source tables in ``data_dir``."""
    return Sources(apply_defaults(spark), data_dir)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_with_results(sources: Sources) -> Warehouse:
    """Create a warehouse with a writable copy of the stored result table."""
    warehouse = create_warehouse(sources.spark)
    warehouse.results(RESULT_TABLE).overwrite(sources.table(RESULT_TABLE))
    return warehouse


def periods_today(
    spark: SparkSession, time_ranges: str = "all-current", rolling: Collection[str] = ()
) -> list[Period]:
    """Resolve ``time_ranges`` to periods as of ``TODAY``."""
    return resolve_periods(spark, time_ranges, TODAY, rolling=rolling)


def main_tenant_contributions(
    sources: Sources,
    metrics: Sequence[Metric] = (ACTIVITIES,),
    bots: Bots = Bots.WITHOUT,
) -> DataFrame:
    """Return the main tenant's contributions."""
    return contributions(sources, metrics, Audience(MAIN_TENANT, bots))
