"""Maintenance jobs for result tables and the ledger, independent of any calculation."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from metricboard.columns import RESULT_KEY_COLUMNS
from metricboard.functions.literals import create_literal_df
from metricboard.functions.text import project_key
from metricboard.operators.calendar import KNOWN_RANGES
from metricboard.operators.ledger import upsert_ledger, get_completed_syncs
from metricboard.operators.results import (
    count_failed_decimal_casts,
    cast_floats_to_decimals,
    find_superseded_rows,
)
from metricboard.session import checkpoint
from metricboard.sources.table import Table

log = logging.getLogger(__name__)


def delete_superseded(result_table: Table, contexts: DataFrame, now: datetime) -> int:
    """Delete the periods superseded by successfully calculated ``contexts`` and return the deleted row count."""
    existing_df = result_table.read_for_update()
    if existing_df is None:
        return 0
    superseded_keys = checkpoint(
        find_superseded_rows(existing_df, contexts, now).select(*RESULT_KEY_COLUMNS)
    )
    result_table.update(delete=superseded_keys)
    deleted_count = superseded_keys.count()
    log.info(
        "removed %d superseded rows from %s", deleted_count, result_table.data_path
    )
    return deleted_count


def store_as_decimals(result_table: Table, df: DataFrame, decimal_spec: str) -> int:
    """Overwrite the table with ``df``, casting floats to decimals. Return the number of values that became null."""
    failed_cast_count = count_failed_decimal_casts(df, decimal_spec)
    result_table.overwrite(cast_floats_to_decimals(df, decimal_spec))
    log.log(
        logging.WARNING if failed_cast_count else logging.INFO,
        "%d values could not be stored as decimals",
        failed_cast_count,
    )
    return failed_cast_count


def update_ledger_from_task_log(ledger: Table, task_runs: DataFrame) -> None:
    """Update the ledger for every metric that has a completed run in the task log."""
    ledger.overwrite(
        upsert_ledger(ledger.read_for_update(), get_completed_syncs(task_runs))
    )


def project_table_name(base_name: str) -> Column:
    """Return each row's per-project table name, formatted as ``<base_name>_<project key>``."""
    return concat(lit(f"{base_name}_"), project_key("project_slug"))


def read_project(
    result_table: Table, project_slug: str, time_ranges: Iterable[str] = KNOWN_RANGES
) -> DataFrame:
    """Read one project's rows for the given ranges, listing and scanning only the matching partitions."""
    partition_filters = [
        {"project_slug": project_slug, "time_range": code} for code in time_ranges
    ]
    df = result_table.read(
        near=create_literal_df(
            result_table.spark,
            partition_filters,
            "project_slug string, time_range string",
        )
    )
    in_ranges = col("time_range").isin([row["time_range"] for row in partition_filters])
    return df.where((col("project_slug") == project_slug) & in_ranges)
