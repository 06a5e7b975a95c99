"""Warehouse directory for a deployment's writable tables, and the layout of each table type."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import to_date, trunc

from metricboard.columns import RESULT_KEY_COLUMNS
from metricboard.errors import SettingError
from metricboard.functions.text import safe_directory_name, project_key
from metricboard.sources.table import TableLayout, Table

# Partition columns that hold ts truncated to a calendar unit. Period filters use them for pruning when present.
TIME_PARTITION_UNITS = {"ts_month": "month", "ts_year": "year"}

# Partition column for result tables that are partitioned by project.
PROJECT_PARTITION_COLUMN = "project_table"

ACTIVITY_LAYOUT = TableLayout(
    key=("id",),
    partition_by=("tenant_id", "ts_month"),
    derived={"ts_month": lambda: trunc("ts", "month")},
)
CONTRIBUTION_LAYOUT = TableLayout(
    key=("id", "metric"),
    partition_by=("metric", "ts_year"),
    derived={"ts_year": lambda: trunc("ts", "year")},
)
CHANGE_LAYOUT = TableLayout(
    key=("id",),
    partition_by=("change_day",),
    derived={"change_day": lambda: to_date("changed_at")},
)
LEDGER_LAYOUT = TableLayout(key=("metric_name",))


def build_result_layout(
    *, per_project: bool = False, indexed_columns: Sequence[str] = ()
) -> TableLayout:
    """Build a result table layout with rows sorted by metric and project.

    The table is partitioned by time range and bucketed by project, or partitioned by project if ``per_project``.
    """
    sort_columns = (
        "metric",
        "time_range",
        "project_slug",
        *indexed_columns,
        "date_from",
        "date_to",
        "row_number",
    )
    if per_project:
        derived = {
            PROJECT_PARTITION_COLUMN: lambda: safe_directory_name(
                project_key("project_slug")
            )
        }
        return TableLayout(
            RESULT_KEY_COLUMNS,
            (PROJECT_PARTITION_COLUMN,),
            sort_columns,
            derived,
            indexed=tuple(indexed_columns),
        )
    return TableLayout(
        RESULT_KEY_COLUMNS,
        ("time_range",),
        sort_columns,
        indexed=tuple(indexed_columns),
        bucket_by="project_slug",
    )


class Warehouse:
    """Provides writable tables by name, each stored in its own directory under ``location``.

    ``buckets`` is the number of hash buckets for new and rebuilt tables. Aim for a few gigabytes per bucket
    in the largest table. If omitted, existing tables keep their current bucket count.
    """

    def __init__(
        self, spark: SparkSession, location: str, *, buckets: int | None = None
    ) -> None:
        if buckets is not None and buckets < 1:
            raise SettingError("a table needs at least one bucket")
        self.spark = spark
        self._buckets = buckets
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        """Return the directory for ``name``, escaping special characters to prevent path traversal."""
        if not name:
            raise SettingError("a table needs a name")
        return f"{self.location}/" + re.sub(
            r"[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", name
        )

    def table(self, name: str, layout: TableLayout) -> Table:
        """Return the table with the given name and layout."""
        return Table(self.spark, self.path(name), layout, self._buckets)

    def results(
        self,
        name: str,
        *,
        per_project: bool = False,
        indexed_columns: Sequence[str] = (),
    ) -> Table:
        """Return a result table, keyed by context and row number."""
        return self.table(
            name,
            build_result_layout(
                per_project=per_project, indexed_columns=indexed_columns
            ),
        )

    def stored_results(self, name: str) -> Table:
        """Return an existing result table, detecting which layout it uses."""
        per_project_table = self.results(name, per_project=True)
        return (
            per_project_table if per_project_table.has_layout() else self.results(name)
        )

    def ledger(self) -> Table:
        """Return the table that records the last complete sync of each entry's metrics."""
        return self.table("sync_ledger", LEDGER_LAYOUT)

    def activities(self) -> Table:
        """Return the warehouse copy of the fact table, partitioned by tenant and month."""
        return self.table("activities", ACTIVITY_LAYOUT)
