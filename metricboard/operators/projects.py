"""Select projects: all of them, the top N by activity, the result of a SQL query, or an explicit list."""

from __future__ import annotations

import calendar
import re
from datetime import datetime
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from metricboard.errors import SettingError
from metricboard.functions.literals import create_literal_df
from metricboard.functions.text import has_text, parse_list_setting
from metricboard.operators.facts import join_projects
from metricboard.operators.filters import filter_period
from metricboard.operators.ranking import add_row_numbers
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources

ALL_PROJECTS = "all"

# Lookback window for ranking projects by activity.
RECENT_MONTHS = 3


def all_projects(subprojects: DataFrame) -> DataFrame:
    """Return the distinct project slugs that are neither null nor blank, without trimming them."""
    return subprojects.where(has_text("project_slug")).select("project_slug").distinct()


def recent_activity(
    activities: DataFrame, subprojects: DataFrame, now: datetime
) -> DataFrame:
    """Compute ``n_activities`` per project since three months before ``now``, across all tenants, types and states."""
    year, month = divmod(now.year * 12 + now.month - 1 - RECENT_MONTHS, 12)
    since = now.replace(
        year, month + 1, min(now.day, calendar.monthrange(year, month + 1)[1])
    )
    segment_counts = (
        filter_period(activities, since, None).groupBy("segment_id").count()
    )
    return (
        join_projects(segment_counts, subprojects)
        .groupBy("project_slug")
        .agg(F.sum("count").alias("n_activities"))
    )


def top_projects(activity_counts: DataFrame, limit: int) -> DataFrame:
    """Rank the output of ``recent_activity`` and keep the top ``limit`` (at least one). Break ties by ascending slug."""
    ranked = add_row_numbers(
        activity_counts, [], [desc("n_activities"), "project_slug"], depth=max(limit, 1)
    )
    return ranked.select("row_number", "project_slug", "n_activities")


class ProjectResolver:
    """Resolves the project selectors of one run. The fact table is read at most once for all ``top:N`` selectors."""

    def __init__(self, sources: Sources, now: datetime) -> None:
        self._sources = sources
        self._now = now
        self._resolved: dict[str, DataFrame] = {}

    def select(self, selector: str | None) -> DataFrame:
        """Return the distinct slugs for ``all``, ``top:N``, ``sql:<query>`` or a comma-separated list."""
        if not parse_list_setting(selector):
            raise SettingError("no projects are selected")
        if selector not in self._resolved:
            self._resolved[selector] = self._resolve(selector)
        return self._resolved[selector]

    def _resolve(self, selector: str) -> DataFrame:
        if selector == ALL_PROJECTS:
            return all_projects(self._sources.subprojects)
        if selector.startswith("top:"):
            return self._busiest(selector.removeprefix("top:"))
        if selector.startswith("sql:"):
            return self._queried(selector.removeprefix("sql:"))
        slugs = ({"project_slug": slug} for slug in parse_list_setting(selector))
        return create_literal_df(self._sources.spark, slugs, "project_slug string")

    def _busiest(self, limit: str) -> DataFrame:
        if not re.fullmatch(r"[+-]?[0-9]{1,18}", limit):
            raise SettingError(f"top:N needs a whole number, not {limit!r}")
        return top_projects(self._recent_activity, int(limit)).select("project_slug")

    def _queried(self, sql: str) -> DataFrame:
        """Run the query eagerly, so that a failure is reported for this selector rather than in a later job."""
        try:
            df = self._sources.query(sql)
            if "project_slug" not in df.columns:
                df = df.toDF("project_slug")
            return checkpoint(
                all_projects(df.select(col("project_slug").cast("string")))
            )
        except (PySparkException, Py4JJavaError) as error:
            raise SettingError(
                f"the project query failed: {str(error).strip().splitlines()[0]}"
            ) from error

    @cached_property
    def _recent_activity(self) -> DataFrame:
        return checkpoint(
            recent_activity(
                self._sources.activities, self._sources.subprojects, self._now
            )
        )
