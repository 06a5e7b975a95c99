"""Define and load entries (calculation configs), and resolve them into workloads for a given date."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from metricboard.errors import SettingError
from metricboard.functions.dates import DURATION_PATTERN
from metricboard.functions.literals import create_literal_df
from metricboard.functions.text import parse_list_setting
from metricboard.metrics import METRICS_BY_NAME, Metric
from metricboard.operators.calendar import (
    CURRENT_RANGES,
    Period,
    parse_range_codes,
    resolve_periods,
)
from metricboard.operators.filters import Bots
from metricboard.operators.projects import ALL_PROJECTS, ProjectResolver
from metricboard.operators.results import parse_decimal_type, parse_delete_keys
from metricboard.plans.sql_metric import SqlMetric
from metricboard.sources.inputs import Sources
from metricboard.sources.table import Table
from metricboard.sources.warehouse import Warehouse


class Output(Enum):
    """The type of result an entry stores for each context."""

    LEADERBOARD = "leaderboard"
    COUNTS = "counts"
    TOTALS = "totals"
    SQL = "sql"


@dataclass(frozen=True, eq=False)
class Entry:
    """Configuration for one calculation and its target table. A table holds one tenant, bot mode and output type.

    Attributes:
        name: Identifies the entry in reports and in the ledger.
        table: The result table, created on first use.
        metrics: Standard metric names and ``Metric`` definitions; for SQL output, file names.
        tenant_id: The tenant whose activities are counted.
        projects: ``all``, ``top:N``, ``sql:<query>`` or a comma-separated list of slugs.
        time_ranges: ``all``, ``all-current`` or a comma-separated list of range codes.
        rolling: The ranges that end today instead of on a calendar boundary.
        date_from, date_to: The bounds of range ``c``, at any precision from ``2023`` to ``2023-10-05T08:00:00Z``.
        bots: Whether bots are counted.
        output: Full leaderboards, plain counts, one total per context, or the result of a SQL file.
        limit, offset: Pagination applied to each context; without a limit, all rows are stored.
        max_frequency: The minimum interval between syncs of a metric, such as ``48h``.
        force: Recalculate contexts even if they are already stored.
        merge: Upsert by row number instead of replacing, preserving original calculation times and trailing rows.
        delete_keys: First delete the stored rows that match a context on ``tr``, ``ps``, ``df`` or ``dt``.
        cleanup: Delete the older periods superseded by the calculated contexts.
        per_project: Partition the table by project.
        indexed_columns: Additional columns to cluster the table by.
        decimals: Store floating-point columns as decimals with this precision and scale, such as ``38,12``.
        all_contexts: For SQL output: the statements join the ``contexts`` table and run once for all contexts.
        sql_folder, parameters, guess_types: For SQL output: the directory of SQL files, the values for
            additional parameter markers, and whether arrays, maps and structs may be stored.
    """

    name: str
    table: str
    metrics: Sequence[str | Metric]
    tenant_id: str | None
    projects: str | None = ALL_PROJECTS
    time_ranges: str | None = "all-current"
    rolling: Sequence[str] = ()
    date_from: str | None = None
    date_to: str | None = None
    bots: Bots = Bots.WITHOUT
    output: Output = Output.LEADERBOARD
    limit: int | None = None
    offset: int = 0
    max_frequency: str | None = None
    force: bool = False
    merge: bool = False
    delete_keys: str | None = None
    cleanup: bool = False
    per_project: bool = False
    indexed_columns: Sequence[str] = ()
    decimals: str | None = None
    all_contexts: bool = False
    sql_folder: str = "sql"
    parameters: Mapping[str, Any] = field(default_factory=dict)
    guess_types: bool = False

    @property
    def ignores_stored_rows(self) -> bool:
        """Whether every context is treated as pending. ``delete_keys`` always deletes a context's own rows too."""
        return self.force or bool(self.delete_keys)

    @property
    def lacks_tenant(self) -> bool:
        """Whether a required tenant is missing, in which case the entry matches no activities."""
        return self.tenant_id is None and self.output is not Output.SQL

    def table_in(self, warehouse: Warehouse) -> Table:
        """Return the entry's result table in ``warehouse``."""
        return warehouse.results(
            self.table,
            per_project=self.per_project,
            indexed_columns=parse_list_setting(self.indexed_columns),
        )


@dataclass(frozen=True)
class ConfigProblem:
    """A validation error for one of an entry's settings."""

    entry_name: str
    setting: str
    message: str

    def __str__(self) -> str:
        return f"entry {self.entry_name}, {self.setting}: {self.message}"


class Workload:
    """An entry's valid ``metrics``, ``projects`` and ``periods`` at ``now``, with validation errors in ``problems``."""

    def __init__(
        self,
        sources: Sources,
        entry: Entry,
        now: datetime,
        resolver: ProjectResolver | None = None,
    ) -> None:
        self.spark = sources.spark
        self.entry = entry
        self.problems: list[ConfigProblem] = []
        self.metrics: dict[str, Metric | SqlMetric] = {}
        self.periods: list[Period] = []
        self.projects: DataFrame = create_literal_df(
            sources.spark, [], "project_slug string"
        )

        self._find_metrics()
        self._find_periods(sources, now)
        with self._noting("projects"):
            self.projects = (resolver or ProjectResolver(sources, now)).select(
                entry.projects
            )
        self._check_options()

    def checked(self) -> Workload:
        """Return this workload, or raise ``SettingError`` if any setting is invalid."""
        if self.problems:
            raise SettingError("; ".join(map(str, self.problems)))
        return self

    def refuse(self, setting: str, message: str) -> None:
        """Record a validation error and clear the metrics, so the entry produces no tasks."""
        self._require(False, setting, message)
        self.metrics = {}

    def _find_metrics(self) -> None:
        configured_metrics = self.entry.metrics or ()
        configured_metrics = (
            configured_metrics.split(",")
            if isinstance(configured_metrics, str)
            else configured_metrics
        )
        names = parse_list_setting(
            item for item in configured_metrics if not isinstance(item, Metric)
        )
        definitions = [item for item in configured_metrics if isinstance(item, Metric)]
        self._require(names or definitions, "metrics", "none are given")
        for name in names:
            if self.entry.output is Output.SQL:
                with self._noting("metrics"):
                    self.metrics[name] = SqlMetric.load(self.entry.sql_folder, name)
            elif self._require(
                name in METRICS_BY_NAME, "metrics", f"unknown metric {name!r}"
            ):
                self.metrics[name] = METRICS_BY_NAME[name]
        for metric in definitions:
            if self._require(
                self.entry.output is not Output.SQL,
                "metrics",
                f"{metric.name!r} is no SQL file",
            ):
                registered_metric = self.metrics.setdefault(metric.name, metric)
                self._require(
                    registered_metric is metric,
                    "metrics",
                    f"two metrics are called {metric.name!r}",
                )

    def _find_periods(self, sources: Sources, now: datetime) -> None:
        entry = self.entry
        options = {
            "rolling": entry.rolling,
            "date_from": entry.date_from,
            "date_to": entry.date_to,
        }
        self._require(
            parse_range_codes(entry.time_ranges), "time_ranges", "none are given"
        )
        for code in parse_range_codes(entry.time_ranges):
            with self._noting("time_ranges"):
                self.periods += resolve_periods(
                    sources.spark, [code], now.date(), **options
                )
        for code in parse_list_setting(entry.rolling):
            self._require(
                code in CURRENT_RANGES, "rolling", f"{code!r} is not a current range"
            )

    def _check_options(self) -> None:
        entry = self.entry
        frequency = (entry.max_frequency or "").strip(" ")
        self._require(not entry.lacks_tenant, "tenant_id", "none is given")
        self._require(
            re.fullmatch(f"|{DURATION_PATTERN}", frequency),
            "max_frequency",
            f"cannot read {frequency!r}",
        )

        # If any of the following settings is invalid, the entry is unsafe to run and produces no tasks.
        non_fatal_count = len(self.problems)
        self._require(entry.table, "table", "none is given")
        self._require(
            entry.limit is None or entry.limit >= 0, "limit", "it is negative"
        )
        self._require(entry.offset >= 0, "offset", "it is negative")
        if entry.delete_keys is not None:
            with self._noting("delete_keys"):
                parse_delete_keys(entry.delete_keys)
        if entry.decimals is not None:
            with self._noting("decimals"):
                parse_decimal_type(entry.decimals)
        if len(self.problems) > non_fatal_count or (
            entry.lacks_tenant and entry.output is Output.TOTALS
        ):
            self.metrics = {}

    def _require(self, condition: object, setting: str, message: str) -> bool:
        if not condition:
            self.problems.append(ConfigProblem(self.entry.name, setting, message))
        return bool(condition)

    @contextmanager
    def _noting(self, setting: str):
        try:
            yield
        except SettingError as error:
            self.problems.append(ConfigProblem(self.entry.name, setting, str(error)))


def entries_from_table(calc_entries: DataFrame) -> list[Entry]:
    """Load entries from a config table. It is hand-maintained and does not grow with activity volume, so is safe to collect."""
    entries = (
        Entry(
            name=row.entry_name,
            table=row.result_table,
            metrics=parse_list_setting(row.metrics),
            tenant_id=row.tenant_id,
            projects=row.project_slugs,
            time_ranges=row.time_ranges,
            rolling=parse_list_setting(row.rolling),
            date_from=row.date_from,
            date_to=row.date_to,
            bots=Bots.WITH if row.with_bots else Bots.WITHOUT,
            limit=row.row_limit,
            max_frequency=row.max_frequency,
            cleanup=bool(row.cleanup),
        )
        for row in calc_entries.collect()
    )
    return sorted(entries, key=lambda entry: entry.name)


def entries_from_file(path: str | Path) -> list[Entry]:
    """Load entries from a TOML file.

    Each ``[entries.<name>]`` section holds ``Entry`` attributes, which override those in ``[defaults]``.
    Each ``[metrics.<name>]`` section defines a ``Metric`` that entries can reference.
    """
    try:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        custom_metrics = {
            name: Metric(name, **section)
            for name, section in settings.get("metrics", {}).items()
        }
        entries = []
        for name, section in settings.get("entries", {}).items():
            entry_kwargs = {
                "bots": Bots.WITHOUT,
                "output": Output.LEADERBOARD,
                **settings.get("defaults", {}),
                **section,
            }
            entry_kwargs.update(
                metrics=[
                    custom_metrics.get(metric, metric)
                    for metric in parse_list_setting(entry_kwargs.get("metrics"))
                ],
                bots=Bots(entry_kwargs["bots"]),
                output=Output(entry_kwargs["output"]),
                sql_folder=str(
                    Path(path).parent / entry_kwargs.get("sql_folder", "sql")
                ),
            )
            entries.append(Entry(name=name, **entry_kwargs))
    except (OSError, TypeError, ValueError) as error:
        raise SettingError(f"cannot use {path}: {error}") from error
    return entries
