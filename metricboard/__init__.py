"""Contributor leaderboards and other period metrics over activity data, on Spark."""

from metricboard.errors import DataError, SchemaError, SettingError, SyncError
from metricboard.metrics import STANDARD_METRICS, Metric
from metricboard.operators.boards import leaderboard
from metricboard.operators.calendar import Period, resolve_periods
from metricboard.operators.facts import Audience, contributions
from metricboard.operators.filters import Bots
from metricboard.operators.results import lookup_board
from metricboard.plans.entry import Entry, Output
from metricboard.plans.refresh import refresh
from metricboard.plans.sync import sync
from metricboard.session import build_session
from metricboard.sources.inputs import Sources
from metricboard.sources.warehouse import Warehouse

__all__ = [
    "STANDARD_METRICS",
    "Audience",
    "Bots",
    "DataError",
    "Entry",
    "Metric",
    "Output",
    "Period",
    "SchemaError",
    "SettingError",
    "Sources",
    "SyncError",
    "Warehouse",
    "build_session",
    "contributions",
    "leaderboard",
    "lookup_board",
    "refresh",
    "resolve_periods",
    "sync",
]
