"""Use the sync ledger and the task log to track which metrics are due and which a run has completed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, explode, lit, max_by, when

from metricboard.functions.dates import parse_duration_seconds, seconds_between
from metricboard.functions.literals import timestamp_literal
from metricboard.functions.text import clean_items, has_text

# The exit codes in the task log: rows were stored, the attempt failed, or there was nothing to do.
EXIT_CALCULATED = 0
EXIT_FAILED = 1
EXIT_SKIPPED = 66

TASK_KEY_COLUMNS = ("run_id", "metric_name", "project_slug", "time_range")


def ledger_key() -> Column:
    """Build the ledger key for an entry's metric: ``entry:table:metric``."""
    return concat_ws(":", "entry_name", "result_table", "metric")


def metric_freshness(
    entries: DataFrame, ledger: DataFrame | None, now: datetime
) -> DataFrame:
    """Return one row per entry and listed metric, with its ``status`` and whether it is ``due`` at ``now``.

    A metric is due if it has no ``max_frequency``, has no ledger row, or its last sync is strictly older
    than the frequency. It is never due if the frequency cannot be parsed. Pass None if there is no ledger.
    """
    entry_metrics = entries.withColumn(
        "metric", explode(clean_items("metrics"))
    ).withColumn("metric_name", ledger_key())
    if ledger is None:
        entry_metrics = entry_metrics.withColumn(
            "last_synced_at", lit(None).cast("timestamp_ntz")
        )
    else:
        entry_metrics = entry_metrics.join(ledger, "metric_name", "left")
    frequency = col("frequency_seconds")
    synced_at = col("last_synced_at")
    status = (
        when(~has_text("max_frequency"), "no_limit")
        .when(frequency.isNull(), "bad_frequency")
        .when(synced_at.isNull(), "never_synced")
        .when(seconds_between(synced_at, timestamp_literal(now)) > frequency, "stale")
        .otherwise("fresh")
    )
    return (
        entry_metrics.withColumn(
            "frequency_seconds", parse_duration_seconds(col("max_frequency"))
        )
        .select(
            "entry_name",
            "metric",
            "metric_name",
            synced_at,
            frequency.cast("double"),
            status.alias("status"),
        )
        .withColumn("due", col("status").isin("no_limit", "never_synced", "stale"))
    )


def attempt_result() -> Column:
    """Map an attempt's ``exit_code`` to calculated, skipped, unfinished or failed."""
    exit_code = col("exit_code")
    return (
        when(exit_code.isNull(), "unfinished")
        .when(exit_code == EXIT_CALCULATED, "calculated")
        .when(exit_code == EXIT_SKIPPED, "skipped")
        .otherwise("failed")
    )


def attempt_succeeded() -> Column:
    """Check whether an attempt's ``exit_code`` indicates success. The result is never null."""
    return col("exit_code").isin(EXIT_CALCULATED, EXIT_SKIPPED).eqNullSafe(True)


def get_completed_syncs(task_runs: DataFrame) -> DataFrame:
    """Return a ledger row for every run and metric in which the latest attempt of each task finished successfully."""
    latest_attempt_cols = (
        max_by(name, "attempt").alias(name) for name in ("exit_code", "finished_at")
    )
    tasks = task_runs.groupBy(*TASK_KEY_COLUMNS).agg(*latest_attempt_cols)
    runs = tasks.groupBy("run_id", "metric_name").agg(
        bool_and(attempt_succeeded() & col("finished_at").isNotNull()).alias(
            "complete"
        ),
        F.max("finished_at").alias("last_synced_at"),
    )
    return runs.where("complete").select("metric_name", "last_synced_at")


def upsert_ledger(ledger: DataFrame | None, syncs: DataFrame) -> DataFrame:
    """Upsert ``syncs`` into the ledger. Each metric keeps its latest sync time, so the merge is idempotent."""
    combined = syncs if ledger is None else ledger.unionByName(syncs)
    return combined.groupBy("metric_name").agg(
        F.max("last_synced_at").alias("last_synced_at")
    )
