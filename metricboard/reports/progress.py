"""Sync monitoring reports: progress from the result table and run outcomes from the task log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, max_by

from metricboard.functions.dates import seconds_between
from metricboard.functions.ratios import null_to_zero
from metricboard.operators.ledger import TASK_KEY_COLUMNS, attempt_result


def summarize_recent_progress(
    results: DataFrame, limit: int, *, by_metric: bool = True
) -> DataFrame:
    """Summarize the ``limit`` most recently calculated project and time range groups, newest first."""
    group_keys = ["project_slug", "time_range", *(["metric"] if by_metric else [])]
    date_exprs = (
        [F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to")]
        if by_metric
        else []
    )
    summary = results.groupBy(*group_keys).agg(
        *date_exprs,
        F.max("row_number").alias("max_row"),
        count("*").alias("records"),
        F.max("last_calculated_at").alias("calculated_at"),
        F.max("all_contributions").alias("all_contributions"),
        F.max("all_contributors").alias("all_contributors"),
        avg("percent_total").alias("avg_percent_total"),
        avg("change_from_previous").alias("avg_change_from_previous"),
    )
    return summary.orderBy(desc("calculated_at"), *group_keys).limit(limit)


def summarize_runs(task_runs: DataFrame) -> DataFrame:
    """Summarize each run and metric: task counts by latest attempt's outcome, retries and total task duration."""
    tasks = (
        task_runs.distinct()
        .groupBy(*TASK_KEY_COLUMNS)
        .agg(
            max_by("exit_code", "attempt").alias("exit_code"),
            (count("*") - 1).alias("retries"),
            F.sum(seconds_between(col("started_at"), col("finished_at"))).alias(
                "seconds"
            ),
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
        )
    )
    tasks = tasks.withColumn("result", attempt_result())
    outcomes = ("calculated", "skipped", "unfinished", "failed")
    return tasks.groupBy("run_id", "metric_name").agg(
        count("*").alias("n_tasks"),
        *(
            count_if(col("result") == outcome).alias(f"n_{outcome}")
            for outcome in outcomes
        ),
        F.sum("retries").alias("n_retries"),
        null_to_zero(F.sum("seconds")).cast("double").alias("busy_seconds"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
    )
