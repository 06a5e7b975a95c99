"""Maintain the backlog of calculations to retry, based on the task log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from metricboard.operators.ledger import attempt_result, attempt_succeeded
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import Warehouse
from metricboard.streaming.runner import run_available_now

_TABLE = "retry_backlog"
_CALCULATION_KEY_COLUMNS = ["metric_name", "project_slug", "time_range"]
_ATTEMPT_ORDER_COLUMNS = ["run_id", "attempt"]


def retry_backlog(warehouse: Warehouse) -> Table:
    """Return the backlog table, with one row per calculation whose latest attempt did not succeed."""
    return warehouse.table(
        _TABLE, TableLayout(tuple(_CALCULATION_KEY_COLUMNS), bucket_by="project_slug")
    )


def get_attempts_since_last_success(attempts: DataFrame) -> DataFrame:
    """Return each calculation's last success and all later attempts, deduplicated.

    Earlier attempts are dropped because they can no longer affect the backlog.
    """
    attempt_order = struct(*_ATTEMPT_ORDER_COLUMNS)
    last_successes = (
        attempts.where(attempt_succeeded())
        .groupBy(*_CALCULATION_KEY_COLUMNS)
        .agg(F.max(attempt_order).alias("success"))
    )
    is_recent = col("success").isNull() | (attempt_order >= col("success"))
    recent_attempts = attempts.join(
        last_successes, _CALCULATION_KEY_COLUMNS, "left"
    ).where(is_recent)
    return recent_attempts.drop("success").distinct()


def get_unresolved_failures(recent_attempts: DataFrame) -> DataFrame:
    """Return the latest attempt and ``n_bad_attempts`` for each failing calculation.

    Expects the output of ``get_attempts_since_last_success``.
    """
    last_attempt = F.max(
        struct(*_ATTEMPT_ORDER_COLUMNS, "started_at", attempt_result().alias("result"))
    ).alias("last")
    failures = (
        recent_attempts.where(~attempt_succeeded())
        .groupBy(*_CALCULATION_KEY_COLUMNS)
        .agg(last_attempt, count("*").alias("n_bad_attempts"))
    )
    return failures.select(*_CALCULATION_KEY_COLUMNS, "last.*", "n_bad_attempts")


def update_retry_backlog(
    sources: Sources, warehouse: Warehouse, *, files_per_batch: int | None = None
) -> None:
    """Insert, update or delete backlog rows based on new attempts, which may arrive out of order."""
    state_table = warehouse.table(
        f"{_TABLE}_attempts",
        TableLayout(
            (*_CALCULATION_KEY_COLUMNS, *_ATTEMPT_ORDER_COLUMNS),
            bucket_by="project_slug",
        ),
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        attempts = checkpoint(
            batch.select(
                *_CALCULATION_KEY_COLUMNS,
                *_ATTEMPT_ORDER_COLUMNS,
                "started_at",
                "exit_code",
            )
        )
        stored_attempts = state_table.read_for_update(near=attempts)
        if stored_attempts is not None:
            stored_attempts = stored_attempts.join(
                attempts.select(*_CALCULATION_KEY_COLUMNS).distinct(),
                _CALCULATION_KEY_COLUMNS,
                "left_semi",
            )
            attempts = attempts.unionByName(stored_attempts)
        recent_attempts = checkpoint(get_attempts_since_last_success(attempts))
        affected_keys = recent_attempts.select(*_CALCULATION_KEY_COLUMNS).distinct()
        retry_backlog(warehouse).update(
            insert=get_unresolved_failures(recent_attempts), delete=affected_keys
        )
        state_table.update(insert=recent_attempts, delete=stored_attempts)

    run_available_now(
        sources.stream("task_runs", files_per_batch=files_per_batch),
        process_batch,
        warehouse,
        _TABLE,
    )
