"""Weekly contributor counts that are emitted once, when the week closes, and never revised."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, least, lit, trunc

from metricboard.columns import IDENTITY_COLUMNS
from metricboard.functions.dates import utc_to_instant
from metricboard.functions.literals import create_literal_df, timestamp_literal
from metricboard.metrics import Metric
from metricboard.operators.facts import Audience, attribute_activities, with_metric_keys
from metricboard.operators.steps import distinct_by_identity
from metricboard.sources.inputs import Sources
from metricboard.sources.table import TableLayout, Table
from metricboard.sources.warehouse import Warehouse
from metricboard.streaming.runner import run_available_now

# How long late rows are accepted after a week ends.
GRACE_PERIOD = timedelta(hours=48)

# Watermarks start at the Unix epoch, so shift all event times forward to avoid dropping weeks before 1970.
_EVENT_TIME_SHIFT = timedelta(days=730_000)

_TABLE = "weekly_counts"
_WEEK_KEY_COLUMNS = ("project_slug", "date_from", "date_to")
_SCHEMA = """
    project_slug string, date_from date, date_to date, member_id string, platform string, username string,
    contributions bigint
"""

# Each batch writes its own partition, which is rewritten if the batch is replayed.
_LAYOUT = TableLayout(
    key=(*_WEEK_KEY_COLUMNS, *IDENTITY_COLUMNS),
    partition_by=("batch",),
    sort_by=_WEEK_KEY_COLUMNS,
)


def emit_closed_weeks(
    activities: DataFrame,
    columns: Sequence[str],
    clock: DataFrame,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return an append stream that emits the distinct ``columns`` of a week's on-time rows when it closes.

    Weeks start on Monday. ``clock`` is a stream of ``reached`` timestamps, each guaranteeing that all earlier
    activities have arrived.

    The event time is the week's closing time rather than ``ts``, and the clock has its own watermark. Spark
    uses the minimum of the two watermarks, so the clock determines when weeks close. Future-dated rows stay
    in state until their week closes, and a week's state is evicted once it is emitted.
    """
    group_columns = ("closes_at", "date_from", "date_to", *columns)
    close_time = col("date_to").cast("timestamp_ntz") + lit(grace_period)
    on_time_rows = (
        activities.withColumn("date_from", trunc("ts", "week"))
        .withColumn("date_to", date_add("date_from", 7))
        .where(col("created_at") < close_time)
        .withColumn("closes_at", utc_to_instant(close_time + lit(_EVENT_TIME_SHIFT)))
        .select(*group_columns)
    )
    heartbeats = clock.select(
        utc_to_instant(col("reached") + lit(_EVENT_TIME_SHIFT)).alias("closes_at")
    )
    # Heartbeats also advance the activity watermark, so weeks still close when the source is idle.
    with_heartbeats = on_time_rows.unionByName(
        heartbeats, allowMissingColumns=True
    ).withWatermark("closes_at", "0 seconds")
    rows = with_heartbeats.unionByName(
        heartbeats.withWatermark("closes_at", "0 seconds"), allowMissingColumns=True
    )
    # closes_at is never null, but referencing it stops Spark from pushing the heartbeat filter below the watermarks.
    return (
        rows.where("date_from IS NOT NULL OR closes_at IS NULL")
        .groupBy(*group_columns)
        .count()
        .drop("closes_at", "count")
    )


def emit_weekly_counts(
    sources: Sources,
    warehouse: Warehouse,
    metric: Metric,
    audience: Audience,
    now: datetime,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Process new activities and append the weeks that have closed by ``now`` to the weekly table.

    The source must contain every row that arrived before ``now``. If ``files_per_batch`` is set, its files
    must be in arrival order. Members and projects are joined after a week is emitted, because Spark can
    only split skewed join keys in batch queries.
    """
    spark = sources.spark
    runs_path = warehouse.path(f"{_TABLE}_runs")
    activities = sources.stream("activities", files_per_batch=files_per_batch)
    current_run = spark.range(1, numPartitions=1).select(
        timestamp_literal(now).alias("reached")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            counts = distinct_by_identity(
                attribute_activities(batch, sources, audience), _WEEK_KEY_COLUMNS
            )
            _table(warehouse).upsert(
                counts.withColumn("batch", lit(batch_id).cast("bigint"))
            )

    def run_stream(clock_rows: DataFrame) -> None:
        clock_rows.write.mode("append").parquet(runs_path)
        arrival_times = activities.select(
            least("created_at", timestamp_literal(now)).alias("reached")
        )
        clock = arrival_times.union(
            spark.readStream.schema(current_run.schema).parquet(runs_path)
        )
        closed_weeks = emit_closed_weeks(
            with_metric_keys(activities, [metric], audience),
            ["segment_id", *IDENTITY_COLUMNS, "hits"],
            clock,
        )
        run_available_now(closed_weeks, process_batch, warehouse, _TABLE, stateful=True)

    if files_per_batch:
        # Drain the backlog first: the clock must not advance to `now` before its final batch.
        run_stream(current_run.limit(0))
    run_stream(current_run)


def read_weekly_counts(warehouse: Warehouse) -> DataFrame:
    """Return distinct key counts per identity and project for all emitted weeks."""
    table = _table(warehouse)
    return (
        table.read().drop("batch")
        if table.exists()
        else create_literal_df(warehouse.spark, [], _SCHEMA)
    )


def _table(warehouse: Warehouse) -> Table:
    return warehouse.table(_TABLE, _LAYOUT)
