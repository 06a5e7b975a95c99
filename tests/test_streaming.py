"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metricboard import Audience, Entry, Sources
from metricboard.metrics import ACTIVITIES
from metricboard.queries import streams
from metricboard.queries.deployment import MAIN_TENANT, NIGHTLY, NOW
from metricboard.sources import schemas
from metricboard.sources.table import Table
from metricboard.streaming.backlog import retry_backlog, update_retry_backlog
from metricboard.streaming.boards import follow_changes
from metricboard.streaming.late_arrivals import late_arrivals, update_late_arrivals
from metricboard.streaming.rolling import rolling_totals, update_rolling_totals
from metricboard.streaming.weekly import emit_weekly_counts, read_weekly_counts
from tests.comparison import assert_matches_sql
from tests.samples import (
    ONE_WEEK_TABLES,
    WEDNESDAY,
    make_activity,
    make_arrow_table,
    corrupt_files,
    list_files,
    make_edge_case_tables,
    write_tables,
)

TABLES = make_edge_case_tables()
AUDIENCE = Audience(MAIN_TENANT)


class FileStreamSource:
    """A test data directory where one table receives Parquet files incrementally and the rest are static."""

    def __init__(self, spark, base_dir: Path, name: str, tables=TABLES):
        static_tables = {
            table_name: rows
            for table_name, rows in tables.items()
            if table_name != name
        }
        self.data_dir = write_tables(base_dir / "data", **static_tables)
        self.sources = Sources(spark, self.data_dir)
        self._fields, self._folder, self._files = (
            schemas.SCHEMAS_BY_TABLE[name],
            Path(self.data_dir) / f"{name}.parquet",
            0,
        )
        self._folder.mkdir()

    def deliver(self, *chunks: list) -> None:
        for rows in chunks:
            self._files += 1
            path = self._folder / f"part-{self._files}.parquet"
            pq.write_table(make_arrow_table(rows, self._fields), path)
            os.utime(path, (NOW.timestamp() + self._files,) * 2)


@pytest.fixture
def fail_once_after(monkeypatch):
    """Make the next call to a Table method fail after writing, forcing the micro-batch to be replayed."""

    def inject_failure(method_name: str) -> None:
        original_write = getattr(Table, method_name)

        def write_and_fail(*args, **kwargs):
            monkeypatch.undo()
            original_write(*args, **kwargs)
            raise RuntimeError("made-up failure")

        monkeypatch.setattr(Table, method_name, write_and_fail)

    return inject_failure


def test_weekly_counts_across_multiple_batches_and_runs(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "activities")
    cutoff = NOW - timedelta(days=20)
    rows = sorted(TABLES["activities"], key=lambda row: row["created_at"])
    cutoff_index = sum(row["created_at"] < cutoff for row in rows)
    source.deliver(rows[:300], rows[300:600], rows[600:cutoff_index])
    emit_weekly_counts(
        source.sources, warehouse, ACTIVITIES, AUDIENCE, cutoff, files_per_batch=1
    )
    assert max(row.date_to for row in read_weekly_counts(warehouse).collect()) == date(
        2025, 5, 5
    )

    source.deliver(rows[cutoff_index:])
    emit_weekly_counts(source.sources, warehouse, ACTIVITIES, AUDIENCE, NOW)
    assert assert_matches_sql(
        read_weekly_counts(warehouse), source.data_dir, streams.STREAM_WEEKLY_COUNTS_SQL
    )


def test_weekly_window_closes_without_new_data_and_evicts_its_state(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "activities", ONE_WEEK_TABLES)
    close_time = datetime(2023, 11, 15)
    future_activity = make_activity(
        2, "m2", "bob", "issue-comment", ts=datetime(2037, 1, 5)
    )
    source.deliver([make_activity(1, "m1", "ann", "issue-comment"), future_activity])
    emit_weekly_counts(
        source.sources,
        warehouse,
        ACTIVITIES,
        Audience("t1"),
        close_time - timedelta(seconds=1),
    )
    assert read_weekly_counts(warehouse).isEmpty()

    emit_weekly_counts(
        source.sources, warehouse, ACTIVITIES, Audience("t1"), close_time
    )
    assert read_weekly_counts(warehouse).select(
        "member_id", "contributions"
    ).collect() == [("m1", 1)]
    checkpoint_dir = warehouse.path("weekly_counts_position")
    assert spark.read.format("state-metadata").load(checkpoint_dir).count() == 1
    assert spark.read.format("statestore").load(checkpoint_dir).select(
        "key.date_from"
    ).collect() == [(date(2037, 1, 5),)]


def test_emits_weeks_before_unix_epoch(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "activities", ONE_WEEK_TABLES)
    pre_epoch_ts = datetime(1969, 12, 20)
    source.deliver(
        [
            make_activity(
                1,
                "m1",
                "ann",
                "issue-comment",
                ts=pre_epoch_ts,
                created_at=pre_epoch_ts,
            )
        ]
    )
    emit_weekly_counts(source.sources, warehouse, ACTIVITIES, Audience("t1"), WEDNESDAY)
    assert read_weekly_counts(warehouse).select(
        "date_from", "contributions"
    ).collect() == [(date(1969, 12, 15), 1)]


def test_rolling_totals_with_late_rows_and_a_replayed_batch(
    spark, warehouse, tmp_path, fail_once_after
):
    source = FileStreamSource(spark, tmp_path, "activities")
    rows = TABLES["activities"]
    source.deliver(rows[:1000], rows[1000:1480], rows[1480:])
    fail_once_after("append")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        update_rolling_totals(
            source.sources, warehouse, ACTIVITIES, AUDIENCE, files_per_batch=1
        )
    update_rolling_totals(
        source.sources, warehouse, ACTIVITIES, AUDIENCE, files_per_batch=1
    )
    assert assert_matches_sql(
        rolling_totals(warehouse).read(),
        source.data_dir,
        streams.STREAM_ROLLING_TOTALS_SQL,
    )


def test_late_arrivals_deduplicate_changes_regardless_of_delay(
    spark, warehouse, tmp_path, fail_once_after
):
    source = FileStreamSource(spark, tmp_path, "activity_changes")
    rows = TABLES["activity_changes"]
    source.deliver(rows[:80])
    fail_once_after("upsert")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        update_late_arrivals(source.sources, warehouse)
    source.deliver(rows[80:], rows[:30])
    update_late_arrivals(source.sources, warehouse, files_per_batch=1)
    assert assert_matches_sql(
        late_arrivals(warehouse).read(),
        source.data_dir,
        streams.STREAM_LATE_ARRIVALS_SQL,
    )


def test_retry_backlog_is_independent_of_log_order(
    spark, warehouse, tmp_path, fail_once_after
):
    source = FileStreamSource(spark, tmp_path, "task_runs")
    rows = TABLES["task_runs"]
    source.deliver(rows[:15], rows[15:40], rows[40:])
    fail_once_after("update")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        update_retry_backlog(source.sources, warehouse, files_per_batch=1)
    update_retry_backlog(source.sources, warehouse, files_per_batch=1)
    assert assert_matches_sql(
        retry_backlog(warehouse).read(),
        source.data_dir,
        streams.STREAM_RETRY_BACKLOG_SQL,
    )


def test_leaderboards_handle_out_of_order_changes(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "activity_changes")
    rows = TABLES["activity_changes"]
    entry = replace(NIGHTLY, cleanup=False)
    source.deliver(rows[:90], rows[90:])
    follow_changes(source.sources, warehouse, entry, NOW, files_per_batch=1)
    leaderboards_df = entry.table_in(warehouse).read().drop("last_calculated_at")
    assert assert_matches_sql(
        leaderboards_df, source.data_dir, streams.STREAM_REFRESH_SQL
    )


def test_recalculates_only_affected_leaderboards_and_ignores_duplicate_changes(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "activity_changes", ONE_WEEK_TABLES)
    later = WEDNESDAY + timedelta(hours=1)
    entry = Entry(
        "live",
        "boards",
        ["commits", "issues-closed", "prs-merged"],
        "t1",
        time_ranges="7d",
    )
    table = entry.table_in(warehouse)
    follow_changes(source.sources, warehouse, entry, WEDNESDAY)

    # One deleted row falls in a comparison window; the other is the only activity for its leaderboard.
    deleted_rows = [
        row for row in ONE_WEEK_TABLES["activities"] if row["id"] in ("a10", "a19")
    ]
    soft_delete_fields = {"changed_at": later, "deleted_at": later}
    changes = [
        {**row, **soft_delete_fields, "change_id": i}
        for i, row in enumerate(deleted_rows)
    ]
    source.deliver(changes)
    follow_changes(source.sources, warehouse, entry, later)
    stored_df = (
        table.read()
        .where("row_number = 1")
        .select("metric", "prev_contributions", "last_calculated_at")
    )
    assert sorted(stored_df.collect()) == [
        ("commits", 0, WEDNESDAY),
        ("issues-closed", 1, later),
    ]

    files_before = list_files(table.data_path)
    source.deliver(changes)
    follow_changes(source.sources, warehouse, entry, later + timedelta(hours=1))
    assert list_files(table.data_path) == files_before


def test_micro_batch_does_not_read_source_table_or_unaffected_buckets(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "activity_changes", ONE_WEEK_TABLES)
    entry = Entry("live", "boards", ["activities"], "t1", time_ranges="7d")
    follow_changes(source.sources, warehouse, entry, WEDNESDAY)
    fact_files = Path(warehouse.location).glob("live_facts_*/data/*/*.parquet")
    assert (
        corrupt_files(
            [
                file
                for file in fact_files
                if "a19" not in pq.ParquetFile(file).read()["id"].to_pylist()
            ]
        )
        > 3
    )
    assert corrupt_files([Path(source.data_dir) / "activities.parquet"])

    moved_activity = make_activity(
        19,
        "m2",
        "bob",
        "pull_request-merged",
        segment_id="s3",
        change_id=1,
        changed_at=WEDNESDAY,
    )
    source.deliver([moved_activity])
    follow_changes(source.sources, warehouse, entry, WEDNESDAY)
    assert entry.table_in(warehouse).read().where("project_slug = 'Beta-X'").select(
        "username"
    ).collect() == [("bob",)]
