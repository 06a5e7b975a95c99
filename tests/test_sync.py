"""Tests for sync frequency, dry runs, overrides, failures and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from metricboard import Entry, Metric, SettingError, SyncError, sync
from metricboard.operators.ledger import metric_freshness
from metricboard.operators.projects import ProjectResolver
from metricboard.plans.maintenance import update_ledger_from_task_log
from metricboard.plans.sync import outcome_log, selected_projects, task_log
from metricboard.reports.progress import summarize_runs
from metricboard.sources import schemas
from metricboard.sources.table import Table
from metricboard.streaming.backlog import retry_backlog, update_retry_backlog
from tests.samples import WEDNESDAY, list_files, make_df

ENTRY = Entry(
    "weekly", "boards", ["activities"], "t1", time_ranges="7d", max_frequency="48h"
)


def read_ledger(warehouse):
    return dict(warehouse.ledger().read().collect())


def outcomes(report):
    return {
        (row.metric, row.project_slug): row.outcome for row in report.outcomes.collect()
    }


def make_failing_metric(name):
    return Metric(name, key=raise_error("made-up failure"))


def test_metric_is_due_only_after_sync_interval_is_exceeded(week, warehouse):
    sync(week, warehouse, [ENTRY], WEDNESDAY)
    at_boundary = WEDNESDAY + timedelta(hours=48)
    assert set(outcomes(sync(week, warehouse, [ENTRY], at_boundary)).values()) == {
        "not_due"
    }
    assert read_ledger(warehouse) == {"weekly:boards:activities": WEDNESDAY}

    after_boundary = at_boundary + timedelta(microseconds=1)
    assert set(outcomes(sync(week, warehouse, [ENTRY], after_boundary)).values()) == {
        "skipped"
    }
    assert read_ledger(warehouse) == {"weekly:boards:activities": after_boundary}
    log_rows = (
        outcome_log(warehouse)
        .read()
        .select("synced_at", "outcome")
        .distinct()
        .collect()
    )
    assert sorted(log_rows) == [
        (WEDNESDAY, "calculated"),
        (at_boundary, "not_due"),
        (after_boundary, "skipped"),
    ]


def test_dry_run_counts_tasks_and_reports_problems_without_writing(week, warehouse):
    metrics = ["commits", " commits ", "stars", None]
    invalid_entry = replace(
        ENTRY, metrics=metrics, time_ranges="7d,ap,c,y", max_frequency="2d"
    )
    report = sync(
        week,
        warehouse,
        [ENTRY, replace(invalid_entry, name="sloppy")],
        WEDNESDAY,
        dry_run=True,
    )
    assert sorted(report.sizes.collect()) == [
        ("sloppy", 1, 2, 2, 4, 0, 0),
        ("weekly", 1, 2, 1, 2, 2, 2),
    ]
    invalid_settings = [problem.setting for problem in report.problems]
    assert invalid_settings == [
        "metrics",
        "time_ranges",
        "time_ranges",
        "max_frequency",
    ]
    assert not Path(warehouse.location).exists()


def test_failing_entry_is_omitted_from_ledger_and_does_not_block_others(
    week, warehouse
):
    failing_entry = replace(
        ENTRY, name="broken", table="other", metrics=[make_failing_metric("faulty")]
    )
    with pytest.raises(SyncError, match="broken"):
        sync(week, warehouse, [failing_entry, ENTRY], WEDNESDAY)
    assert read_ledger(warehouse) == {"weekly:boards:activities": WEDNESDAY}
    assert not failing_entry.table_in(warehouse).exists()
    log_rows = (
        outcome_log(warehouse)
        .read()
        .select("entry_name", "outcome")
        .distinct()
        .collect()
    )
    assert sorted(log_rows) == [("broken", "failed"), ("weekly", "calculated")]


def test_restart_calculates_only_missing_metrics(week, warehouse):
    later = WEDNESDAY + timedelta(hours=1)
    failing_entry = replace(
        ENTRY,
        metrics=["activities", make_failing_metric("commits"), "pr-comments"],
        projects="alpha",
    )
    with pytest.raises(SyncError):
        sync(week, warehouse, [failing_entry], WEDNESDAY, metrics_per_pass=1)
    report = sync(
        week,
        warehouse,
        [replace(failing_entry, metrics=["activities", "commits", "pr-comments"])],
        later,
    )

    expected_times = {
        "activities": WEDNESDAY,
        "commits": later,
        "pr-comments": WEDNESDAY,
    }
    assert outcomes(report)["activities", "alpha"] == "not_due"
    assert (
        dict(
            ENTRY.table_in(warehouse)
            .read()
            .select("metric", "last_calculated_at")
            .collect()
        )
        == expected_times
    )
    assert read_ledger(warehouse) == {
        f"weekly:boards:{metric}": time for metric, time in expected_times.items()
    }


def test_interruption_between_write_and_ledger_update_does_not_cause_recalculation(
    week, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", interrupt)
        sync(week, warehouse, [ENTRY], WEDNESDAY)
    files_before = list_files(ENTRY.table_in(warehouse).data_path)
    later = WEDNESDAY + timedelta(hours=1)
    assert set(outcomes(sync(week, warehouse, [ENTRY], later)).values()) == {"skipped"}
    assert read_ledger(warehouse) == {"weekly:boards:activities": later}
    assert list_files(ENTRY.table_in(warehouse).data_path) == files_before


def test_failed_metrics_are_retried_in_isolation_and_logged_for_summary_and_backlog(
    week, warehouse
):
    def simulate_timeout(_entry, metric, attempt):
        if (metric, attempt) == ("commits", 1):
            raise TimeoutError("made-up delay")

    entry = replace(
        ENTRY, metrics=["activities", "commits", make_failing_metric("faulty")]
    )
    with pytest.raises(SyncError, match="faulty of weekly"):
        sync(
            week,
            warehouse,
            [entry],
            WEDNESDAY,
            retries=1,
            precheck=simulate_timeout,
            run_id=7,
        )
    assert set(read_ledger(warehouse)) == {
        "weekly:boards:activities",
        "weekly:boards:commits",
    }

    log_df = task_log(warehouse).read()
    columns = (
        "split_part(metric_name, ':', 3)",
        "attempt",
        "exit_code",
        "rows_written",
        "error_text LIKE '%made-up%'",
    )
    assert sorted(
        log_df.where("project_slug = 'alpha' AND started_at < finished_at")
        .selectExpr(*columns)
        .collect()
    ) == [
        ("activities", 1, 0, 3, None),
        ("commits", 1, 1, 0, True),
        ("commits", 2, 0, 2, None),
        ("faulty", 1, 1, 0, True),
        ("faulty", 2, 1, 0, True),
    ]
    count_columns = ("n_calculated", "n_skipped", "n_failed", "n_retries")
    summary_df = (
        summarize_runs(log_df).orderBy("metric_name").select("run_id", *count_columns)
    )
    assert summary_df.collect() == [(7, 2, 0, 0, 0), (7, 1, 1, 0, 2), (7, 0, 0, 2, 2)]
    update_retry_backlog(
        week.replace(task_runs=task_log(warehouse).stream()), warehouse
    )
    backlog_df = retry_backlog(warehouse).read().select("metric_name", "n_bad_attempts")
    assert backlog_df.collect() == [("weekly:boards:faulty", 2)] * 2


@pytest.mark.parametrize(
    ("settings", "rebuild"),
    [({"limit": -1}, False), ({"projects": "sql:SELECT nothing"}, True)],
)
def test_invalid_setting_leaves_entry_table_and_ledger_rows_unchanged(
    week, warehouse, settings, rebuild
):
    all_time_entry = replace(
        ENTRY, name="ever", time_ranges="a", max_frequency=None, cleanup=True
    )
    sync(week, warehouse, [ENTRY, all_time_entry], WEDNESDAY)
    files_before = list_files(ENTRY.table_in(warehouse).data_path)
    ledger_before = read_ledger(warehouse)

    other_entry = replace(ENTRY, name="other", table="other")
    tomorrow = WEDNESDAY + timedelta(days=1)
    assert sync(
        week,
        warehouse,
        [ENTRY, replace(all_time_entry, **settings), other_entry],
        tomorrow,
        rebuild=rebuild,
    ).problems
    assert list_files(ENTRY.table_in(warehouse).data_path) == files_before
    assert read_ledger(warehouse) == {
        **ledger_before,
        "other:other:activities": tomorrow,
    }
    assert other_entry.table_in(warehouse).read().count() == 4


def test_entry_without_tenant_reports_empty_and_preserves_existing_leaderboards(
    week, warehouse
):
    entry = replace(ENTRY, force=True, max_frequency=None)
    sync(week, warehouse, [entry], WEDNESDAY)
    assert set(
        outcomes(
            sync(week, warehouse, [replace(entry, tenant_id=None)], WEDNESDAY)
        ).values()
    ) == {"empty"}
    assert entry.table_in(warehouse).read().count() == 4


def test_rebuild_overwrites_shared_table_once(week, warehouse):
    sync(week, warehouse, [replace(ENTRY, time_ranges="ty")], WEDNESDAY)
    sync(
        week,
        warehouse,
        [ENTRY, replace(ENTRY, name="ever", time_ranges="a", limit=1)],
        WEDNESDAY,
        rebuild=True,
    )
    assert dict(
        ENTRY.table_in(warehouse).read().groupBy("time_range").count().collect()
    ) == {"7d": 4, "a": 2}


@pytest.mark.parametrize(
    "options",
    [
        {"projects": "top:ten"},
        {"time_ranges": "7d,ap"},
        {"metrics_per_pass": 0},
        {"retries": -1},
    ],
)
def test_rejects_invalid_run_options(week, warehouse, options):
    with pytest.raises(SettingError):
        sync(week, warehouse, [ENTRY], WEDNESDAY, **options)


@pytest.mark.parametrize(
    ("selector", "slugs"),
    [
        ("all", ["Beta-X", "alpha"]),
        ("top:0", ["alpha"]),
        ("top:5000000000", ["Beta-X", "alpha"]),
        (" all", ["all"]),
        ("007, x ,,x", ["007", "x"]),
        (
            "sql:SELECT upper(project_slug) FROM Subprojects WHERE id RLIKE '^s[3-5]{1}' -- last three\n;",
            ["BETA-X"],
        ),
    ],
)
def test_project_selectors(week, selector, slugs):
    assert (
        sorted(
            row.project_slug
            for row in ProjectResolver(week, WEDNESDAY).select(selector).collect()
        )
        == slugs
    )


def test_invalid_selectors_are_reported_unless_overridden(week):
    selectors = [
        "top: 1",
        "sql:DROP TABLE IF EXISTS subprojects",
        "sql:SELECT CAST(id AS int) FROM subprojects",
        None,
    ]
    entries = [
        replace(ENTRY, name=str(i), projects=selector)
        for i, selector in enumerate(selectors)
    ]
    selections_df, problems = selected_projects(week, entries, WEDNESDAY)
    assert selections_df.isEmpty() and [problem.entry_name for problem in problems] == [
        "0",
        "1",
        "2",
        "3",
    ]
    selections_df, problems = selected_projects(
        week, entries, WEDNESDAY, projects="alpha"
    )
    assert selections_df.count() == 4 and not problems


def test_missing_ledger_is_treated_as_empty(spark):
    entries_df = make_df(
        spark,
        [("weekly", "boards", ["commits"], "all", "7d", "1h")],
        schemas.CALC_ENTRIES_SCHEMA,
    )
    assert metric_freshness(entries_df, None, WEDNESDAY).select(
        "status", "due"
    ).collect() == [("never_synced", True)]


def test_task_log_merge_creates_ledger_and_is_idempotent(spark, warehouse):
    first_run_at = datetime(2023, 11, 1)
    second_run_at = datetime(2023, 11, 2)
    attempts = [
        (1, "retried", "alpha", "7d", 1, first_run_at, first_run_at, 1),
        (1, "retried", "alpha", "7d", 2, first_run_at, first_run_at, 66),
        (2, "retried", "alpha", "7d", 1, second_run_at, second_run_at, 1),
        (1, "half done", "alpha", "7d", 1, first_run_at, first_run_at, 0),
        (1, "half done", "alpha", "y", 1, first_run_at, None, None),
    ]
    for _ in range(2):
        update_ledger_from_task_log(
            warehouse.ledger(), make_df(spark, attempts, schemas.TASK_RUNS_SCHEMA)
        )
        assert read_ledger(warehouse) == {"retried": first_run_at}
