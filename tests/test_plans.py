"""Tests for physical plan properties that determine how jobs scale beyond the test data."""

import re
from dataclasses import replace

import pytest

from metricboard import (
    Audience,
    Entry,
    Metric,
    Output,
    Sources,
    contributions,
    leaderboard,
    refresh,
    sync,
)
from metricboard.metrics import ACTIVITIES
from metricboard.operators.requests import answer_requests, resolve_requests
from metricboard.queries import (
    analytics,
    board_steps,
    leaderboards,
    requests,
    results,
    runs,
    syncs,
)
from metricboard.queries.deployment import MAIN_TENANT, periods_today
from metricboard.streaming.late_arrivals import late_change_counts
from tests.samples import WEDNESDAY


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that captures the physical plans of a job's result and every DataFrame it checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(job, *args) -> str:
        job(*args).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return capture_plans


def fact_scans(plans: str) -> list[str]:
    return re.findall(r"Location: .*activities\.parquet.*\n((?:.+\n)+)", plans)


def test_rolling_leaderboard_uses_single_pruned_scan_and_partial_top_k(
    spark, odd_dir, plans_of
):
    plans = plans_of(leaderboards.leaderboard_rolling, spark, odd_dir)
    (scan,) = fact_scans(plans)
    for pushed_filter in (
        "EqualTo(tenant_id",
        "IsNull(deleted_at)",
        "In(type",
        "GreaterThanOrEqual(ts",
        "LessThan(ts",
    ):
        assert pushed_filter in scan
    assert "created_at" not in scan
    assert plans.count("from_json(ArrayType(StructType(StructField(isMainBranch") == 1
    assert "row_number(), 200, Partial" in plans


def test_non_commit_metric_prunes_unused_columns(spark, odd_dir, plans_of):
    (scan,) = fact_scans(
        plans_of(leaderboards.leaderboard_issues_closed, spark, odd_dir)
    )
    assert "attributes" not in scan and "source_id" not in scan


def test_entries_with_same_audience_share_single_scan(week, warehouse, plans_of):
    weekly = Entry("weekly", "weekly", ["activities"], "t1", time_ranges="7d", limit=1)
    yearly = replace(
        weekly,
        name="yearly",
        table="yearly",
        metrics=["commits"],
        projects="alpha",
        time_ranges="ty",
    )
    assert (
        len(
            fact_scans(
                plans_of(
                    lambda: sync(week, warehouse, [weekly, yearly], WEDNESDAY).outcomes
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        leaderboards.backfill_leaderboards,
        requests.serve_requests,
        results.outdated_contexts,
        syncs.pending_contexts,
        analytics.project_period_totals,
        analytics.daily_rolling_totals,
        analytics.pull_request_merge_times,
        results.reimport_inflation,
        board_steps.semi_join_current,
        board_steps.change_from_previous,
        board_steps.percent_total,
        board_steps.project_leaderboard,
        board_steps.stamp_context,
    ],
)
def test_query_avoids_repeated_scans_nested_loop_joins_and_python_udfs(
    spark, odd_dir, plans_of, query
):
    plans = plans_of(query, spark, odd_dir)
    assert len(fact_scans(plans)) <= 1
    # A from_json for anything but isMainBranch would mean a config table is parsed per row instead of once.
    assert not re.search(
        r"CartesianProduct|NestedLoop|EvalPython|SinglePartition|from_json(?![\w(]+isMainB)",
        plans,
    )


def test_metric_with_custom_uuid_key_uses_single_scan(spark, test_data, plans_of):
    sources = Sources(spark, str(test_data / "sf0.001"))
    facts = contributions(
        sources, [ACTIVITIES, Metric("segments", "segment_id")], Audience(MAIN_TENANT)
    )
    assert (
        len(
            fact_scans(
                plans_of(leaderboard, facts, sources.members, periods_today(spark))
            )
        )
        == 1
    )


def test_requests_aggregate_keys_before_range_join(odd, plans_of):
    plans = plans_of(
        answer_requests, odd, resolve_requests(odd.table("calc_requests")), MAIN_TENANT
    )
    aggregate_match = re.search(
        r"Keys .*previous_day.*\nFunctions .*count\(contribution_key", plans
    )
    assert aggregate_match.start() < re.search("Left keys .*time_slice", plans).start()
    assert "row_number(), 1000, Partial" in plans


def test_sql_metric_for_all_contexts_uses_single_date_filtered_scan(
    spark, odd_dir, plans_of
):
    plans = plans_of(runs.sql_metric_all_projects, spark, odd_dir)
    (scan,) = fact_scans(plans)
    assert "GreaterThanOrEqual(ts" in scan and "SinglePartition" not in plans


def test_sql_metric_without_limit_has_no_limit_operator(week, warehouse, plans_of):
    options = {"output": Output.SQL, "sql_folder": runs.METRIC_SQL_FOLDER, "offset": 1}
    entry = Entry("types", "types", ["activity-types"], "t1", "alpha", "7d", **options)
    (plan,) = filter(
        fact_scans,
        plans_of(refresh, week, warehouse, entry, WEDNESDAY).split(
            "== Physical Plan =="
        ),
    )
    assert not re.search("Limit|TakeOrdered|SinglePartition", plan)


def test_late_change_stream_has_no_joins(odd, plans_of):
    assert "Join" not in plans_of(late_change_counts, odd.stream("activity_changes"))
