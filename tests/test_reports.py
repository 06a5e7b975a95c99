"""Tests for period and health reports against hand-calculated values for one week of sample data."""

from dataclasses import astuple
from datetime import date, datetime, timedelta

import pytest

from metricboard import STANDARD_METRICS, Audience, Bots, Period, contributions
from metricboard.metrics import ACTIVITIES, PR_COMMENTS
from metricboard.operators.contexts import expand_contexts
from metricboard.operators.projects import all_projects
from metricboard.operators.sliding import sliding_totals
from metricboard.reports import contributors, estimates, health, projects
from metricboard.session import checkpoint
from metricboard.sources import schemas
from metricboard.streaming.boards import find_affected_contexts
from tests.comparison import assert_same_rows
from tests.samples import ONE_WEEK_TABLES, WEDNESDAY, make_activity, make_df

MONDAY = date(2023, 11, 6)
WEEK = Period("7d", MONDAY, MONDAY + timedelta(7))
WEEK_BEFORE = Period("7dp", MONDAY - timedelta(7), MONDAY)

# Prepend enough empty weeks to push the populated week past the first word of the period bitmask.
WEEKS = [
    *(
        Period(f"w{n}", MONDAY - timedelta(7 * n + 7), MONDAY - timedelta(7 * n))
        for n in range(3, 73)
    ),
    WEEK,
]


@pytest.fixture(scope="module")
def facts(week):
    """Return project alpha's activity contributions.

    In the test week, ann and bob each have three contribution keys (one of them shared) and m3 has one.
    """
    return checkpoint(
        contributions(week, [ACTIVITIES], Audience("t1"), projects=["alpha"])
    )


def collect_week_rows(report, *columns):
    return report.where("time_range = '7d'").select(*columns).collect()


def with_activities(week, *rows):
    return week.replace(
        activities=make_df(week.spark, list(rows), schemas.ACTIVITIES_SCHEMA)
    )


def make_stored_board(slug, *rows, **fields):
    """Build the test week's stored leaderboard from (row_number, member_id, username, contributions) tuples."""
    context = dict(
        zip(("time_range", "date_from", "date_to"), astuple(WEEK)),
        metric="activities",
        project_slug=slug,
    )
    common = {
        **context,
        "last_calculated_at": WEDNESDAY,
        "platform": "forge",
        "all_contributors": len(rows),
        **fields,
    }
    return [
        {
            **common,
            **dict(zip(("row_number", "member_id", "username", "contributions"), row)),
        }
        for row in rows
    ]


def test_period_totals(week, facts):
    contexts = expand_contexts(["activities"], all_projects(week.subprojects), WEEKS)
    columns = (
        "contributions",
        "contributors",
        "prev_contributions",
        "prev_contributors",
        "change_from_previous",
    )
    report = projects.compute_period_totals(facts, WEEKS, contexts)
    rows = collect_week_rows(report, "project_slug", *columns)
    assert sorted(rows) == [("Beta-X", 0, 0, 0, 0, None), ("alpha", 6, 3, 4, 3, 50)]


def test_bot_shares(week):
    report = projects.compute_bot_shares(
        contributions(week, [ACTIVITIES], Audience("t1", Bots.ANY), projects=["alpha"]),
        WEEKS,
    )
    rows = collect_week_rows(
        report, "without_bots", "bots_only", "with_bots", "unclassified", "bot_percent"
    )
    assert_same_rows(rows, [(6, 1, 7, 1, 100 / 7)])


def test_concentration(facts):
    report = projects.compute_concentration(facts, WEEKS, tops=(1, 2))
    rows = collect_week_rows(
        report,
        "n_contributors",
        "credited",
        "n_for_half",
        "top1_percent",
        "top2_percent",
    )
    assert_same_rows(rows, [(3, 7, 2, 300 / 7, 600 / 7)])


def test_top_members_aggregates_across_projects(week):
    report = contributors.top_members(
        contributions(week, [ACTIVITIES], Audience("t1")), WEEKS, 2
    )
    total_columns = ("all_contributions", "all_members")
    rows = collect_week_rows(
        report, "row_number", "member_id", "contributions", "n_projects", *total_columns
    )
    assert sorted(rows) == [(1, "m1", 4, 2, 7, 3), (2, "m2", 3, 1, 7, 3)]


def test_turnover(week, facts):
    periods = [
        *WEEKS,
        Period("next", WEEK.date_to, WEEK.date_to + timedelta(7)),
        WEEK_BEFORE,
    ]
    report = contributors.turnover(
        facts, periods, all_projects(week.subprojects)
    ).where("n_active > 0")
    rows = report.select(
        "time_range", "n_active", "n_new", "n_retained", "n_returning", "n_lapsed"
    ).collect()
    assert sorted(rows) == [
        ("7d", 3, 0, 3, 0, 0),
        ("7dp", 3, 3, 0, 0, 0),
        ("next", 1, 0, 1, 0, 2),
    ]


def test_estimates_and_affected_contexts_support_many_periods(facts):
    report = estimates.estimate_period_totals(estimates.daily_sketches(facts), WEEKS)
    assert report.select(
        "time_range", "approx_contributions", "approx_contributors"
    ).collect() == [("7d", 6, 3)]
    assert find_affected_contexts(facts, WEEKS).collect() == [
        ("activities", "alpha", *astuple(WEEK))
    ]


def test_rank_changes(facts):
    report = contributors.rank_changes(facts, [WEEK, WEEK_BEFORE])
    assert_same_rows(
        collect_week_rows(
            report,
            "member_id",
            "username",
            "status",
            "place",
            "prev_place",
            "places_gained",
        ),
        [
            ("m1", "ann", "stayed", 1, 1, 0),
            ("m2", "bob", "entered", 2, None, None),
            ("m2", "bob2", "left", None, 2, None),
            ("m3", None, "entered", 3, None, None),
            ("m3", None, "left", None, 3, None),
        ],
    )


def test_scorecards(week):
    facts = contributions(week, STANDARD_METRICS, Audience("t1"), projects=["alpha"])
    report = contributors.scorecards(
        facts, [WEEK], ["activities", "commits", "issues-closed", "pr-comments"]
    )
    rows = collect_week_rows(
        report, "member_id", "activities", "commits", "issues_closed", "pr_comments"
    )
    assert sorted(rows) == [("m1", 3, 1, 1, 0), ("m2", 3, 1, 0, 2), ("m3", 1, 0, 0, 0)]


def test_cohorts(week):
    events = [("m1", 1), ("m2", 3), ("m1", 8), ("m3", 9)]
    rows = [
        make_activity(
            month, member, "ann", "issue-comment", ts=datetime(2023, month, 5)
        )
        for member, month in events
    ]
    report = contributors.cohorts(
        contributions(with_activities(week, *rows), [ACTIVITIES], Audience("t1"))
    )
    rows = report.selectExpr(
        "month(cohort)", "quarters_since", "n_active", "cohort_size", "retention"
    ).collect()
    assert sorted(rows) == [(1, 0, 2, 2, 1.0), (1, 2, 1, 2, 0.5), (7, 0, 1, 1, 1.0)]


def test_daily_totals(facts):
    report = sliding_totals(
        facts.selectExpr("*", "to_date(ts) AS day"), ["7d"], MONDAY, date(2023, 11, 9)
    )
    rows = report.selectExpr("day(as_of)", "contributions", "contributors").collect()
    assert sorted(rows) == [(6, 4, 3), (7, 4, 3), (8, 9, 4), (9, 7, 3)]


def test_merge_times(week):
    events = [("opened", "a", 0), ("merged", "a", 2), ("opened", "c", 4)]
    events += [("merged", "b", 1), ("opened", "b", 3), ("merged", "b", 9)]
    rows = [
        make_activity(
            n,
            "m1",
            "ann",
            f"pull_request-{action}",
            url=f"{url}#{n}",
            ts=datetime(2023, 11, 7, hour),
        )
        for n, (action, url, hour) in enumerate(events)
    ]
    report = projects.compute_merge_times(
        contributions(with_activities(week, *rows), STANDARD_METRICS, Audience("t1")),
        [WEEK],
    )
    assert collect_week_rows(
        report, "n_opened", "n_merged", "median_hours", "p90_hours"
    ) == [(3, 2, 2.0, 6.0)]


def test_audit_sets_only_the_matching_flag_for_each_defect(spark):
    first = (1, "m1", "ann", 5)
    second = (2, "m2", "bob", 4)
    boards = [
        *make_stored_board("sound", first, second),
        *make_stored_board("has_gaps", first, (3, *second[1:])),
        *make_stored_board("cut_short", first, second, all_contributors=3),
        *make_stored_board("out_of_order", first, (*second[:3], 6)),
        *make_stored_board("mixed_totals", first, all_contributions=9),
        *make_stored_board("mixed_totals", second, all_contributions=8),
        *make_stored_board("repeated_identity", first, (2, *first[1:])),
    ]
    report = health.audit_stored_boards(
        make_df(spark, boards, schemas.STORED_BOARDS_SCHEMA), limit=200
    ).collect()
    assert len(report) == 6
    assert all(
        [flag for flag, value in row.asDict().items() if value is True]
        == [row.project_slug]
        for row in report
    )


def test_late_arrivals_and_deletes_mark_boards_outdated(spark, week):
    after_refresh = WEDNESDAY + timedelta(hours=1)
    sources = with_activities(
        week,
        make_activity(1, "m1", "ann", "issue-comment"),
        make_activity(2, "m1", "ann", "issue-comment", created_at=after_refresh),
        make_activity(
            3,
            "m1",
            "ann",
            "issue-comment",
            created_at=after_refresh,
            ts=datetime(2023, 10, 30),
        ),
        make_activity(
            4,
            "m1",
            "ann",
            "issue-comment",
            created_at=after_refresh,
            ts=datetime(2023, 10, 29),
        ),
        make_activity(
            5,
            "m1",
            "ann",
            "issue-comment",
            created_at=after_refresh,
            deleted_at=after_refresh,
        ),
        make_activity(6, "m1", "ann", "issue-comment", deleted_at=after_refresh),
    )
    rows = [
        *make_stored_board("alpha", (1, "m1", "ann", 2)),
        *make_stored_board("Beta-X", (1, "m1", "ann", 1)),
    ]
    boards = make_df(spark, rows, schemas.STORED_BOARDS_SCHEMA)
    report = health.outdated(sources, boards, Audience("t1"))
    assert collect_week_rows(report, "project_slug", "n_late", "n_deleted") == [
        ("alpha", 2, 1)
    ]


def test_board_drift(spark, week):
    board = make_stored_board(
        "alpha",
        (1, "m1", "ann", 3),
        (2, "m2", "bob", 2),
        (3, "m9", "gone", 1),
        all_contributions=5,
    )
    report = health.compute_board_drift(
        week,
        make_df(spark, board, schemas.STORED_BOARDS_SCHEMA),
        Audience("t1"),
        limit=200,
    )
    rows = collect_week_rows(
        report,
        "n_stored",
        "n_fresh",
        "n_same",
        "n_changed",
        "n_added",
        "n_removed",
        "fresh_total",
    )
    assert rows == [(3, 3, 1, 1, 1, 1, 6)]


def test_reimported_comment_inflates_count_and_swaps_ranks(week):
    comment = {**ONE_WEEK_TABLES["activities"][6], "source_id": "77"}
    rows = [
        comment,
        {**comment, "id": "b7", "created_at": WEDNESDAY},
        make_activity(1, "m1", "ann", comment["type"]),
    ]
    report = health.reimport_effects(
        with_activities(week, *rows), [PR_COMMENTS], Audience("t1"), [WEEK]
    )
    columns = ("row_number", "contributions", "all_contributions")
    rows = collect_week_rows(
        report, "username", *columns, *(f"corrected_{name}" for name in columns)
    )
    assert sorted(rows) == [("ann", 2, 1, 3, 1, 1, 2), ("bob", 1, 2, 3, 2, 1, 2)]
