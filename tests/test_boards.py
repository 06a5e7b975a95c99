"""Test leaderboards against hand-computed results and a brute-force reference implementation."""

from dataclasses import astuple
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, to_date

from metricboard import (
    Audience,
    Bots,
    Period,
    SettingError,
    Sources,
    contributions,
    leaderboard,
    resolve_periods,
)
from metricboard.columns import SCOPE_COLUMNS
from metricboard.functions.activity import on_main_branch
from metricboard.metrics import ACTIVITIES, STANDARD_METRICS, Metric
from metricboard.operators.counting import count_distinct_keys
from metricboard.queries.deployment import MAIN_TENANT, TODAY
from tests import brute_force, samples
from tests.comparison import assert_same_rows

LAST_WEEK = [Period("7d", date(2023, 11, 6), date(2023, 11, 13))]
MANY_PERIODS = [
    Period(
        "c",
        TODAY - timedelta(7 * weeks_ago + 10 * (weeks_ago % 9)),
        TODAY - timedelta(7 * weeks_ago),
    )
    for weeks_ago in range(70)
]


def expected_boards(periods):
    tables = samples.make_edge_case_tables()
    return [
        row
        for period in periods
        for row in brute_force.boards(tables, MAIN_TENANT, *astuple(period))
    ]


def test_weekly_boards_match_hand_computed_results(week):
    boards = leaderboard(
        contributions(week, STANDARD_METRICS, Audience("t1")), week.members, LAST_WEEK
    )
    measures = [
        "contributions",
        "prev_contributions",
        "all_contributions",
        "percent_total",
        "change_from_previous",
    ]
    assert_same_rows(
        boards.select(
            "project_slug",
            "metric",
            "row_number",
            "member_id",
            *measures,
            "all_contributors",
        ).collect(),
        [
            ("alpha", "activities", 1, "m1", 3, 2, 6, 50.0, 50.0, 3),
            ("alpha", "activities", 2, "m2", 3, 0, 6, 50.0, 100.0, 3),
            ("alpha", "activities", 3, "m3", 1, 0, 6, 100 / 6, 100.0, 3),
            ("alpha", "commits", 1, "m1", 1, 0, 1, 100.0, 100.0, 2),
            ("alpha", "commits", 2, "m2", 1, 0, 1, 100.0, 100.0, 2),
            ("alpha", "issues-closed", 1, "m1", 1, 2, 1, 100.0, -50.0, 1),
            ("alpha", "pr-comments", 1, "m2", 2, 0, 2, 100.0, 100.0, 1),
            ("Beta-X", "activities", 1, "m1", 1, 0, 1, 100.0, 100.0, 1),
            ("Beta-X", "prs-merged", 1, "m1", 0, 0, 0, None, 100.0, 1),
        ],
    )


def test_all_ranges_match_per_period_brute_force_results(spark, odd):
    periods = resolve_periods(spark, "all", TODAY)
    boards = leaderboard(
        contributions(odd, STANDARD_METRICS, Audience(MAIN_TENANT)),
        odd.members,
        periods,
    )
    assert_same_rows(boards.collect(), expected_boards(periods))


@pytest.mark.parametrize("periods", [MANY_PERIODS[:45], MANY_PERIODS])
def test_supports_periods_spanning_multiple_bitmask_words(odd, periods):
    facts = contributions(odd, STANDARD_METRICS, Audience(MAIN_TENANT))
    expected = expected_boards(periods)
    assert_same_rows(leaderboard(facts, odd.members, periods).collect(), expected)
    assert_same_rows(
        count_distinct_keys(facts, periods, SCOPE_COLUMNS).collect(),
        list({(*row[:5], row[13]) for row in expected}),
    )


def test_on_main_branch_requires_valid_json_object_with_flag_set(spark):
    flag = '"isMainBranch":true'
    accepted = [
        f"{{{flag}}}",
        ' {"isMainBranch" : "true"}\n',
        f'{{{flag},"a":1,"a":2}}',
        f'{{"isMainBranch":false,{flag}}}',
        f'{{"n":{"7" * 1200},{flag}}}',
        f'{{"deep":{"[" * 1100}{"]" * 1100},{flag}}}',
    ]
    # Most of these are intentionally malformed JSON.
    rejected = [
        *(
            f"{{{flag}}}{suffix}"
            for suffix in (
                ",1",
                "] junk",
                " x",
                ',{"isMainBranch":"end"}]',
                ",",
                f"{{{flag}}}",
            )
        ),
        *(
            f"{{{flag}{suffix}"
            for suffix in (
                "",
                ",}",
                ',"a":tru}',
                ',"a":NaN}',
                ',"a":01}',
                ',"a":"\t"}',
                ',"a":[1}}',
            )
        ),
        *(
            f"[{{{flag}}}]",
            f'{{"a":{{{flag}}}}}',
            "{'isMainBranch':true}",
            '{"ismainbranch":true}',
        ),
        *(
            '{"isMainBranch":"True"}',
            '{"isMainBranch":[true]}',
            '{"isMainBranch":1}',
            "true",
            "null",
            "",
            None,
        ),
    ]
    df = samples.make_df(
        spark, [(text,) for text in (*accepted, *rejected)], "attributes string"
    )
    flags = dict(df.select("attributes", on_main_branch()).collect())
    assert flags == {**dict.fromkeys(accepted, True), **dict.fromkeys(rejected, False)}


def test_concatenated_pages_match_full_board(spark, odd):
    periods = resolve_periods(spark, "30d", TODAY)
    facts = contributions(odd, STANDARD_METRICS, Audience(MAIN_TENANT))
    rows = []
    for offset, limit in ((0, 4), (4, 4), (8, None)):
        page = leaderboard(facts, odd.members, periods, limit=limit, offset=offset)
        rows += page.withColumn("row_number", col("row_number") + offset).collect()
    assert_same_rows(rows, expected_boards(periods))


def test_commit_hash_matching_activity_id_counts_once(spark, tmp_path):
    shared_id = "00000000-0000-4000-8000-000000000001"
    activities = [
        samples.make_activity(1, "m1", "ann", "issue-comment", id=shared_id),
        samples.make_activity(2, "m1", "ann", "authored-commit", source_id=shared_id),
    ]
    sources = Sources(
        spark,
        samples.write_tables(
            tmp_path, **{**samples.ONE_WEEK_TABLES, "activities": activities}
        ),
    )
    (row,) = leaderboard(
        contributions(sources, [ACTIVITIES], Audience("t1")), sources.members, LAST_WEEK
    ).collect()
    assert (row.contributions, row.all_contributions) == (1, 1)


def test_empty_and_reversed_periods_have_no_rows(week):
    periods = [
        Period("ty", date(2023, 11, 7), date(2023, 11, 7)),
        Period("c", date(2024, 1, 1), date(2023, 1, 1)),
    ]
    assert leaderboard(
        contributions(week, [ACTIVITIES], Audience("t1")),
        week.members,
        periods,
        limit=5,
    ).isEmpty()


@pytest.mark.parametrize(
    ("audience", "members"),
    [
        (Audience("t1"), {"m1", "m2", "m3"}),
        (Audience("t1", Bots.WITH), {"m1", "m2", "m3", "mb"}),
        (Audience("t1", Bots.ONLY), {"mb"}),
        (Audience("t1", Bots.ANY), {"m1", "m2", "m3", "mb", "mn"}),
        (Audience("t2"), {"m1"}),
        (Audience(None), set()),
    ],
)
def test_audience_filters_by_tenant_and_bot_flag(week, audience, members):
    assert {
        row.member_id for row in contributions(week, [ACTIVITIES], audience).collect()
    } == members


def test_custom_metric_supports_column_expressions_and_any_activity_type(week):
    active_days = Metric(
        "active-days", key=to_date("ts"), where=col("username") == "ann"
    )
    facts = contributions(week, [active_days], Audience("t1"), projects=["alpha"])
    (row,) = leaderboard(facts, week.members, LAST_WEEK).collect()
    assert (row.metric, row.contributions, row.prev_contributions) == (
        "active-days",
        2,
        2,
    )


@pytest.mark.parametrize("metrics", [[], [ACTIVITIES, Metric("activities", "id")]])
def test_empty_metric_list_and_duplicate_names_are_rejected(week, metrics):
    with pytest.raises(SettingError):
        contributions(week, metrics, Audience("t1"))
