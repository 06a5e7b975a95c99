"""Tests for refreshing a single entry: which results are calculated, skipped, overwritten and deleted."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from metricboard import Entry, Output, SchemaError, SettingError, lookup_board, refresh
from tests.samples import WEDNESDAY, list_files

ENTRY = Entry("weekly", "boards", ["activities"], "t1", time_ranges="7d")
LATER = WEDNESDAY + timedelta(hours=1)
NEXT_WEEK = WEDNESDAY + timedelta(days=7)


def outcomes(report, key_column="project_slug"):
    return {
        row[key_column]: (row.outcome, row.rows_written) for row in report.collect()
    }


def read_distinct_results(warehouse, *columns):
    return sorted(
        map(
            tuple,
            warehouse.results("boards").read().select(*columns).distinct().collect(),
        )
    )


def test_rerun_skips_stored_contexts_without_rewriting_files(week, warehouse):
    entry = replace(ENTRY, projects="alpha,Alpha")
    assert outcomes(refresh(week, warehouse, entry, WEDNESDAY)) == {
        "alpha": ("calculated", 3),
        "Alpha": ("empty", 0),
    }
    files = list_files(warehouse.location)
    assert outcomes(refresh(week, warehouse, entry, LATER)) == {
        "alpha": ("skipped", 0),
        "Alpha": ("empty", 0),
    }
    assert list_files(warehouse.location) == files


@pytest.mark.parametrize("per_project", [False, True])
def test_forced_refresh_fully_overwrites_only_selected_contexts(
    week, warehouse, per_project
):
    entry = replace(ENTRY, per_project=per_project)
    refresh(
        week,
        warehouse,
        replace(entry, metrics=["activities", "pr-comments"]),
        WEDNESDAY,
    )
    refresh(
        week, warehouse, replace(entry, projects="alpha", limit=1, force=True), LATER
    )
    assert read_distinct_results(
        warehouse, "metric", "project_slug", "row_number", "last_calculated_at"
    ) == [
        ("activities", "Beta-X", 1, WEDNESDAY),
        ("activities", "alpha", 1, LATER),
        ("pr-comments", "alpha", 1, WEDNESDAY),
    ]


def test_single_project_refresh_rewrites_few_files(week, warehouse):
    entry = replace(
        ENTRY, output=Output.TOTALS, projects=",".join(f"p{i}" for i in range(60))
    )
    refresh(week, warehouse, entry, WEDNESDAY)
    files_before = list_files(entry.table_in(warehouse).data_path)
    refresh(week, warehouse, replace(entry, projects="p7", force=True), LATER)
    assert (
        0
        < len(files_before - list_files(entry.table_in(warehouse).data_path))
        < len(files_before) / 6
    )


def test_refresh_can_store_percentages_as_decimals(week, warehouse):
    refresh(
        week, warehouse, replace(ENTRY, projects="alpha", decimals="5,2"), WEDNESDAY
    )
    assert read_distinct_results(warehouse, "percent_total") == [
        (Decimal("16.67"),),
        (Decimal("50.00"),),
    ]


def test_merge_preserves_timestamps_and_unmatched_rows_and_applies_nulls(
    week, warehouse
):
    entry = replace(ENTRY, projects="alpha")
    refresh(week, warehouse, entry, WEDNESDAY)
    refresh(
        week,
        warehouse,
        replace(entry, offset=1, limit=1, force=True, merge=True),
        LATER,
    )
    assert read_distinct_results(
        warehouse, "row_number", "member_id", "logo_url", "last_calculated_at"
    ) == [
        (1, "m2", None, WEDNESDAY),
        (2, "m2", None, WEDNESDAY),
        (3, "m3", "", WEDNESDAY),
    ]


def test_forced_refresh_with_empty_result_deletes_existing_rows(week, warehouse):
    refresh(week, warehouse, ENTRY, WEDNESDAY)
    report = refresh(
        week.replace(activities=week.activities.limit(0)),
        warehouse,
        replace(ENTRY, force=True),
        LATER,
    )
    assert set(outcomes(report).values()) == {("empty", 0)}
    assert read_distinct_results(warehouse, "row_number") == []


def test_cleanup_deletes_superseded_week_but_keeps_earlier_year_to_date(
    week, warehouse
):
    entry = replace(ENTRY, projects="alpha", time_ranges="7d,ty,a", cleanup=True)
    refresh(week, warehouse, entry, WEDNESDAY)
    refresh(week, warehouse, entry, NEXT_WEEK)
    assert read_distinct_results(warehouse, "time_range", "last_calculated_at") == [
        ("7d", NEXT_WEEK),
        ("a", NEXT_WEEK),
        ("ty", WEDNESDAY),
        ("ty", NEXT_WEEK),
    ]
    latest_rows = lookup_board(
        entry.table_in(warehouse).read(), "activities", "alpha", "ty"
    ).collect()
    assert [(row.row_number, row.date_to) for row in latest_rows] == [
        (rank, NEXT_WEEK.date()) for rank in (1, 2, 3, 4)
    ]


def test_delete_keys_apply_to_time_ranges_outside_current_run(week, warehouse):
    refresh(week, warehouse, replace(ENTRY, time_ranges="7d,ty"), WEDNESDAY)
    refresh(week, warehouse, replace(ENTRY, projects="alpha", delete_keys="ps"), LATER)
    assert read_distinct_results(
        warehouse, "project_slug", "time_range", "last_calculated_at"
    ) == [
        ("Beta-X", "7d", WEDNESDAY),
        ("Beta-X", "ty", WEDNESDAY),
        ("alpha", "7d", LATER),
    ]


def test_schema_change_requires_rebuild(week, warehouse):
    refresh(week, warehouse, ENTRY, WEDNESDAY, rebuild=True)
    totals_entry = replace(ENTRY, output=Output.TOTALS, time_ranges="30d")
    with pytest.raises(SchemaError):
        refresh(week, warehouse, totals_entry, LATER)
    refresh(week, warehouse, totals_entry, LATER, rebuild=True)
    rows = read_distinct_results(
        warehouse, "project_slug", "time_range", "contributions"
    )
    assert rows == [("Beta-X", "30d", 0), ("alpha", "30d", 1)]
    assert "member_id" not in totals_entry.table_in(warehouse).read().columns


def test_rebuild_without_projects_leaves_empty_table(week, warehouse):
    refresh(week, warehouse, ENTRY, WEDNESDAY)
    assert refresh(
        week.replace(subprojects=week.subprojects.limit(0)),
        warehouse,
        ENTRY,
        LATER,
        rebuild=True,
    ).isEmpty()
    assert read_distinct_results(warehouse, "all_contributors") == []


@pytest.mark.parametrize(
    "settings",
    [
        {"metrics": []},
        {"metrics": ["stars"]},
        {"table": ""},
        {"tenant_id": None},
        {"projects": None},
        {"projects": " , "},
        {"projects": "top:ten"},
        {"projects": "sql:SELECT nothing"},
        {"time_ranges": "ap"},
        {"time_ranges": None},
        {"time_ranges": "c", "date_from": "2023"},
        {"time_ranges": "c", "date_from": "2023", "date_to": "2024-1-5"},
        {"rolling": ["week"]},
        {"limit": -1},
        {"offset": -1},
        {"decimals": "39,2"},
        {"delete_keys": ""},
        {"delete_keys": "ps,all"},
    ],
)
def test_invalid_setting_fails_before_writing(week, warehouse, settings):
    with pytest.raises(SettingError):
        refresh(week, warehouse, replace(ENTRY, **settings), WEDNESDAY)
    assert not Path(warehouse.location).exists()
