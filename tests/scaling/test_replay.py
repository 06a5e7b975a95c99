"""Successive syncs avoid redundant computation."""

from dataclasses import replace
from datetime import timedelta

from metricboard import Entry, Warehouse, sync
from metricboard.operators import facts
from metricboard.plans import calculation
from metricboard.plans.sync import replay_syncs
from metricboard.queries.deployment import MAIN_TENANT, NOW
from metricboard.sources.table import Table
from tests.comparison import assert_same_rows
from tests.samples import WEDNESDAY


def test_replay_computes_activity_keys_once_and_matches_sequential_syncs(
    odd, warehouse, tmp_path, monkeypatch
):
    entry = Entry(
        "boards",
        "boards",
        ["activities", "prs-opened"],
        MAIN_TENANT,
        time_ranges="7d,a",
        cleanup=True,
    )
    sync_times = [NOW - timedelta(days=20), NOW - timedelta(days=3)]
    baseline = Warehouse(odd.spark, tmp_path / "singly")
    for sync_time in sync_times:
        sync(odd.as_of(sync_time), baseline, [entry], sync_time)

    original_with_hits, scans = facts._with_hits, []
    monkeypatch.setattr(
        facts,
        "_with_hits",
        lambda *args, **kwargs: scans.append(1) or original_with_hits(*args, **kwargs),
    )
    replay_syncs(odd, warehouse, [entry], sync_times)
    assert len(scans) == 1
    assert_same_rows(
        entry.table_in(warehouse).read().collect(),
        entry.table_in(baseline).read().collect(),
    )


def test_sync_ranks_only_missing_boards(week, warehouse, monkeypatch):
    entry = Entry("yearly", "yearly", ["activities"], "t1", time_ranges="ty")
    sync(week, warehouse, [replace(entry, projects="alpha")], WEDNESDAY)
    original_rank_tally = calculation.rank_tally
    ranked_projects = set()

    def spy_rank_tally(tally, **kwargs):
        ranked_projects.update(row.project_slug for row in tally.rows.collect())
        return original_rank_tally(tally, **kwargs)

    monkeypatch.setattr(calculation, "rank_tally", spy_rank_tally)
    sync(week, warehouse, [entry], WEDNESDAY)
    assert ranked_projects == {"Beta-X"}


def test_replacing_a_board_uses_a_single_delete_key(week, warehouse, monkeypatch):
    entry = Entry("ever", "ever", ["activities"], "t1", "alpha", "a")
    original_update = Table.update
    delete_key_counts = []
    sync(week, warehouse, [entry], WEDNESDAY)
    n_rows = entry.table_in(warehouse).read().count()
    next_day = WEDNESDAY + timedelta(days=1)

    def spy_update(table, **kwargs):
        delete_key_counts.append(kwargs["delete"].count())
        original_update(table, **kwargs)

    monkeypatch.setattr(Table, "update", spy_update)
    sync(week, warehouse, [entry], next_day)
    assert delete_key_counts == [1] and n_rows > 1
    assert [
        row.last_calculated_at for row in entry.table_in(warehouse).read().collect()
    ] == [next_day] * n_rows
