"""Entries that share a scan do not rank the cross product of their metrics, projects and time ranges."""

from metricboard import Entry, sync
from metricboard.plans import calculation
from tests.samples import WEDNESDAY


def test_sync_ranks_only_requested_boards(week, warehouse, monkeypatch):
    original_rank_tally = calculation.rank_tally
    ranked_boards = set()

    def spy_rank_tally(tally, **kwargs):
        ranked_boards.update(
            tally.rows.select("metric", "project_slug", "time_range").collect()
        )
        return original_rank_tally(tally, **kwargs)

    monkeypatch.setattr(calculation, "rank_tally", spy_rank_tally)
    weekly = Entry("weekly", "weekly", ["commits"], "t1", time_ranges="7d", limit=1)
    yearly = Entry(
        "yearly", "yearly", ["activities"], "t1", projects="Beta-X", time_ranges="ty"
    )
    sync(week, warehouse, [weekly, yearly], WEDNESDAY)
    assert ranked_boards == {("commits", "alpha", "7d"), ("activities", "Beta-X", "ty")}
