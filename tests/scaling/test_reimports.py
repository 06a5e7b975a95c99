"""Duplicate event detection shuffles only narrow rows."""

from metricboard import Audience
from metricboard.metrics import ACTIVITIES
from metricboard.reports import health
from tests.test_boards import LAST_WEEK


def test_duplicates_are_matched_without_string_member_ids_or_contribution_keys(
    week, shuffles_of
):
    shuffles = shuffles_of(
        health.reimport_effects, week, [ACTIVITIES], Audience("t1"), LAST_WEEK
    )
    (event_shuffle,) = (
        shuffle for shuffle in shuffles if "event" in shuffle.partition("Arguments")[2]
    )
    assert "member_id:long" in event_shuffle and "contribution_key" not in event_shuffle
