"""A backfill shuffles surrogate keys instead of member IDs in its per-period rows."""

from datetime import date

from metricboard import Audience
from metricboard.metrics import ACTIVITIES
from metricboard.plans.history import backfill
from tests.samples import WEDNESDAY


def test_backfill_ranks_with_surrogate_keys_and_stores_member_ids(
    week, warehouse, shuffles_of
):
    table = warehouse.results("history")
    shuffles = shuffles_of(
        backfill, week, table, [ACTIVITIES], Audience("t1"), date(2022, 1, 1), WEDNESDAY
    )
    period_shuffles = [
        shuffle
        for shuffle in shuffles
        if "date_from" in shuffle and "username" in shuffle
    ]
    assert period_shuffles and not any(
        "member_id," in shuffle for shuffle in period_shuffles
    )
    assert {row.member_id for row in table.read().collect()} == {"m1", "m2", "m3"}
