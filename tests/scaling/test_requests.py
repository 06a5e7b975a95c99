"""Each contribution key is shuffled once, even when boards have different periods."""

from datetime import date, datetime

import pytest

from metricboard import Audience, contributions
from metricboard.metrics import ACTIVITIES
from metricboard.operators.calendar import PERIOD_FIELDS
from metricboard.operators.counting import aggregate_by_context
from metricboard.operators.requests import answer_requests, resolve_requests
from metricboard.queries.deployment import MAIN_TENANT
from metricboard.sources import schemas
from tests.samples import make_activity, make_df


def test_requests_shuffle_contribution_keys_once(odd, shuffles_of):
    shuffles = shuffles_of(
        answer_requests, odd, resolve_requests(odd.table("calc_requests")), MAIN_TENANT
    )
    (key_shuffle,) = (shuffle for shuffle in shuffles if "contribution_key" in shuffle)
    assert "member_id:long" in key_shuffle


@pytest.mark.parametrize("compact", [False, True])
def test_commit_hash_matching_activity_id_on_another_day_counts_once(
    spark, week, compact
):
    # Synthetic value used as both an activity ID and a commit hash.
    shared_id = "00000000-0000-4000-8000-000000000001"
    rows = [
        make_activity(1, "m1", "ann", "issue-comment", id=shared_id),
        make_activity(
            2,
            "m1",
            "ann",
            "authored-commit",
            source_id=shared_id,
            ts=datetime(2023, 11, 9),
        ),
    ]
    sources = week.replace(activities=make_df(spark, rows, schemas.ACTIVITIES_SCHEMA))
    context = ("activities", "alpha", "7d", date(2023, 11, 6), date(2023, 11, 13))
    contexts = make_df(
        spark, [context], f"metric string, project_slug string, {PERIOD_FIELDS}"
    )
    counts = aggregate_by_context(
        contributions(sources, [ACTIVITIES], Audience("t1"), compact=compact), contexts
    )
    assert sorted(counts.rows.select("is_total", "contributions").collect()) == [
        (False, 1),
        (True, 1),
    ]
