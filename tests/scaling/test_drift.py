"""Stored and recomputed boards are compared on member surrogate keys."""

from datetime import date

from metricboard import Audience
from metricboard.reports import health
from metricboard.sources import schemas
from tests.samples import make_df


def test_stored_members_without_surrogate_keys_remain_distinct(
    spark, week, shuffles_of
):
    board = {"metric": "activities", "project_slug": "alpha", "time_range": "7d"}
    board |= {
        "date_from": date(2023, 11, 6),
        "date_to": date(2023, 11, 13),
        "platform": "forge",
        "username": "ann",
    }
    members = enumerate(["m1", "gone", "left", None], 1)
    rows = [
        {**board, "row_number": rank, "member_id": member, "contributions": 3}
        for rank, member in members
    ]
    report = health.compute_board_drift(
        week,
        make_df(spark, rows, schemas.SCHEMAS_BY_TABLE["stored_boards"]),
        Audience("t1"),
        200,
    )
    (key_shuffle,) = (
        shuffle
        for shuffle in shuffles_of(lambda: report)
        if "contribution_key" in shuffle
    )
    assert "member_id:long" in key_shuffle
    assert report.select("n_same", "n_added", "n_removed").collect() == [(1, 2, 3)]
