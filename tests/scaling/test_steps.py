"""Rows expanded per period are rebalanced across partitions before their keys are aggregated."""

import pytest

from metricboard.queries import analytics, board_steps

QUERIES = [
    board_steps.number_rows,
    board_steps.page_contributors,
    board_steps.stamp_context,
    board_steps.top_contributors,
    board_steps.distinct_by_identity,
    analytics.contributor_scorecard,
]


@pytest.mark.parametrize("query", QUERIES)
def test_keys_are_rebalanced_before_counting(spark, week_dir, shuffles_of, query):
    (rebalance_shuffle,) = (
        shuffle
        for shuffle in shuffles_of(query, spark, week_dir)
        if "REBALANCE" in shuffle
    )
    assert "time_range" in rebalance_shuffle and "contribution_key" in rebalance_shuffle
