"""Tests that approximate results stay within their error bounds relative to exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from metricboard.queries import estimates
from metricboard.queries import plain_sql as sql
from metricboard.reports.estimates import find_heavy_hitters
from tests.comparison import run_sql


@pytest.fixture(params=["sf0.1", "odd rows"])
def data_dir(request, test_data, odd_dir):
    return odd_dir if request.param == "odd rows" else str(test_data / request.param)


def test_approx_range_totals_are_within_error_bounds(spark, data_dir):
    totals_sql = """SELECT DISTINCT project_slug, time_range, date_from, date_to, all_contributions, all_contributors
        FROM boards"""
    _, rows = run_sql(
        data_dir, sql.statement(sql.board_ctes(codes=sql.CALENDAR_PERIODS), totals_sql)
    )
    exact = {row[:4]: row[4:] for row in rows}
    estimated = {
        row[:4]: row[4:]
        for row in estimates.approx_range_totals(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for column in (0, 1):
        errors = [
            (abs(estimated[key][column] - totals[column]), totals[column])
            for key, totals in exact.items()
        ]
        assert all(error <= max(0.1 * total, 2) for error, total in errors)
        assert sum(
            error <= max(0.05 * total, 1) for error, total in errors
        ) >= 0.95 * len(errors)


def test_approx_contribution_quantiles_are_within_error_bounds(spark, data_dir):
    values = "SELECT metric, time_range, list_sort(list(contributions)) FROM boards GROUP BY ALL"
    exact = {
        row[:2]: row[2]
        for row in run_sql(
            data_dir, sql.statement(sql.board_ctes(sql.ALL_METRICS), values)
        )[1]
    }
    rows = estimates.approx_contribution_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        values = exact[row[:2]]
        assert (row.n_values, row.max_contributions) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1


def test_approx_top_contributors_are_within_error_bounds(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT tenant_id, member_id, is_bot, sum(count(*)) OVER (PARTITION BY tenant_id), count(*)
        FROM activities LEFT JOIN {sql.MEMBERS} USING (member_id)
        WHERE member_id IS NOT NULL AND deleted_at IS NULL GROUP BY tenant_id, member_id, is_bot""",
    )
    reported = {
        row[:4]: row.approx_rows
        for row in estimates.approx_top_contributors(spark, data_dir).collect()
    }
    required, allowed = (
        {row[:4] for row in exact if row[4] >= share * row[3]}
        for share in (0.002, 0.001)
    )
    assert required and required <= reported.keys() <= allowed
    assert all(
        abs(reported[row[:4]] - row[4]) <= 0.001 * row[3]
        for row in exact
        if row[:4] in reported
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, week):
    id_sql = "CASE WHEN id % 500 = 0 THEN 'mb' WHEN id % 1100 = 1 THEN 'm1' ELSE CAST(id AS string) END AS member_id"
    activities = spark.range(1_000_000).selectExpr(
        "'t1' AS tenant_id", id_sql, "NULL AS deleted_at"
    )
    (row,) = find_heavy_hitters(activities, week.members).collect()
    assert (
        row[:4] == ("t1", "mb", True, 1_000_000) and abs(row.approx_rows - 2000) <= 500
    )
