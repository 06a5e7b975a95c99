"""Tests that each built-in query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from metricboard import queries
from tests.comparison import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL") and module_info.name != "plain_sql":
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield query.__name__, (query, statement)


QUERIES_WITH_SQL = dict(_discover_queries_with_sql())

# Queries with their own handling of nulls, blank strings, duplicates or period boundaries.
GENERATED_DATA_QUERIES = """
    leaderboard_activities leaderboard_custom_metric leaderboard_all_tenants sync_all_entries stale_metrics
    record_refresh sync_run_report resolve_requests serve_requests delete_results read_leaderboard per_project_tables
    publish_jdbc audit_results outdated_contexts stored_board_drift exclusion_report calendar_buckets
    project_period_totals rank_movement member_leaderboard contributor_scorecard contributor_turnover
    contributor_cohorts contribution_concentration bot_share daily_rolling_totals pull_request_merge_times
    linked_members store_decimal_results
""".split()

# Queries that also run on the sample tables with nulls and duplicates in the "odd" test data directory.
EDGE_CASE_QUERIES = """
    leaderboard_activities leaderboard_custom_metric sync_dry_run exclusion_report resolve_requests audit_results
    sync_run_report project_period_totals
""".split()

CASES = [
    *product(QUERIES_WITH_SQL, ["sf0.01"]),
    *product(GENERATED_DATA_QUERIES, ["generated"]),
    *product(EDGE_CASE_QUERIES, ["odd"]),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, test_data, odd_dir):
    """Yield futures for the selected comparisons, run four at a time because one small query leaves most cores idle."""

    def compare_with_sql(name: str, rows: str) -> int:
        query, statement = QUERIES_WITH_SQL[name]
        data_dir = odd_dir if rows == "generated" else str(test_data / rows)
        return assert_matches_sql(query(spark, data_dir), data_dir, statement)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["rows"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "rows"), CASES)
def test_query_matches_reference_sql(comparisons, test_data, name, rows):
    if rows == "odd" and not (test_data / rows).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    assert comparisons[name, rows].result() > 0
