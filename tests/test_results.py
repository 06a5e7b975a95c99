"""Tests for result table storage types, file layout, cleanup and request jobs."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from metricboard import SchemaError, resolve_periods
from metricboard.columns import CONTEXT_COLUMNS
from metricboard.metrics import METRIC_NAMES
from metricboard.operators.contexts import expand_contexts, get_pending_contexts
from metricboard.operators.projects import all_projects
from metricboard.operators.results import (
    count_failed_decimal_casts,
    cast_floats_to_decimals,
    normalize_result,
)
from metricboard.plans import requests
from metricboard.plans.maintenance import delete_superseded, read_project
from metricboard.queries.deployment import NOW, TODAY
from metricboard.queries.results import EXPIRE_RESULTS_SQL
from metricboard.sources import schemas
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import EDGE_CASE_SLUGS, WEDNESDAY, make_df


@pytest.fixture
def contexts(spark, odd):
    return expand_contexts(
        METRIC_NAMES,
        all_projects(odd.subprojects),
        resolve_periods(spark, "all", TODAY),
    )


def make_request(request_id, **overrides):
    defaults = {
        "requested_at": WEDNESDAY,
        "metric": "activities",
        "project_slug": "alpha",
        "time_range": "7d",
    }
    return {"request_id": request_id, **defaults, **overrides}


def test_normalizing_to_storage_types_preserves_values(spark):
    df = spark.sql("""
        SELECT 1Y AS tiny, 0.5F AS half, TIMESTAMP '2024-01-01 01:00:00+02:00' AS instant, 1.10 AS exact,
            INTERVAL 2 DAYS AS span, 'x' AS `odd.name`""")
    normalized_df = normalize_result(df)
    expected_types = [
        "bigint",
        "double",
        "timestamp_ntz",
        "decimal(3,2)",
        "interval day",
        "string",
    ]
    assert normalized_df.dtypes == list(zip(df.columns, expected_types))
    assert normalized_df.first() == (
        1,
        0.5,
        datetime(2023, 12, 31, 23),
        df.first().exact,
        timedelta(days=2),
        "x",
    )


@pytest.mark.parametrize(
    "value", ["array(1)", "map(1, 2)", "named_struct('a', 1)", "X'00'"]
)
def test_complex_and_binary_types_require_guess_types(spark, value):
    df = spark.sql(f"SELECT {value} AS value")
    with pytest.raises(SchemaError):
        normalize_result(df)
    assert normalize_result(df, guess_types=True).dtypes == df.dtypes


def test_float_to_decimal_cast_uses_shortest_repr_and_rounds_half_up(spark):
    expected = {0.1: "0.1", -66.66666666666666: "-66.666666666667", -5e-13: "-1e-12"}
    expected |= {1e-300: "0", 2e23: "2e23", -0.0: "0"}
    unrepresentable = [float("nan"), float("inf"), -1e26]
    df = make_df(
        spark,
        [(value,) for value in (*expected, *unrepresentable, None)],
        "value double",
    )
    df = df.selectExpr("*", "0.1F AS `a.b`")
    cast_df = cast_floats_to_decimals(df, "38,12")
    assert cast_df.dtypes == [("value", "decimal(38,12)"), ("a.b", "decimal(38,12)")]
    assert cast_df.collect() == [
        (value, Decimal("0.1"))
        for value in (*map(Decimal, expected.values()), *[None] * 4)
    ]
    assert count_failed_decimal_casts(df, "38,12") == len(unrepresentable)


def test_read_project_prunes_other_partitions(odd, warehouse):
    table = warehouse.results("boards", per_project=True)
    boards = odd.table("stored_boards")
    table.overwrite(boards)
    # Deliberately corrupt one project's partition; reads of the other projects must still succeed.
    for file in Path(table.data_path).glob("project_table=retired/*.parquet"):
        file.write_bytes(b"corrupted for the test")
    for slug in EDGE_CASE_SLUGS:
        assert_same_rows(
            read_project(table, slug).collect(),
            boards.where(col("project_slug") == slug).collect(),
        )
    with pytest.raises(Exception, match="retired"):
        table.read().collect()


def test_files_are_clustered_by_project_with_bloom_filters_on_indexed_columns(
    spark, warehouse
):
    context_exprs = [
        "'commits' AS metric",
        "'7d' AS time_range",
        "DATE '2024' AS date_from",
        "DATE '2025' AS date_to",
    ]
    df = spark.range(40_000).selectExpr(
        *context_exprs,
        "md5(string(id % 500)) AS project_slug",
        "id AS row_number",
        "md5(string(id)) AS member_id",
    )
    table = warehouse.results("boards", indexed_columns=["member_id"])
    table.overwrite(df)
    chunks = (
        f"parquet_metadata('{table.data_path}/**/*.parquet') WHERE path_in_schema ="
    )
    bucket = "regexp_extract(file_name, 'hash_bucket=.')"
    stats = duckdb.sql(
        f"SELECT {bucket}, stats_min_value, stats_max_value FROM {chunks} 'project_slug'"
    ).fetchall()
    adjacent_ranges = [
        (prev, curr) for prev, curr in pairwise(sorted(stats)) if prev[0] == curr[0]
    ]
    assert adjacent_ranges and all(prev[2] <= curr[1] for prev, curr in adjacent_ranges)
    assert all(
        offset
        for (offset,) in duckdb.sql(
            f"SELECT bloom_filter_offset FROM {chunks} 'member_id'"
        ).fetchall()
    )


def test_clustering_by_missing_column_is_rejected(odd, warehouse):
    with pytest.raises(SchemaError, match="colour"):
        warehouse.results("boards", indexed_columns=["colour"]).overwrite(
            odd.table("stored_boards")
        )


def test_all_contexts_are_pending_when_table_is_missing_or_force_is_set(odd, contexts):
    stored_df = odd.table("stored_boards")
    assert get_pending_contexts(contexts, stored_df, NOW).count() < contexts.count()
    assert get_pending_contexts(contexts, None, NOW).count() == contexts.count()
    assert (
        get_pending_contexts(contexts, stored_df, NOW, force=True).count()
        == contexts.count()
    )


def test_cleanup_returns_deleted_row_count_and_is_idempotent(
    odd, odd_dir, warehouse, contexts
):
    table = warehouse.results("boards")
    stored_df = odd.table("stored_boards")
    table.overwrite(stored_df)
    deleted_count = delete_superseded(table, contexts, NOW)
    assert (
        0
        < deleted_count
        == stored_df.count()
        - assert_matches_sql(table.read(), odd_dir, EXPIRE_RESULTS_SQL)
    )
    assert delete_superseded(table, contexts, NOW) == 0


def test_serve_requests_rejects_invalid_requests_and_overwrites_on_resubmit(
    spark, week, warehouse
):
    batch = [
        make_request(1),
        make_request(2, with_bots=True, row_offset=3),
        make_request(3, metric="stars"),
        make_request(4, row_limit=-1),
    ]
    requests.serve_requests(
        week, warehouse, make_df(spark, batch, schemas.CALC_REQUESTS_SCHEMA), "t1"
    )
    requests.serve_requests(
        week,
        warehouse,
        make_df(spark, [make_request(1, row_limit=1)], schemas.CALC_REQUESTS_SCHEMA),
        "t1",
    )
    responses_df = requests.request_answers(warehouse).read()
    responses_df = responses_df.select(
        "request_id", "row_number", "member_id", "all_contributors"
    )
    assert sorted(responses_df.collect()) == [(1, 1, "m1", 3), (2, 1, "mb", 4)]
    rejected_df = (
        requests.rejected_requests(warehouse).read().select("request_id", "status")
    )
    assert sorted(rejected_df.collect()) == [(3, "bad_metric"), (4, "bad_page")]


def test_delete_requests_record_rejections_and_pending_contexts(spark, warehouse):
    (period,) = resolve_periods(spark, "7d", WEDNESDAY.date())
    rows = [
        ("activities", slug, "7d", period.date_from, period.date_to, 1, WEDNESDAY)
        for slug in ("alpha", "beta")
    ]
    table = warehouse.results("boards")
    table.overwrite(make_df(spark, rows, schemas.STORED_BOARDS_SCHEMA))
    batch = [
        make_request(1, delete_keys="ps, tr"),
        make_request(2, project_slug="beta"),
        make_request(3, project_slug="beta", delete_keys=" , "),
        make_request(4, project_slug="beta", delete_keys="ps,all"),
        make_request(5, project_slug="beta", delete_keys="ps", time_range="ap"),
    ]
    requests.apply_delete_requests(
        table, warehouse, make_df(spark, batch, schemas.CALC_REQUESTS_SCHEMA), WEDNESDAY
    )
    assert table.read().select(*CONTEXT_COLUMNS).collect() == [rows[1][:5]]
    assert requests.pending_after_deletion(warehouse).read().select(
        *CONTEXT_COLUMNS
    ).collect() == [rows[0][:5]]
    rejected_df = (
        requests.rejected_deletions(warehouse).read().select("request_id", "status")
    )
    assert sorted(rejected_df.collect()) == [
        (3, "no_delete_keys"),
        (4, "bad_delete_keys"),
        (5, "bad_range"),
    ]
