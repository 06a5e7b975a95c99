"""Tests for metrics defined in SQL."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from metricboard import Bots, Entry, Output, SchemaError, SettingError, refresh
from metricboard.operators.calendar import PERIOD_FIELDS
from metricboard.plans.sql_metric import SqlMetric, run_sql_metric
from tests.samples import WEDNESDAY, make_df


@pytest.fixture
def run(spark, week):
    def run(sql, slugs=("alpha",), parameters=None, **options):
        contexts = [
            ("own", slug, "7d", date(2023, 11, 6), date(2023, 11, 13)) for slug in slugs
        ]
        contexts = make_df(
            spark, contexts, f"metric string, project_slug string, {PERIOD_FIELDS}"
        )
        return run_sql_metric(
            week, SqlMetric("own", sql), contexts, parameters or {}, **options
        )

    return run


def test_row_numbers_follow_query_order_across_partitions(run):
    result_df = run(
        "SELECT id FROM range(0, 200000, 1, 8) ORDER BY id DESC",
        slugs=["alpha", "beta"],
    )
    assert result_df.where("row_number = 200000 - id").count() == 400000


def test_offset_without_limit_returns_remaining_rows_numbered_from_one(run):
    result_df = run(
        "SELECT id FROM members ORDER BY id LIMIT :limit OFFSET :offset", offset=3
    )
    assert sorted(result_df.select("row_number", "id").collect()) == [
        (1, "mb"),
        (2, "mn"),
    ]


@pytest.mark.parametrize("clauses", ["", "LIMIT :limit OFFSET :offset", "LIMIT :limit"])
@pytest.mark.parametrize("all_contexts", [False, True])
def test_pagination_applies_per_context_in_both_query_modes(run, clauses, all_contexts):
    select_body = (
        "project_slug, time_range, id FROM members m, contexts c"
        if all_contexts
        else "id FROM members"
    )
    result_df = run(
        f"SELECT {select_body} ORDER BY id {clauses}",
        "xy",
        all_contexts=all_contexts,
        limit=2,
        offset=1,
    )
    expected = [(slug, *row) for slug in "xy" for row in ((1, "m2"), (2, "m3"))]
    assert (
        sorted(result_df.select("project_slug", "row_number", "id").collect())
        == expected
    )


@pytest.mark.parametrize(
    "sql",
    [
        "WITH contexts AS (SELECT :project_slug AS echo) SELECT echo FROM contexts",
        "/* not read from contexts */ SELECT :project_slug AS echo",
        "SELECT :project_slug AS echo; -- done",
        "SELECT :project_slug AS echo WHERE length('; -- LIMIT :limit') = 17 /* it's so; */ ;\n",
    ],
)
def test_cte_names_comments_and_string_literals_do_not_affect_execution(run, sql):
    assert run(sql).select("echo").collect() == [("alpha",)]


def test_all_contexts_query_requires_context_columns(run):
    with pytest.raises(SchemaError):
        run("SELECT 1 AS n FROM contexts", all_contexts=True)


@pytest.mark.parametrize(("bots", "members"), [(Bots.WITHOUT, 3), (Bots.WITH, 4)])
def test_bot_mode_is_passed_to_query(week, warehouse, tmp_path, bots, members):
    (tmp_path / "people.sql").write_text(
        "SELECT :bots AS mode, count(*) AS members FROM counted_members"
    )
    entry = Entry(
        "own",
        "own",
        ["people"],
        "t1",
        "alpha",
        "7d",
        bots=bots,
        output=Output.SQL,
        sql_folder=str(tmp_path),
    )
    refresh(week, warehouse, entry, WEDNESDAY)
    assert entry.table_in(warehouse).read().select("mode", "members").collect() == [
        (bots.value, members)
    ]


def test_handles_more_contexts_than_fit_in_one_job(run):
    slugs = [f"p{i}" for i in range(40)]
    result_df = run("SELECT :project_slug AS echo, :date_to AS day", slugs)
    result_df = result_df.select("project_slug", "echo", "day", "row_number")
    assert sorted(result_df.collect()) == [
        (slug, slug, date(2023, 11, 13), 1) for slug in sorted(slugs)
    ]


# Sample SQL injection and variable substitution payloads.
@pytest.mark.parametrize(
    "value", ["x' OR '1' = '1", "\\' --", "{members} :note ${env:HOME}"]
)
def test_parameter_values_cannot_inject_sql(run, value):
    sql = "SELECT :note AS note, count(*) AS segments FROM subprojects WHERE project_slug = :project_slug"
    assert run(sql, [value], {"note": value}).select("note", "segments").collect() == [
        (value, 0)
    ]


def test_query_metric_column_is_renamed_to_metric_label(run):
    assert run("SELECT 'label' AS metric").select(
        "metric", "metric_label"
    ).collect() == [("own", "label")]


def test_unbound_parameter_raises(run):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run("SELECT :forgotten AS value")


@pytest.mark.parametrize(
    "sql", ["SELECT 1 AS n, 2 AS N", "SELECT 1 AS row_number", "SELECT array(1) AS n"]
)
def test_rejects_unsupported_result_schemas(run, sql):
    with pytest.raises(SchemaError):
        run(sql)


@pytest.mark.parametrize("name", ["missing", "../outside"])
def test_load_rejects_missing_files_and_path_traversal(tmp_path, name):
    (tmp_path / "sql").mkdir()
    (tmp_path / "outside.sql").write_text("SELECT 1")
    with pytest.raises(SettingError):
        SqlMetric.load(tmp_path / "sql", name)
