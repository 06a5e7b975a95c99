"""Tests for source validation and incremental updates to the stored fact table."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from metricboard import (
    STANDARD_METRICS,
    Audience,
    DataError,
    Period,
    SchemaError,
    Sources,
    contributions,
    leaderboard,
)
from metricboard.plans import ingest
from metricboard.queries.intake import APPLY_ACTIVITY_CHANGES_SQL
from metricboard.sources import schemas
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    ONE_WEEK_TABLES,
    WEDNESDAY,
    make_activity,
    list_files,
    make_df,
    make_edge_case_tables,
    write_tables,
)


@pytest.mark.parametrize(
    "columns", [["id", "logo_url"], ["id", "logo_url", "CAST(is_bot AS string)"]]
)
def test_load_fails_on_missing_column_or_type_mismatch(
    spark, week, warehouse, tmp_path, columns
):
    data_dir = write_tables(
        tmp_path,
        activities=ONE_WEEK_TABLES["activities"],
        subprojects=ONE_WEEK_TABLES["subprojects"],
    )
    week.members.selectExpr(*columns).write.parquet(f"{data_dir}/members.parquet")
    with pytest.raises(SchemaError, match="is_bot"):
        ingest.load_activities(Sources(spark, data_dir), warehouse)
    assert not warehouse.activities().exists()


@pytest.mark.parametrize("name", ["activities", "members", "subprojects"])
def test_load_fails_on_null_or_duplicate_id(week, warehouse, name):
    df = week.table(name)
    for invalid_df in (
        df.limit(1),
        df.limit(1).withColumn("id", lit(None).cast("string")),
    ):
        with pytest.raises(DataError, match=name):
            ingest.load_activities(
                week.replace(**{name: df.union(invalid_df)}), warehouse
            )


def test_stored_activities_are_pruned_by_tenant_and_month(week, warehouse):
    ingest.load_activities(week, warehouse)
    # Deliberately corrupt the partitions that should be pruned.
    for partition in ("tenant_id=t2/*", "tenant_id=t1/ts_month=2023-10-01"):
        (file,) = Path(warehouse.activities().data_path).glob(f"{partition}/*.parquet")
        file.write_bytes(b"corrupted for the test")
    sources = ingest.with_stored_activities(week, warehouse)
    date_range = (date(2023, 11, 6), date(2023, 11, 9))
    facts = contributions(sources, STANDARD_METRICS, Audience("t1"))
    boards = leaderboard(facts, sources.members, [Period("c", *date_range)])
    assert_same_rows(
        boards.collect(), brute_force.boards(ONE_WEEK_TABLES, "t1", "c", *date_range)
    )


def test_apply_changes_moves_inserts_and_restores_rows_idempotently(
    spark, week, warehouse
):
    def make_change(change_id, number, **fields):
        return {
            "change_id": change_id,
            "changed_at": WEDNESDAY,
            **make_activity(number, "m2", None, "star"),
            **fields,
        }

    changes = [
        make_change(2, 10, ts=datetime(2021, 1, 1)),
        make_change(1, 10),
        make_change(3, 16),
        make_change(4, 99),
        *[make_change(5, 99, type=None, ts=None)] * 2,
    ]
    ingest.load_activities(week, warehouse)
    other_tenant_files = list_files(f"{warehouse.activities().data_path}/tenant_id=t2")
    unchanged_rows = [
        row for row in ONE_WEEK_TABLES["activities"] if row["id"] not in ("a10", "a16")
    ]
    expected = make_df(
        spark, [*unchanged_rows, changes[0], *changes[2:4]], schemas.ACTIVITIES_SCHEMA
    ).collect()
    for _ in range(2):
        ingest.apply_changes(
            week, warehouse, make_df(spark, changes, schemas.ACTIVITY_CHANGES_SCHEMA)
        )
        assert_same_rows(warehouse.activities().read().collect(), expected)
    rejected_df = ingest.rejected_changes(warehouse).read()
    assert rejected_df.select("change_id", "reason").collect() == [
        (5, "missing type, ts")
    ]
    assert (
        list_files(f"{warehouse.activities().data_path}/tenant_id=t2")
        == other_tenant_files
    )


def test_apply_changes_handles_out_of_order_and_replayed_batches(
    spark, week, warehouse, tmp_path
):
    changes = [
        {**change, "ts": change["ts"] and WEDNESDAY}
        for change in make_edge_case_tables()["activity_changes"]
    ]
    changes.sort(key=lambda change: change["change_id"])
    for batch in (changes[110:], changes[:50], changes[50:110], changes[:70]):
        ingest.apply_changes(
            week, warehouse, make_df(spark, batch, schemas.ACTIVITY_CHANGES_SCHEMA)
        )
    data_dir = write_tables(
        tmp_path / "data",
        activities=ONE_WEEK_TABLES["activities"],
        activity_changes=changes,
    )
    assert assert_matches_sql(
        warehouse.activities().read(), data_dir, APPLY_ACTIVITY_CHANGES_SQL
    )


def test_leaderboard_from_contribution_table_matches_reference(week, warehouse):
    ingest.write_contributions(week, warehouse, STANDARD_METRICS, Audience("t1"))
    dates = (date(2023, 11, 6), date(2023, 11, 13))
    boards = leaderboard(
        ingest.contribution_table(warehouse).read(),
        week.members,
        [Period("7d", *dates)],
        limit=10,
    )
    assert_same_rows(
        boards.collect(), brute_force.boards(ONE_WEEK_TABLES, "t1", "7d", *dates)
    )
