"""Tests for writable Parquet tables: lossless round trips, minimal rewrites and recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from metricboard import SchemaError, SettingError, Warehouse
from metricboard.sources.table import TableLayout, Table
from tests.comparison import assert_same_rows
from tests.samples import corrupt_files, list_files, make_df

SCHEMA = "part string, id int, value string"
LAYOUT = TableLayout(key=("part", "id"), partition_by=("part",), sort_by=("id",))
ROWS = [
    ("7d", 1, "a"),
    ("7d", None, ""),
    ("30d", 1, None),
    ("007", 1, "c"),
    ("", 1, "d"),
    (" a/b=%41+:*{} ", 1, "e"),
]


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table("rows", LAYOUT)
    table.overwrite(make_df(spark, ROWS, SCHEMA))
    return table


@pytest.fixture
def stopping_midway(monkeypatch):
    """Make the next write truncate a partition and then fail, simulating a job killed mid-commit."""

    def truncate_and_fail(self, *_):
        monkeypatch.undo()
        self.read().limit(0).drop("part").write.mode("overwrite").parquet(
            f"{self.data_path}/part=7d"
        )
        raise InterruptedError

    return lambda: monkeypatch.setattr(Table, "_write", truncate_and_fail)


def test_round_trip_preserves_rows_and_types(spark, table):
    assert table.read().dtypes == make_df(spark, [], SCHEMA).dtypes
    assert_same_rows(table.read().collect(), ROWS)


def test_first_write_creates_table_even_when_empty(spark, warehouse):
    table = warehouse.table("rows", LAYOUT)
    assert table.read_for_update() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_df(spark, [], SCHEMA))
    assert table.read().columns == ["part", "id", "value"] and table.read().isEmpty()


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, table):
    files_before = list_files(table.data_path)
    table.upsert(make_df(spark, [("7d", None, "new"), ("y", 1, None)], SCHEMA))
    assert_same_rows(
        table.read().collect(),
        [ROWS[0], ("7d", None, "new"), *ROWS[2:], ("y", 1, None)],
    )
    assert {
        name.split("/")[0] for name in files_before - list_files(table.data_path)
    } == {"part=7d"}
    assert not list(Path(table.data_path).parent.glob("backup-*"))


def test_update_does_not_list_or_read_unaffected_partitions(spark, table):
    assert corrupt_files(Path(table.data_path).glob("part=30d/*.parquet"))
    # This directory has an extra partition level, so listing the whole table would fail.
    make_df(spark, ROWS, SCHEMA).write.parquet(f"{table.data_path}/part=stray/deeper=1")
    new_df = make_df(spark, [("007", 2, "new")], SCHEMA)
    table.update(insert=new_df, delete=make_df(spark, ROWS[3:4], SCHEMA))
    assert table.read(near=new_df).collect() == new_df.collect()


@pytest.mark.parametrize(
    "layout",
    [
        LAYOUT,
        TableLayout(key=("part", "id")),
        TableLayout(key=("part", "id"), bucket_by="id"),
    ],
)
def test_empty_upsert_writes_nothing(spark, warehouse, layout):
    table = warehouse.table("rows", layout)
    table.overwrite(make_df(spark, ROWS, SCHEMA))
    files_before = list_files(warehouse.location)
    table.upsert(make_df(spark, [], SCHEMA))
    assert list_files(warehouse.location) == files_before


def test_bucket_count_is_fixed_until_overwrite(spark, warehouse):
    layout = TableLayout(key=("id",), bucket_by="id")
    df = spark.range(100).withColumn("value", lit("old"))
    Warehouse(spark, warehouse.location, buckets=3).table("rows", layout).overwrite(df)
    table = warehouse.table("rows", layout)
    table.upsert(df.where("id < 50").withColumn("value", lit("new")))
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 50,
        "new": 50,
    }
    assert len(list(Path(table.data_path).glob("hash_bucket=*"))) == 3
    with pytest.raises(SchemaError, match="layout"):
        Warehouse(spark, warehouse.location, buckets=5).table("rows", layout).upsert(df)


def test_partition_is_emptied_when_all_its_rows_are_deleted(table):
    table.update(delete=table.read().where("part != '30d' AND id IS NOT NULL"))
    assert_same_rows(table.read().collect(), ROWS[1:3])


def test_schema_and_layout_changes_require_overwrite(spark, warehouse, table):
    extra_column_df = make_df(spark, ROWS[:1], SCHEMA).withColumn("extra", lit(1))
    with pytest.raises(SchemaError, match="extra"):
        table.upsert(extra_column_df)
    with pytest.raises(SchemaError, match="layout"):
        warehouse.table("rows", TableLayout(key=("id",))).append(
            make_df(spark, ROWS, SCHEMA)
        )
    table.overwrite(extra_column_df)
    assert table.read().collect() == [(*ROWS[0], 1)]


def test_failed_calculation_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            table.read().withColumn(
                "value", raise_error("made-up failure").cast("string")
            )
        )
    assert_same_rows(table.read().collect(), ROWS)


@pytest.mark.parametrize("write", [Table.upsert, Table.overwrite])
def test_interrupted_write_is_invisible_to_readers_and_rolled_back_by_next_writer(
    spark, table, stopping_midway, write
):
    new_df = make_df(spark, [("7d", 2, "new")], SCHEMA)
    stopping_midway()
    with pytest.raises(InterruptedError):
        write(table, new_df)
    assert_same_rows(table.read().collect(), ROWS)

    table.upsert(new_df)
    assert_same_rows(table.read_for_update().collect(), [*ROWS, ("7d", 2, "new")])


def test_unmanaged_files_are_never_overwritten(spark, warehouse):
    table = warehouse.table("rows", LAYOUT)
    make_df(spark, ROWS, SCHEMA).write.parquet(table.data_path)
    files_before = list_files(table.data_path)
    with pytest.raises(SchemaError):
        table.overwrite(make_df(spark, [], SCHEMA))
    assert list_files(table.data_path) == files_before


def test_warehouse_prevents_path_traversal(warehouse):
    paths = [
        Path(warehouse.path(name))
        for name in ("..", "../up", "/root", "a b", "a_b", "*")
    ]
    assert len(set(paths)) == len(paths)
    assert {path.resolve().parent for path in paths} == {
        Path(warehouse.location).resolve()
    }
    with pytest.raises(SettingError):
        warehouse.path("")
