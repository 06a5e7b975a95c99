"""Appending rows to a table does not rewrite its existing files."""

import pytest

from metricboard.sources.table import Table
from tests.comparison import assert_same_rows
from tests.samples import list_files, make_df
from tests.test_table import SCHEMA, LAYOUT, ROWS


def test_insert_only_update_appends_files_and_rolls_back_on_failure(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("rows", LAYOUT)
    original_add = Table._add
    new_rows = [("7d", 2, "new"), ("y", 1, "new")]
    table.overwrite(make_df(spark, ROWS, SCHEMA))

    def add_then_fail(self, df):
        monkeypatch.undo()
        original_add(self, df)
        raise InterruptedError

    monkeypatch.setattr(Table, "_add", add_then_fail)
    with pytest.raises(InterruptedError):
        table.update(insert=make_df(spark, new_rows, SCHEMA))
    assert_same_rows(table.read().collect(), ROWS)
    assert_same_rows(table.read_for_update().collect(), ROWS)

    files_before = list_files(table.data_path)
    table.update(
        insert=make_df(spark, new_rows, SCHEMA), delete=table.read().where("id = 9")
    )
    assert files_before < list_files(table.data_path)
    assert_same_rows(table.read().collect(), [*ROWS, *new_rows])
