"""Deleting a few rows does not shuffle the target table to find them."""

from metricboard.sources.table import TableLayout, Table


def test_small_set_of_delete_keys_is_broadcast(spark, warehouse, monkeypatch, capsys):
    table = warehouse.table("rows", TableLayout(key=("id",)))
    original_writer = Table._writer
    table.overwrite(spark.range(10))
    monkeypatch.setattr(
        Table, "_writer", lambda self, df: df.explain() or original_writer(self, df)
    )
    table.update(delete=spark.range(3_000_000).where("id % 1000000 = 1"))
    assert "BroadcastHashJoin" in capsys.readouterr().out and table.read().count() == 9
