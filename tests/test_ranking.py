"""Tests that row numbers are the same whether a group is sorted in one task or across partitions."""

import random

import pytest
from pyspark.sql.functions import desc

from metricboard.operators.ranking import add_row_numbers
from tests.comparison import assert_same_rows
from tests.samples import make_df

_RNG = random.Random(1)
ROWS = [
    (
        _RNG.choice(["hot"] * 6 + ["warm"] * 2 + [f"g{n % 40}", ""]),
        _RNG.choice([None, 1, 2, n]),
        n,
    )
    for n in range(2500)
]


def reference_row_numbers(grouped: bool, depth: int | None) -> list[tuple]:
    groups = {}
    for row in sorted(ROWS, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])):
        groups.setdefault(row[0] if grouped else None, []).append(row)
    return [
        (*row, row_number)
        for rows in groups.values()
        for row_number, row in enumerate(rows[:depth], 1)
    ]


@pytest.mark.parametrize("group_by", [["team"], []])
@pytest.mark.parametrize(
    ("depth", "rows_per_task"),
    [(3, 10), (None, 10_000), (None, 100), (None, 0), (1200, 100)],
)
def test_row_numbers_match_reference(spark, group_by, depth, rows_per_task):
    df = make_df(spark, ROWS, "team string, score int, id int").repartition(5)
    ranked_df = add_row_numbers(
        df, group_by, [desc("score"), "id"], depth=depth, rows_per_task=rows_per_task
    )
    assert_same_rows(
        ranked_df.select(*df.columns, "row_number").collect(),
        reference_row_numbers(bool(group_by), depth),
    )


def test_skewed_group_is_numbered_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 200000, 'hot', CAST(id DIV 10 AS string)) AS team", "id"
    )
    ranked_df = add_row_numbers(df, ["team"], ["id"])
    assert (
        ranked_df.where("row_number = IF(team = 'hot', id, id % 10) + 1").count()
        == 300_000
    )
