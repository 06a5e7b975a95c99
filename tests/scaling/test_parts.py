"""The number of keys per task stays bounded regardless of input size or data skew."""

import re

import pytest
from pyspark.sql.functions import lower

from metricboard import session
from metricboard.operators import steps
from metricboard.queries import board_steps
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_df

QUERIES = {
    board_steps.page_contributors: board_steps.PAGE_CONTRIBUTORS_SQL,
    board_steps.stamp_context: board_steps.STAMP_CONTEXT_SQL,
    board_steps.top_contributors: board_steps.TOP_CONTRIBUTORS_SQL,
    board_steps.distinct_by_identity: board_steps.DISTINCT_BY_IDENTITY_SQL,
}


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_PART", 2000, raising=False)


def count_key_shuffle_partitions(shuffles: list[str]) -> int:
    """Return the partition count of the only shuffle containing contribution_key.

    Also assert that it is an explicit hash repartition on that key.
    """
    (shuffle,) = (shuffle for shuffle in shuffles if "contribution_key" in shuffle)
    match = re.search(r"hashpartitioning\(.*contribution_key, (\d+)\)", shuffle)
    assert match and "REPARTITION_BY_NUM" in shuffle
    return int(match[1])


@pytest.mark.parametrize(
    "step", [steps.distinct_by_identity, steps.total_contributions, steps.join_totals]
)
def test_partition_count_scales_with_keys_of_skewed_identity(spark, shuffles_of, step):
    def count_partitions(n_keys: int) -> int:
        constant_columns = (
            f"'x' AS {name}"
            for name in ("project_slug", "member_id", "platform", "username")
        )
        df = spark.range(n_keys, numPartitions=1).selectExpr(
            *constant_columns, "md5(string(id)) AS contribution_key"
        )
        return count_key_shuffle_partitions(
            shuffles_of(step, session.with_known_size(df), ["project_slug"])
        )

    assert count_partitions(4000) > 3 * count_partitions(1000)


@pytest.mark.parametrize("query", QUERIES)
def test_boards_match_sql_with_many_partitions(spark, odd_dir, shuffles_of, query):
    assert count_key_shuffle_partitions(shuffles_of(query, spark, odd_dir)) > 8
    assert assert_matches_sql(query(spark, odd_dir), odd_dir, QUERIES[query])


def test_join_totals_accepts_key_expression_and_distinguishes_null_identity_from_total(
    spark, tmp_path
):
    rows = [
        ("p", "m", "git", "u", "A"),
        ("p", "m", "git", "u", "a"),
        ("p", None, None, None, "a"),
    ]
    rows += [
        ("p", None, None, None, "b"),
        ("p", "n", "git", "u", None),
        ("p", "m", "git", "u", "c"),
    ]
    schema_ddl = "project_slug string, member_id string, platform string, username string, sha string"
    path = str(tmp_path / "an odd 100% näme")
    make_df(spark, rows, schema_ddl).write.parquet(path)
    counts = steps.join_totals(spark.read.parquet(path), ["project_slug"], lower("sha"))
    actual = counts.select(
        "member_id", "contributions", "all_contributions", "all_contributors"
    ).collect()
    assert_same_rows(actual, [("m", 2, 3, 3), (None, 2, 3, 3), ("n", 0, 3, 3)])
