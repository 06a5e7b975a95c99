"""Partition counts for joins, aggregations and rankings scale with input size to bound the rows per task."""

import re
from datetime import timedelta
from hashlib import sha256

import pytest

from metricboard import session
from metricboard.queries import board_steps
from metricboard.queries.deployment import MAIN_TENANT, NOW
from tests.comparison import assert_matches_sql
from tests.samples import make_activity, write_tables

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

QUERIES = {
    board_steps.page_contributors: board_steps.PAGE_CONTRIBUTORS_SQL,
    board_steps.project_leaderboard: board_steps.PROJECT_LEADERBOARD_SQL,
    board_steps.top_contributors: board_steps.TOP_CONTRIBUTORS_SQL,
    board_steps.distinct_by_identity: board_steps.DISTINCT_BY_IDENTITY_SQL,
}


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_PART", 5000)


def write_large_project(base_dir, n_rows: int) -> str:
    """Write synthetic tables with n_rows comments from 20 members in a single segment."""
    common_fields = {"tenant_id": MAIN_TENANT, "ts": NOW - timedelta(days=8)}
    activities = [
        make_activity(
            n,
            f"m{n % 20}",
            f"user{n % 20}",
            "issue-comment",
            id=sha256(b"%d" % n).hexdigest(),
            **common_fields,
        )
        for n in range(n_rows)
    ]
    members = [(f"m{n}", None, False) for n in range(20)]
    return write_tables(
        base_dir / str(n_rows),
        activities=activities,
        members=members,
        subprojects=[("s1", "alpha")],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_partition_counts_scale_with_input_size(
    spark, tmp_path, shuffles_of, query
):
    def get_min_partition_count(data_dir: str) -> int:
        shuffles = shuffles_of(query, spark, data_dir)
        return min(
            int(re.search(r"hashpartitioning\(.*, (\d+)\)", shuffle)[1])
            for shuffle in shuffles
        )

    small_dir = write_large_project(tmp_path, 600)
    large_dir = write_large_project(tmp_path, 2400)
    assert get_min_partition_count(large_dir) > 3 * get_min_partition_count(small_dir)
    assert assert_matches_sql(query(spark, large_dir), large_dir, QUERIES[query])


def write_small_projects(base_dir, n_projects: int) -> str:
    """Write synthetic tables with one comment per project, each from a different member."""
    common_fields = {"tenant_id": MAIN_TENANT, "ts": NOW - timedelta(days=8)}
    names = [sha256(b"%d" % n).hexdigest() for n in range(n_projects)]
    activities = [
        make_activity(n, name, name, "issue-comment", segment_id=name, **common_fields)
        for n, name in enumerate(names)
    ]
    members = [(name, None, False) for name in names]
    subprojects = [(name, name) for name in names]
    return write_tables(
        base_dir / str(n_projects),
        activities=activities,
        members=members,
        subprojects=subprojects,
    )


def test_cluster_shuffle_partitions_are_not_coalesced_to_one_per_core(spark, tmp_path):
    cluster_session = spark.newSession()
    cores = max(spark.sparkContext.defaultParallelism, 8)
    cluster_session.conf.set(SHUFFLE_PARTITIONS_KEY, 25 * cores)
    cluster_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
    )
    small_dir = write_small_projects(tmp_path, 20 * cores)
    large_dir = write_small_projects(tmp_path, 80 * cores)
    small_df, large_df = (
        board_steps.top_contributors(cluster_session, data_dir)
        for data_dir in (small_dir, large_dir)
    )
    assert large_df.rdd.getNumPartitions() > 3 * small_df.rdd.getNumPartitions()
    assert large_df.sparkSession.conf.get(
        SHUFFLE_PARTITIONS_KEY
    ) == cluster_session.conf.get(SHUFFLE_PARTITIONS_KEY)
    assert assert_matches_sql(large_df, large_dir, board_steps.TOP_CONTRIBUTORS_SQL)


@pytest.mark.parametrize(
    ("threshold", "join"), [("1b", "ShuffledHashJoin"), ("10m", "BroadcastHashJoin")]
)
def test_hash_joins_use_dimensions_as_build_side_for_skewed_segment(
    spark, tmp_path, capsys, threshold, join
):
    isolated_session = spark.newSession()
    data_dir = write_large_project(tmp_path, 600)
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    counts = board_steps.distinct_by_identity(isolated_session, data_dir)
    counts.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"(\w+Join) \[(\w+)#.*BuildRight", plan) == [
        (join, "member_id"),
        (join, "segment_id"),
    ]
    assert "Sort" not in plan
    assert assert_matches_sql(counts, data_dir, board_steps.DISTINCT_BY_IDENTITY_SQL)


def test_session_with_enough_partitions_is_reused(spark):
    assert (
        session.size_session_for_input(
            spark, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) * session.BYTES_PER_PART
        )
        is spark
    )


@pytest.mark.parametrize("own", [{}, {ADVISORY_PARTITION_SIZE_KEY: "1m"}])
def test_sized_session_inherits_config_without_modifying_original(spark, own):
    original = spark.newSession()
    for name, value in {"spark.sql.session.timeZone": "Asia/Tokyo", **own}.items():
        original.conf.set(name, value)
    settings = original.conf.getAll
    sized = session.size_session_for_input(original, 500_000)
    assert sized.conf.getAll == {
        ADVISORY_PARTITION_SIZE_KEY: "10000",
        **settings,
        SHUFFLE_PARTITIONS_KEY: "100",
    }
    assert original.conf.getAll == settings
