"""Member surrogate keys and hashed contribution keys produce the same boards from narrower rows."""

from pathlib import Path

from metricboard import Entry
from metricboard.operators.compact import (
    MEMBER_SURROGATE_KEY,
    assign_member_surrogate_keys,
)
from metricboard.streaming.boards import follow_changes
from tests.samples import ONE_WEEK_TABLES, WEDNESDAY, make_df
from tests.test_streaming import FileStreamSource


def test_surrogate_keys_preserve_id_order_and_duplicate_ids_share_a_key(spark, week):
    ids = ["b", "", "é", "B", "b", "a ", "a"]
    members = make_df(
        spark, [(member_id,) for member_id in ids], "id string"
    ).repartition(3)
    key_id_pairs = set(
        assign_member_surrogate_keys(week.replace(members=members))
        .members.select(MEMBER_SURROGATE_KEY, "id")
        .collect()
    )
    assert [member_id for _, member_id in sorted(key_id_pairs)] == sorted(set(ids))


def test_stream_shuffles_compact_keys_and_uses_narrow_id_lookup_table(
    spark, warehouse, tmp_path, shuffles_of
):
    feed = FileStreamSource(spark, tmp_path, "activity_changes", ONE_WEEK_TABLES)
    entry = Entry("live", "boards", ["activities"], "t1", time_ranges="7d")
    shuffles = shuffles_of(follow_changes, feed.sources, warehouse, entry, WEDNESDAY)
    (key_shuffle,) = (shuffle for shuffle in shuffles if "shared_key" in shuffle)
    assert "member_id:long" in key_shuffle
    (lookup_path,) = Path(warehouse.location).glob("live_facts_*_by_id/data")
    lookup_schema = spark.read.parquet(str(lookup_path)).schema.simpleString()
    assert "key" not in lookup_schema and "username" not in lookup_schema
