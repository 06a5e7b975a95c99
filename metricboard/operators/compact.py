"""Surrogate keys and digests that replace long strings to reduce shuffle size in aggregation and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
)

from metricboard.session import with_known_size
from metricboard.sources.inputs import Sources

MEMBER_SURROGATE_KEY = "_member_number"


def assign_member_surrogate_keys(sources: Sources) -> Sources:
    """Return the sources with a numeric surrogate key for each member id, preserving the ids' sort order.

    Contributions built from these sources use that key as ``member_id``. ``with_member_details`` restores the id.
    """
    sorted_df = sources.members.repartitionByRange("id").sortWithinPartitions("id")
    indexed_df = sorted_df.withColumn(
        MEMBER_SURROGATE_KEY, monotonically_increasing_id()
    )
    keyed_df = indexed_df.withColumn(
        MEMBER_SURROGATE_KEY, F.min(MEMBER_SURROGATE_KEY).over(Window.partitionBy("id"))
    )
    return sources.replace(members=with_known_size(keyed_df))


def get_member_surrogate_keys(members: DataFrame) -> DataFrame:
    """Return the distinct (``member_id``, ``MEMBER_SURROGATE_KEY``) pairs. Keys must already be assigned."""
    return members.selectExpr("id AS member_id", MEMBER_SURROGATE_KEY).distinct()


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash, or null for null input."""
    return unhex(substring(sha2(text, 256), 1, 32))


def split_contribution_key(key: Column, *, digested: bool = False) -> list[Column]:
    """Split a key into ``key_is_id`` and ``shared_key``, which is null if the key is the activity's own UUID.

    ``key_is_id`` is true for the activity's own UUID, false for any other UUID-like key, and null otherwise.
    """
    is_id = when(
        (octet_length(key) == 36) & (substring(key, 9, 1) == "-"), key == col("id")
    )
    shared_key = when(~is_id.eqNullSafe(True), digest(key) if digested else key)
    return [is_id.alias("key_is_id"), shared_key.alias("shared_key")]


def with_contribution_key(df: DataFrame) -> DataFrame:
    """Rebuild the key digest as ``contribution_key`` from ``key_is_id`` and a digested ``shared_key``, if present."""
    if "shared_key" not in df.columns:
        return df
    return df.withColumn(
        "contribution_key",
        when(col("key_is_id"), digest("id")).otherwise(col("shared_key")),
    )
