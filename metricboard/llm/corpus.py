"""Shared Spark helpers for corpus operators: document keys and materialization of intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from metricboard.session import apply_defaults, with_known_size

_NULL_ID_SORT_KEY = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    apply_defaults(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), _text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``doc``, a non-null document key that sorts by id (stored in ``doc.order``)."""
    return select_texts(docs).withColumn("doc", _doc_key())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(_doc_key().alias("doc"), struct("*").alias("row"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory, clean up its upstream shuffle files, and read it back.

    The result survives executor loss and has a known size, so Spark broadcasts it only if it is small. Joins
    against it also have an exchange on both sides, which adaptive query execution needs to split skewed partitions.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return with_known_size(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _doc_key() -> Column:
    sort_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return struct(
        sort_key.alias("order"), xxhash64(_text_or_empty()).alias("text_hash")
    )
