"""Convert job settings to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a UTC timestamp literal independent of the session time zone. A date is treated as midnight."""
    if isinstance(moment, datetime):
        moment = as_utc(moment)
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def date_literal(day: date) -> Column:
    """Build a date literal independent of the session time zone and calendar settings."""
    return expr(f"DATE '{day.isoformat()}'")


def struct_array_literal(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Build a constant array of structs with the DDL schema ``"name type, ..."``, for use with ``inline``."""
    rows_json = json.dumps(list(rows), default=lambda moment: moment.isoformat())
    return from_json(lit(rows_json), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Unlike ``createDataFrame``, this does not need a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(struct_array_literal(rows, schema))
    )
