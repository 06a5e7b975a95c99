"""Prepare result rows for storage and select stored rows to serve, replace or delete."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    YearMonthIntervalType,
)

from metricboard.columns import CONTEXT_COLUMNS, RESULT_KEY_COLUMNS, SCOPE_COLUMNS
from metricboard.errors import SchemaError, SettingError
from metricboard.functions.dates import instant_to_utc
from metricboard.functions.literals import timestamp_literal
from metricboard.functions.text import parse_list_setting
from metricboard.operators.contexts import get_stored_contexts

# Supported delete keys, mapped to their column names.
DELETE_KEYS = {
    "tr": "time_range",
    "ps": "project_slug",
    "df": "date_from",
    "dt": "date_to",
}

# The dashboard lookup key. Each key accumulates successive periods over time.
_BOARD_KEY = (*SCOPE_COLUMNS, "time_range")

_PASSTHROUGH_TYPES = (
    BooleanType,
    DateType,
    DecimalType,
    TimestampNTZType,
    DayTimeIntervalType,
    YearMonthIntervalType,
)

# Significant digits that may be needed to round-trip a value of each floating-point type.
_FLOAT_DIGITS = {"float": range(6, 10), "double": range(15, 18)}


def normalize_result(
    df: DataFrame, *, guess_types: bool = False, reserved: Iterable[str] = ()
) -> DataFrame:
    """Losslessly cast result columns to their storage types.

    Integers become bigint, floats become double and zoned timestamps are converted to UTC. Arrays, maps,
    structs and other types require ``guess_types``. Duplicate or ``reserved`` names raise ``SchemaError``.
    """
    name_counts = Counter(name.lower() for name in (*reserved, *df.columns))
    duplicates = [name for name, count in name_counts.items() if count > 1]
    if duplicates:
        raise SchemaError(f"column names must not be repeated: {', '.join(duplicates)}")
    storage_cols = (
        _cast_to_storage_type(_quoted_col(field.name), field, guess_types).alias(
            field.name
        )
        for field in df.schema
    )
    return df.select(*storage_cols)


def parse_decimal_type(decimal_spec: str) -> DecimalType:
    """Parse a ``precision,scale`` setting such as ``38,12`` into a ``DecimalType``."""
    match = re.fullmatch(r" *([0-9]{1,2}) *, *([0-9]{1,2}) *", str(decimal_spec))
    if not match or not max(int(match[2]), 1) <= int(match[1]) <= 38:
        raise SettingError(
            f"decimals need a precision of up to 38 and a scale, as in 38,12, not {decimal_spec!r}"
        )
    return DecimalType(int(match[1]), int(match[2]))


def cast_floats_to_decimals(df: DataFrame, decimal_spec: str) -> DataFrame:
    """Cast every floating-point column to the given decimal type, for consumers that expect exact numbers.

    Each value becomes its shortest round-trip decimal, rounded half away from zero. NaN,
    infinities and values that overflow become null.
    """
    return df.withColumns(_build_decimal_casts(df, decimal_spec))


def count_failed_decimal_casts(df: DataFrame, decimal_spec: str) -> int:
    """Count the non-null values that ``cast_floats_to_decimals`` turns into null."""
    casts = _build_decimal_casts(df, decimal_spec)
    failure_counts = (
        count_if(_quoted_col(name).isNotNull() & cast_col.isNull())
        for name, cast_col in casts.items()
    )
    return sum(df.agg(*failure_counts).first()) if casts else 0


def add_calculation_timestamp(df: DataFrame, now: datetime) -> DataFrame:
    """Move the context and row number to the front, followed by the run timestamp as ``last_calculated_at``."""
    value_cols = (
        _quoted_col(name) for name in df.columns if name not in RESULT_KEY_COLUMNS
    )
    return df.select(
        *RESULT_KEY_COLUMNS,
        timestamp_literal(now).alias("last_calculated_at"),
        *value_cols,
    )


def union_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union results that have the same columns; the ``metric`` column distinguishes them."""
    return reduce(DataFrame.unionByName, results)


def preserve_calculation_timestamp(
    new_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Copy ``last_calculated_at`` to each new row from the stored row with the same key, if there is one."""
    timestamps_df = existing_df.select(
        *RESULT_KEY_COLUMNS, col("last_calculated_at").alias("_first")
    )
    joined_df = new_df.join(timestamps_df, list(RESULT_KEY_COLUMNS), "left")
    return joined_df.withColumn(
        "last_calculated_at", coalesce("_first", "last_calculated_at")
    ).drop("_first")


def parse_delete_keys(keys: str | Iterable[str]) -> list[str]:
    """Map delete keys such as ``ps,tr`` to column names. An empty list is rejected, as it would match every row."""
    keys = parse_list_setting(keys)
    if not keys or not set(keys) <= set(DELETE_KEYS):
        raise SettingError(
            f"delete keys must be one or more of {', '.join(DELETE_KEYS)}, not {','.join(keys)!r}"
        )
    return [DELETE_KEYS[key] for key in keys]


def find_matching_rows(
    results: DataFrame,
    contexts: DataFrame,
    keys: str | Iterable[str] = tuple(DELETE_KEYS),
) -> DataFrame:
    """Return the stored rows that match any context on ``metric`` and the columns named by ``keys``.

    By default, rows must match on the full context.
    """
    join_keys = ["metric", *parse_delete_keys(keys)]
    return results.join(contexts.select(*join_keys).distinct(), join_keys, "left_semi")


def find_superseded_rows(
    results: DataFrame, contexts: DataFrame, now: datetime, *, with_own: bool = False
) -> DataFrame:
    """Return the stored rows superseded by newly calculated ``contexts``.

    A superseded row shares a context's metric, project and range, has earlier start and end dates, and was
    calculated before today. ``with_own`` also includes rows that match a context exactly.
    """
    same_board = expr(" AND ".join(f"old.{name} = new.{name}" for name in _BOARD_KEY))
    is_superseded = expr("old.date_from < new.date_from AND old.date_to < new.date_to")
    is_superseded &= col("old.last_calculated_at") < timestamp_literal(now.date())
    if with_own:
        is_superseded |= expr(
            "old.date_from = new.date_from AND old.date_to = new.date_to"
        )
    return results.alias("old").join(
        contexts.alias("new"), same_board & is_superseded, "left_semi"
    )


def get_latest_boards(results: DataFrame) -> DataFrame:
    """Return all rows of the latest stored period for each metric, project and range.

    Periods are compared by end date, with ties broken by latest calculation time and then latest start date.
    """
    latest_period = F.max(struct("date_to", "last_calculated_at", "date_from")).alias(
        "newest"
    )
    latest_contexts = (
        get_stored_contexts(results)
        .groupBy(*_BOARD_KEY)
        .agg(latest_period)
        .select(*_BOARD_KEY, "newest.date_from", "newest.date_to")
    )
    return results.join(latest_contexts, list(CONTEXT_COLUMNS), "left_semi")


def lookup_board(
    results: DataFrame, metric: str, project_slug: str, time_range: str
) -> DataFrame:
    """Return a dashboard's latest board in row order, reading only its range's partitions and its project's files."""
    predicate = (
        (col("metric") == metric)
        & (col("project_slug") == project_slug)
        & (col("time_range") == time_range)
    )
    return get_latest_boards(results.where(predicate)).orderBy("row_number")


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _build_decimal_casts(df: DataFrame, decimal_spec: str) -> dict[str, Column]:
    def format_shortest_round_trip(value: Column, dtype: str) -> Column:
        # A plain cast is not enough: before Java 19 it emits unnecessary digits for some large numbers.
        candidates = (
            format_string(f"%.{digits - 1}e", value) for digits in _FLOAT_DIGITS[dtype]
        )
        return coalesce(
            *(
                when(candidate.try_cast(dtype) == value, candidate)
                for candidate in candidates
            )
        )

    target_type = parse_decimal_type(decimal_spec)
    float_cols = ((name, dtype) for name, dtype in df.dtypes if dtype in _FLOAT_DIGITS)
    return {
        name: format_shortest_round_trip(_quoted_col(name), dtype).try_cast(target_type)
        for name, dtype in float_cols
    }


def _cast_to_storage_type(
    column: Column, field: StructField, guess_types: bool
) -> Column:
    dtype = field.dataType
    if isinstance(dtype, (StringType, VarcharType, CharType)):
        return column.cast("string")
    if isinstance(dtype, IntegralType):
        return column.cast("bigint")
    if isinstance(dtype, (FloatType, DoubleType)):
        return column.cast("double")
    if isinstance(dtype, TimestampType):
        return instant_to_utc(column)
    if isinstance(dtype, _PASSTHROUGH_TYPES) or guess_types:
        return column
    raise SchemaError(
        f"column {field.name} is {dtype.simpleString()}; cast it, or turn on type guessing"
    )
