"""User-defined metrics written in Spark SQL.

By default a query runs once per context, with the named parameters ``:project_slug``, ``:date_from`` and
``:date_to``. To scale to many projects, set ``all_contexts``, join the ``contexts`` table and return
``project_slug`` and ``time_range``. The query then runs once, in a single scan, with ``:date_from`` and
``:date_to`` spanning all periods.

In both modes results are paginated per context, whether or not the query includes ``LIMIT :limit OFFSET :offset``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from metricboard.columns import CONTEXT_COLUMNS, RESULT_HEADER_COLUMNS
from metricboard.errors import SchemaError, SettingError
from metricboard.functions.literals import date_literal
from metricboard.functions.text import mask_sql_comments_and_quotes
from metricboard.operators.ranking import (
    positions_to_row_numbers,
    add_row_numbers,
    max_rank_for_page,
    paginate,
    with_position,
)
from metricboard.operators.results import normalize_result, union_results
from metricboard.session import checkpoint, union_all, with_known_size
from metricboard.sources.inputs import Sources

# Number of per-context queries batched into one Spark job.
_STATEMENTS_PER_JOB = 32

# Columns that uniquely identify a context within one metric and run.
_CONTEXT_KEY = ["project_slug", "time_range"]

# Sentinel bound to :limit when no limit is set, for references outside a LIMIT clause.
_NO_LIMIT = 2**62


@dataclass(frozen=True)
class SqlMetric:
    """A named metric defined by a SQL query. Row numbers follow the query's ORDER BY."""

    name: str
    sql: str

    @classmethod
    def load(cls, directory: str | Path, name: str) -> SqlMetric:
        """Load a metric from ``<directory>/<name>.sql``."""
        path = Path(directory) / f"{name}.sql"
        if not re.fullmatch(r"[\w-]+", name) or not path.is_file():
            raise SettingError(
                f"unknown metric {name!r}: there is no such SQL file in {directory}"
            )
        return cls(name, path.read_text(encoding="utf-8"))


def run_sql_metric(
    sources: Sources,
    metric: SqlMetric,
    contexts: DataFrame,
    parameters: Mapping[str, Any],
    *,
    all_contexts: bool = False,
    limit: int | None = None,
    offset: int = 0,
    guess_types: bool = False,
) -> DataFrame:
    """Return one page of query results per context, cast to storage types, with context columns and ``row_number``.

    Parameters are bound as values, which prevents SQL injection. A missing parameter raises an error.
    The ``metric`` column is reserved for the metric name, so a query column with that name becomes ``metric_label``.
    """
    sql = (
        _strip_pagination_clauses(metric.sql)
        if all_contexts or limit is None
        else metric.sql
    )
    remaining_offset = (
        0 if re.search(r":offset\b", mask_sql_comments_and_quotes(sql)) else offset
    )
    max_rank = max_rank_for_page(limit, remaining_offset)
    parameters = {
        **parameters,
        "limit": _NO_LIMIT if max_rank is None else max_rank,
        "offset": offset,
    }
    contexts = contexts.select(*CONTEXT_COLUMNS)

    def prepare_result(df: DataFrame, reserved_cols: Sequence[str]) -> DataFrame:
        df = df.withColumnRenamed("metric", "metric_label")
        return with_position(
            normalize_result(df, guess_types=guess_types, reserved=reserved_cols)
        )

    def run_query(context: Row) -> DataFrame:
        values = {
            name: lit(context[name]) for name in ("metric", *_CONTEXT_KEY)
        } | _bounds(context)
        return prepare_result(
            sources.query(sql, {**parameters, **values}), RESULT_HEADER_COLUMNS
        ).withColumns(values)

    if all_contexts:
        contexts = with_known_size(contexts)
        date_range = contexts.agg(
            F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to")
        ).first()
        df = sources.replace(contexts=contexts).query(
            sql, {**parameters, **_bounds(date_range)}
        )
        if not set(_CONTEXT_KEY) <= set(df.columns):
            raise SchemaError(
                f"metric {metric.name} must return {' and '.join(_CONTEXT_KEY)} to cover all contexts"
            )
        df = checkpoint(
            prepare_result(
                df, [name for name in RESULT_HEADER_COLUMNS if name not in _CONTEXT_KEY]
            )
        )
        ranked_df = add_row_numbers(df, _CONTEXT_KEY, ["_position"], depth=max_rank)
        ranked_df = ranked_df.drop("_position").join(contexts, _CONTEXT_KEY)
    else:
        batches = batched(contexts.toLocalIterator(), _STATEMENTS_PER_JOB)
        ranked_df = union_all(
            positions_to_row_numbers(
                checkpoint(union_results(map(run_query, batch))), CONTEXT_COLUMNS
            )
            for batch in batches
        )
        if ranked_df is None:
            placeholder = Row(
                metric=metric.name,
                project_slug="",
                time_range="",
                date_from=None,
                date_to=None,
            )
            ranked_df = positions_to_row_numbers(
                run_query(placeholder).limit(0), CONTEXT_COLUMNS
            )
    return paginate(ranked_df, limit, remaining_offset)


def _strip_pagination_clauses(sql: str) -> str:
    """Remove ``LIMIT :limit`` and ``OFFSET :offset``, which would force all rows through a single Spark task."""
    for clause in re.finditer(
        r"\b(?i:LIMIT)\s*:limit\b|\b(?i:OFFSET)\s*:offset\b",
        mask_sql_comments_and_quotes(sql),
    ):
        sql = sql[: clause.start()] + " " * len(clause[0]) + sql[clause.end() :]
    return sql


def _bounds(period: Row) -> dict[str, Column]:
    return {
        name: date_literal(period[name] or date.min)
        for name in ("date_from", "date_to")
    }
