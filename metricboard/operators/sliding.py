"""Exact totals over daily sliding windows, without duplicating each row per window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, greatest, lead, least

from metricboard.columns import IDENTITY_COLUMNS
from metricboard.errors import SettingError
from metricboard.functions.literals import date_literal
from metricboard.operators.counting import with_previous_day

# For each range, the first as-of date whose window no longer includes a given day.
_EXPIRY_EXPRESSIONS = {
    "7d": "date_add({day}, 8)",
    "30d": "date_add({day}, 31)",
    "ty": "add_months(trunc({day}, 'year'), 12)",
}
SLIDING_RANGES = tuple(_EXPIRY_EXPRESSIONS)


def sliding_totals(
    daily_df: DataFrame,
    time_ranges: Sequence[str] = SLIDING_RANGES,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Count distinct keys and identities per project in the window ending at the start of each ``as_of`` date.

    ``daily_df`` has ``project_slug``, ``day``, the identity columns and ``contribution_key``. The output has a
    row for every range and as-of date from ``first`` to ``last`` whose window contains any activity.

    Each occurrence of a key or identity counts from the next day until it expires, excluding days still
    covered by the previous occurrence. These intervals never overlap, so summing +1 at each start and -1 at
    each end gives the distinct count. The running sum processes at most one row per project, range and date.
    """
    unsupported_ranges = set(time_ranges) - set(_EXPIRY_EXPRESSIONS)
    if unsupported_ranges:
        raise SettingError(
            f"there are no daily totals for {', '.join(sorted(unsupported_ranges))}"
        )
    group_cols = ("project_slug", "day")
    distinct_df = daily_df.groupingSets(
        [[*group_cols, "contribution_key"], [*group_cols, *IDENTITY_COLUMNS]],
        *group_cols,
        "contribution_key",
        *IDENTITY_COLUMNS,
    )
    distinct_df = distinct_df.agg(expr("grouping(member_id) = 1 AS is_key")).where(
        "NOT is_key OR contribution_key IS NOT NULL"
    )
    occurrence_counts = (
        with_previous_day(
            distinct_df,
            ["project_slug", "is_key", "contribution_key", *IDENTITY_COLUMNS],
        )
        .groupBy(*group_cols, "previous_day")
        .agg(
            expr("count_if(is_key) AS keys"), expr("count_if(NOT is_key) AS identities")
        )
    )

    boundary_exprs = []
    for code in time_ranges:
        start = f"greatest(date_add(day, 1), {_EXPIRY_EXPRESSIONS[code].format(day='previous_day')})"
        for as_of, sign in (
            (start, 1),
            (_EXPIRY_EXPRESSIONS[code].format(day="day"), -1),
        ):
            boundary_exprs.append(
                f"named_struct('time_range', '{code}', 'as_of', {as_of}, 'sign', {sign})"
            )
    deltas = (
        occurrence_counts.selectExpr(
            "project_slug",
            "keys",
            "identities",
            f"inline(array({', '.join(boundary_exprs)}))",
        )
        .groupBy("project_slug", "time_range", "as_of")
        .agg(
            expr("sum(sign * keys) AS keys"),
            expr("sum(sign * identities) AS identities"),
        )
    )

    window_spec = Window.partitionBy("project_slug", "time_range").orderBy("as_of")
    running_totals = deltas.select(
        "project_slug",
        "time_range",
        greatest("as_of", date_literal(first)).alias("since"),
        least(date_sub(lead("as_of").over(window_spec), 1), date_literal(last)).alias(
            "until"
        ),
        F.sum("keys").over(window_spec).alias("contributions"),
        F.sum("identities").over(window_spec).alias("contributors"),
    )
    return running_totals.where("contributors > 0 AND since <= until").selectExpr(
        "project_slug",
        "time_range",
        "explode(sequence(since, until)) AS as_of",
        "contributions",
        "contributors",
    )
