"""Match rows to the periods that contain them, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from metricboard.columns import SCOPE_COLUMNS
from metricboard.functions.literals import struct_array_literal
from metricboard.operators.calendar import (
    ALL_TIME_START,
    PERIOD_FIELDS,
    Period,
    explode_periods,
    with_comparison_window,
)
from metricboard.operators.filters import filter_period
from metricboard.session import hint_no_broadcast, with_known_size


class PeriodMask:
    """A bitmask over periods shared by all rows, stored as one long or, for many periods, an array of longs.

    Periods overlap, and distinct counts are not additive. Instead of being duplicated per period, each
    row gets a ``mask`` with a bit set for every window that contains it. The ``union`` over the rows
    of a key then gives the windows in which the key occurs, and every row is shuffled only once.
    """

    WORD_BITS = 63

    def __init__(self, periods: Sequence[Period], *, compare: bool = False) -> None:
        self._slots: dict[tuple[date, date], int] = {}
        self._periods = []
        for period in dict.fromkeys(periods):
            slot = self._slot(period.date_from, period.date_to)
            prev_slot = (
                self._slot(period.prev_from, period.date_from) if compare else None
            )
            self._periods.append(
                {**asdict(period), "slot": slot, "prev_slot": prev_slot}
            )
        self._edges = sorted(
            {day for start, end in self._slots if start < end for day in (start, end)}
        )
        self._edges = self._edges or [ALL_TIME_START]
        self._words = range(max(len(self._slots) - 1, 0) // self.WORD_BITS + 1)

    def column(self) -> Column:
        """Return the bitmask expression for a row's ``ts``."""
        cases = (
            f"WHEN ts >= TIMESTAMP_NTZ '{day}' THEN {self._mask_of(day)}"
            for day in reversed(self._edges)
        )
        return expr(f"CASE {' '.join(cases)} ELSE {self._mask_of(date.max)} END")

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``mask`` and drop the rows that fall outside every window."""
        df = filter_period(df, self._edges[0], self._edges[-1])
        return df.withColumn("mask", self.column()).where(
            f"mask != {self._mask_of(date.max)}"
        )

    def union(self, condition: str = "true") -> Column:
        """Aggregate the masks of the rows that match a SQL condition with a bitwise OR."""
        return expr(
            self._packed(
                [
                    f"bit_or(IF({condition}, {self._word('mask', word)}, 0L))"
                    for word in self._words
                ]
            )
        )

    def sums(self, value_expr: str) -> Column:
        """Sum a SQL expression per window into an array indexed by slot. Empty windows are null."""
        sums = (
            f"sum(IF({self._has('mask', slot)}, {value_expr}, NULL))"
            for slot in self._slots.values()
        )
        return expr(f"CAST(array({', '.join(sums)}) AS array<bigint>)")

    def unfold(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per period, adding the period's columns, ``slot`` and ``prev_slot``."""
        return df.select(
            "*",
            inline(
                struct_array_literal(
                    self._periods, f"{PERIOD_FIELDS}, slot int, prev_slot int"
                )
            ),
        )

    def in_period(self, mask: str = "mask") -> Column:
        """Check whether the bit for the row's period is set. Use after ``unfold``."""
        return expr(self._has(mask, "slot"))

    def in_comparison(self, mask: str = "mask") -> Column:
        """Check whether the bit for the row's comparison window is set. Use after ``unfold``."""
        return expr(self._has(mask, "prev_slot"))

    def _slot(self, start: date, end: date) -> int:
        return self._slots.setdefault((start, end), len(self._slots))

    def _mask_of(self, day: date) -> str:
        bits = sum(
            1 << slot
            for (start, end), slot in self._slots.items()
            if start <= day < end
        )
        return self._packed(
            [
                f"{(bits >> word * self.WORD_BITS) % (1 << self.WORD_BITS)}L"
                for word in self._words
            ]
        )

    def _has(self, mask: str, slot: int | str) -> str:
        return f"getbit({self._word(mask, f'{slot} DIV {self.WORD_BITS}')}, {slot} % {self.WORD_BITS}) = 1"

    def _word(self, mask: str, word: int | str) -> str:
        return f"{mask}[{word}]" if len(self._words) > 1 else mask

    @staticmethod
    def _packed(words: Sequence[str]) -> str:
        return f"array({', '.join(words)})" if len(words) > 1 else words[0]


def assign_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Explode each row into one row per period containing its ``ts``. Intended for a small number of periods."""
    start = min((period.date_from for period in periods), default=None)
    end = max((period.date_to for period in periods), default=None)
    return (
        filter_period(df, start, end)
        .select("*", explode_periods(periods))
        .where("ts >= date_from AND ts < date_to")
    )


def reach_of(contexts: DataFrame, group_by: Sequence[str] = SCOPE_COLUMNS) -> DataFrame:
    """Return the ``_start`` and ``_end`` that span all periods and comparison windows in each group of contexts."""
    windows = with_comparison_window(contexts.where("date_from < date_to"))
    return windows.groupBy(*group_by).agg(
        F.min("prev_from").alias("_start"), F.max("date_to").alias("_end")
    )


def within_reach(
    df: DataFrame, contexts: DataFrame, group_by: Sequence[str] = SCOPE_COLUMNS
) -> DataFrame:
    """Keep the rows within the date range spanned by the contexts for their metric and project.

    A row is duplicated for each value of any additional ``group_by`` column in ``contexts``.
    """
    date_bounds = with_known_size(reach_of(contexts, group_by))
    return (
        df.join(date_bounds, list(SCOPE_COLUMNS))
        .where("ts >= _start AND ts < _end")
        .drop("_start", "_end")
    )


class PeriodIndex:
    """A table of periods of any size, prepared for a range join.

    The timeline is split into slices with roughly equal numbers of period bounds, and each period is assigned
    to every slice that it or its comparison window overlaps. The range join becomes an equi-join on the
    slice, which also spreads a hot join key over many tasks. ``periods`` is read twice.
    """

    # Maximum number of distinct bounds for which a per-row search is worthwhile.
    FEW_BOUNDS = 128

    def __init__(self, periods: DataFrame, *, slices: int = 16) -> None:
        periods = with_comparison_window(periods.where("date_from < date_to"))
        bounds = periods.select(
            posexplode(array("prev_from", "date_to", "date_from")).alias("nth", "bound")
        )
        fractions = [step / slices for step in range(1, slices)] or [1.0]
        day = unix_date("bound")
        outer_bound_quantiles = percentile_approx(
            when(col("nth") < 2, day), fractions, 1000
        )
        distinct_bounds = when(
            size(collect_set(day)) <= self.FEW_BOUNDS,
            sort_array(collect_set(day), asc=False),
        )
        min_day, max_day, cut_points, self._bounds = bounds.agg(
            F.min(day), F.max(day), outer_bound_quantiles, distinct_bounds
        ).first()
        self._span = (_epoch_day(min_day or 0), _epoch_day(max_day or 0))
        self._cuts = sorted(set(cut_points or [0]))
        overlapping_slices = sequence(
            self._slice_of("prev_from"), self._slice_of("date_to - 1")
        )
        self._listed = periods.withColumn("time_slice", explode(overlapping_slices))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``ts`` to the overall span of the periods and comparison windows, using predicate pushdown."""
        return filter_period(df, *self._span)

    def first_equivalent_day(self, day: str) -> Column:
        """Round ``day`` down to the nearest bound, which is in the same windows. No-op if there are too many bounds."""
        if not self._bounds:
            return expr(day)
        cases = (
            f"WHEN unix_date({day}) >= {bound} THEN {bound}" for bound in self._bounds
        )
        return expr(
            f"date_from_unix_date(CASE {' '.join(cases)} ELSE unix_date({day}) END)"
        )

    def join(
        self, df: DataFrame, on: Sequence[str] = (), *, together: Sequence[str] = ()
    ) -> DataFrame:
        """Join each row to the periods that match its ``on`` columns and contain its ``day``.

        ``is_current`` is true inside the period and false inside its comparison window. Rows with the same
        slice and ``on`` values (``together`` values if ``on`` is empty) are joined in one task unless their
        partition is too large, so that a downstream aggregation can combine them map-side.
        """
        df = df.withColumn("time_slice", self._slice_of("day"))
        if on:
            # Avoid a broadcast: per-key periods grow with the data, and Spark underestimates their exploded size.
            joined = df.join(hint_no_broadcast(self._listed), [*on, "time_slice"])
        else:
            df = df.hint("rebalance", *together, "time_slice") if together else df
            joined = df.join(with_known_size(self._listed), "time_slice")
        joined = joined.where("day >= prev_from AND day < date_to").drop("time_slice")
        return joined.withColumn("is_current", expr("day >= date_from"))

    def _slice_of(self, day: str) -> Column:
        cases = (
            f"WHEN unix_date({day}) < {cut_point} THEN {index}"
            for index, cut_point in enumerate(self._cuts)
        )
        return expr(f"CASE {' '.join(cases)} ELSE {len(self._cuts)} END")


def _epoch_day(days: int) -> date:
    return date.fromordinal(max(date(1970, 1, 1).toordinal() + days, 1))
