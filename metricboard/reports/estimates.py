"""Fast approximate aggregations using bounded-size sketches, for reports that do not need exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    to_date,
    trunc,
    xxhash64,
)

from metricboard.columns import IDENTITY_COLUMNS, PERIOD_COLUMNS, SCOPE_COLUMNS
from metricboard.operators.calendar import Period
from metricboard.operators.counting import count_distinct_keys
from metricboard.operators.facts import join_members
from metricboard.operators.filters import drop_soft_deleted
from metricboard.operators.periods import PeriodMask
from metricboard.sources.table import TableLayout

# 2^14 buckets: at most 8 KB per sketch, with a standard error of about 0.8 percent.
SKETCH_BITS = 14

SKETCH_LAYOUT = TableLayout(
    ("project_slug", "day"),
    ("quarter",),
    derived={"quarter": lambda: trunc("day", "quarter")},
)


def daily_sketches(contributions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of one metric's ``keys`` and ``identities`` per project and ``day``."""
    # Sketches ignore empty strings and nulls. Prefix keys and hash identities so that empty keys and
    # identities with null fields are still counted.
    prefixed_key = concat(lit("#"), "contribution_key")
    identity_hash = xxhash64(
        *(part for name in IDENTITY_COLUMNS for part in (col(name), isnull(name)))
    )
    return contributions.groupBy("project_slug", to_date("ts").alias("day")).agg(
        hll_sketch_agg(prefixed_key, SKETCH_BITS).alias("keys"),
        hll_sketch_agg(identity_hash, SKETCH_BITS).alias("identities"),
    )


def estimate_period_totals(sketches: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Estimate distinct keys and identities per project and period, using only the output of ``daily_sketches``.

    Days that belong to the same set of periods are merged first, so each daily sketch is read once.
    """
    mask = PeriodMask(periods)
    union_exprs = [hll_union_agg(name).alias(name) for name in ("keys", "identities")]
    tagged_sketches = mask.tag(
        sketches.withColumn("ts", col("day").cast("timestamp_ntz"))
    )
    period_sketches = mask.unfold(
        tagged_sketches.groupBy("project_slug", "mask").agg(*union_exprs)
    ).where(mask.in_period())
    return (
        period_sketches.groupBy("project_slug", *PERIOD_COLUMNS)
        .agg(*union_exprs)
        .select(
            "project_slug",
            *PERIOD_COLUMNS,
            hll_sketch_estimate("keys").alias("approx_contributions"),
            hll_sketch_estimate("identities").alias("approx_contributors"),
        )
    )


def estimate_contribution_quantiles(
    contributions: DataFrame,
    periods: Sequence[Period],
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10000,
) -> DataFrame:
    """Estimate quantiles of contributions per leaderboard row, across all projects.

    The relative rank error is at most 1 / ``accuracy``.
    """
    counts = count_distinct_keys(
        contributions, periods, [*SCOPE_COLUMNS, *IDENTITY_COLUMNS]
    )
    summary = counts.groupBy("metric", "time_range").agg(
        count("*").alias("n_values"),
        F.max("contributions").alias("max_contributions"),
        percentile_approx(
            "contributions", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("quantiles"),
    )
    quantiles = {
        f"p{percentile}": col("quantiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return summary.withColumns(quantiles).drop("quantiles")


def find_heavy_hitters(
    activities: DataFrame, members: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find members with at least ``min_share`` of their tenant's non-deleted rows.

    Members below half of ``min_share`` are never returned. Only one frequent-items sketch per task and
    tenant is shuffled. It is sized to keep the error below a quarter of ``min_share``, and the filter
    threshold lies midway between the inclusion and exclusion bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    tenants = (
        drop_soft_deleted(activities)
        .where("member_id IS NOT NULL")
        .groupBy("tenant_id")
        .agg(
            expr("count(*) AS tenant_rows"),
            expr(f"approx_top_k(member_id, {top_k}, {max_items_tracked}) AS frequent"),
        )
    )
    heavy_hitters = tenants.selectExpr(
        "tenant_id", "tenant_rows", "inline(frequent) AS (member_id, approx_rows)"
    )
    heavy_hitters = heavy_hitters.where(
        col("approx_rows") >= col("tenant_rows") * (0.75 * min_share)
    )
    enriched = join_members(heavy_hitters, members, "left")
    return enriched.select(
        "tenant_id", "member_id", "is_bot", "tenant_rows", "approx_rows"
    )
