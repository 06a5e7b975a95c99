"""Sketch-based approximate queries. Tests verify their error bounds against exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricboard.metrics import STANDARD_METRICS
from metricboard.queries.deployment import (
    main_tenant_contributions,
    create_warehouse,
    open_sources,
    periods_today,
)
from metricboard.reports import estimates


def approx_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate contribution and contributor counts per project for all 13 ranges from stored daily sketches."""
    table = create_warehouse(spark).table("daily_sketches", estimates.SKETCH_LAYOUT)
    table.overwrite(
        estimates.daily_sketches(
            main_tenant_contributions(open_sources(spark, data_dir))
        )
    )
    return estimates.estimate_period_totals(table.read(), periods_today(spark, "all"))


def approx_contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of contributions per contributor for each metric and range."""
    facts = main_tenant_contributions(open_sources(spark, data_dir), STANDARD_METRICS)
    return estimates.estimate_contribution_quantiles(facts, periods_today(spark))


def approx_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: members who account for at least 0.2 percent of their tenant's activities."""
    sources = open_sources(spark, data_dir)
    return estimates.find_heavy_hitters(sources.activities, sources.members)
