"""Churn prediction: which of a quarter's contributors will make no contribution in the next quarter."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, log1p, to_date

from metricboard.functions.ratios import null_to_zero
from metricboard.models.classifier import ScoringResult, area_under_roc, score, train
from metricboard.session import checkpoint

log = logging.getLogger(__name__)

FEATURES = (
    "volume",
    "active_days",
    "idle_days",
    "span_days",
    "previous_volume",
    "year_volume",
    "year_quarters",
    "lifetime_volume",
    "tenure",
)


def build_quarterly_features(contributions: DataFrame) -> DataFrame:
    """Return ``FEATURES`` and the ``lapsed`` label per member and active ``quarter`` (4 * year + 0 to 3).

    Features use only that quarter and earlier ones; only the label depends on the next quarter.
    """
    daily_df = contributions.groupBy("member_id", to_date("ts").alias("day")).count()
    quarterly_df = daily_df.groupBy(
        "member_id", expr("4 * year(day) + quarter(day) - 1 AS quarter")
    ).agg(
        expr("sum(count) AS n_activities"),
        expr("ln(count(*)) AS active_days"),
        expr("min(datediff(add_months(trunc(day, 'quarter'), 3), day)) AS idle_days"),
        expr("datediff(max(day), min(day)) AS span_days"),
    )
    member_window = Window.partitionBy("member_id").orderBy("quarter")
    prev_quarter_window = member_window.rangeBetween(-1, -1)
    prev_year_window = member_window.rangeBetween(-4, -1)
    return quarterly_df.withColumns(
        {
            "volume": F.log("n_activities"),
            "previous_volume": log1p(
                null_to_zero(F.sum("n_activities").over(prev_quarter_window))
            ),
            "year_volume": log1p(
                null_to_zero(F.sum("n_activities").over(prev_year_window))
            ),
            "year_quarters": count("*").over(prev_year_window),
            "lifetime_volume": F.log(F.sum("n_activities").over(member_window)),
            "tenure": log1p(col("quarter") - F.min("quarter").over(member_window)),
            "lapsed": ~lead("quarter")
            .over(member_window)
            .eqNullSafe(col("quarter") + 1),
        }
    )


def predict_lapses(
    contributions: DataFrame, as_of: date, *, training_quarters: int = 8
) -> ScoringResult:
    """Compute a ``lapse_score`` for each member active in the quarter of ``as_of``, training on earlier quarters.

    Activity after that quarter never affects a score. ``lapsed`` is the ground truth once the next quarter ends.

    The training set is limited to all members of the preceding ``training_quarters`` quarters, so that the
    model tracks recent behaviour. Their features are still computed over the full history.
    """
    target_quarter = 4 * as_of.year + (as_of.month - 1) // 3
    quarter = col("quarter")
    features_df = checkpoint(
        build_quarterly_features(contributions).where(
            quarter.between(target_quarter - training_quarters, target_quarter)
        )
    )
    model = train(features_df.where(quarter < target_quarter), FEATURES, "lapsed")
    scored_df = score(
        model, features_df.where(quarter == target_quarter), FEATURES, "lapse_score"
    )
    scored_df = scored_df.select("member_id", "n_activities", "lapsed", "lapse_score")
    auc = area_under_roc(scored_df, "lapsed", "lapse_score")
    log.info(
        "lapse model: the area under the ROC curve on the held-out quarter is %s", auc
    )
    return ScoringResult(scored_df, auc)
