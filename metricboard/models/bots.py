"""Bot detection for members who are excluded from all leaderboards because their bot flag is null."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring, when

from metricboard.models.classifier import ScoringResult, area_under_roc, score, train
from metricboard.operators.facts import join_members
from metricboard.session import checkpoint
from metricboard.sources.inputs import Sources

log = logging.getLogger(__name__)

# Members whose id ends in one of these characters are held out of training.
TEST_ID_ENDINGS = ("0", "1", "2", "3")

_HOUR_ANGLE = "hour(ts) * pi() / 12"

# Each feature is a SQL aggregate over one member's activities.
FEATURES = {
    "tagged_name": r"max(IF(username RLIKE r'(?i)\[bot\]', 1, 0))",
    "automation_name": "max(IF(username RLIKE '(?i)(^|[-_.])(bot|ci|robot|automation)([-_.@ ]|$)', 1, 0))",
    "volume": "ln(count(*))",
    "comment_share": "count_if(type LIKE '%comment') / count(*)",
    "commit_share": "count_if(type LIKE '%commit') / count(*)",
    "review_share": "count_if(type LIKE 'pull_request-review%') / count(*)",
    "issue_opening_share": "count_if(type = 'issues-opened') / count(*)",
    "closing_share": "count_if(type LIKE '%-closed' OR type LIKE '%-merged') / count(*)",
    "social_volume": "ln(1 + count_if(type IN ('star', 'fork', 'message')))",
    "weekend_share": "count_if(weekday(ts) >= 5) / count(*)",
    # Near 1 when activity is concentrated at one time of day, near 0 when it is spread evenly over all hours.
    "daily_rhythm": f"hypot(avg(sin({_HOUR_ANGLE})), avg(cos({_HOUR_ANGLE})))",
}


def build_member_features(sources: Sources) -> DataFrame:
    """Return the ``FEATURES``, ``is_bot`` label and ``split`` for each member with at least one activity."""
    agg_exprs = (expr(sql).alias(name) for name, sql in FEATURES.items())
    features_df = sources.activities.groupBy("member_id").agg(*agg_exprs)
    split = (
        when(col("is_bot").isNull(), "unlabelled")
        .when(substring("member_id", -1, 1).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    return join_members(features_df, sources.members).withColumn("split", split)


def classify_members(sources: Sources, model_path: str) -> ScoringResult:
    """Fit on the train split, save the model to a new path, and compute a ``bot_score`` for each active member."""
    features_df = checkpoint(build_member_features(sources))
    model = train(features_df.where("split = 'train'"), list(FEATURES), "is_bot")
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    scored_df = score(model, features_df, list(FEATURES), "bot_score").select(
        "member_id", "is_bot", "split", "bot_score"
    )
    auc = area_under_roc(scored_df.where("split = 'test'"), "is_bot", "bot_score")
    log.info("bot model: the area under the ROC curve on the test members is %s", auc)
    return ScoringResult(scored_df, auc)
