"""Training, scoring and evaluation helpers for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

# Fallback score for every row when no model could be trained.
NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the ROC AUC on the held-out set. The AUC is None unless both classes are present."""

    rows: DataFrame
    held_out_auc: float | None


def train(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticRegressionModel | None:
    """Fit a regularized logistic regression to a boolean label. Return None unless both classes are present."""
    if not _has_both_classes(train_df, label_col):
        return None
    assembled_df = _with_feature_vector(train_df, feature_cols).select(
        "features", col(label_col).cast("double").alias("label")
    )
    return LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(assembled_df)


def score(
    model: LogisticRegressionModel | None,
    df: DataFrame,
    feature_cols: Sequence[str],
    score_col: str,
) -> DataFrame:
    """Add the positive-class probability as ``score_col``, using a column expression so executors need no model."""
    if model is None:
        return df.withColumn(score_col, lit(NEUTRAL_SCORE))
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return df.withColumn(score_col, 1 / (1 + exp(-sum(terms, lit(model.intercept)))))


def area_under_roc(
    scored_df: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Compute the area under the ROC curve. Return None unless both classes are present."""
    if not _has_both_classes(scored_df, label_col):
        return None
    predictions_df = scored_df.select(
        col(score_col).alias("rawPrediction"),
        col(label_col).cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator().evaluate(predictions_df)


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*feature_cols).cast("array<double>"))
    )


def _has_both_classes(df: DataFrame, label_col: str) -> bool:
    return bool(df.agg(F.min(label_col) != F.max(label_col)).first()[0])
