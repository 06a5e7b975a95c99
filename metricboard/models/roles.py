"""Cluster contributors into roles by their mix of commits, issues, pull requests and reviews."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from metricboard.functions.activity import (
    COMMIT_TYPES,
    ISSUE_TYPES,
    PULL_REQUEST_TYPES,
    REVIEW_TYPES,
)
from metricboard.session import checkpoint, run_concurrently

SHARES = {
    "commit_share": COMMIT_TYPES,
    "issue_share": ISSUE_TYPES,
    "pr_share": PULL_REQUEST_TYPES,
    "review_share": REVIEW_TYPES,
}


def compute_contribution_shares(contributions: DataFrame) -> DataFrame:
    """Return the fraction of each member's contribution rows in each ``SHARES`` category. The four sum to 1."""
    share_exprs = (
        (count_if(col("type").isin(*types)) / count("*")).alias(name)
        for name, types in SHARES.items()
    )
    return contributions.groupBy("member_id").agg(*share_exprs)


def assign_roles(
    contributions: DataFrame, *, num_roles: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each member's shares and k-means ``role``, using the best of ``num_runs`` to avoid poor local optima."""
    shares_df = checkpoint(compute_contribution_shares(contributions))
    num_roles = shares_df.select(*SHARES).distinct().limit(num_roles).count()
    if num_roles < 2:
        return shares_df.withColumn("role", lit(0))
    features_df = shares_df.withColumn("features", array_to_vector(array(*SHARES)))

    def fit_kmeans(seed: int):
        return KMeans(k=num_roles, seed=seed, tol=1e-3, predictionCol="role").fit(
            features_df
        )

    best_model = min(
        run_concurrently(shares_df.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def describe_roles(roles_df: DataFrame) -> DataFrame:
    """Return the member count (``n_members``) and mean shares for each role."""
    return roles_df.groupBy("role").agg(
        count("*").alias("n_members"), *(avg(name).alias(name) for name in SHARES)
    )
