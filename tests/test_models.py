"""Tests for model quality on held-out data, data leakage, and handling of insufficient training data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from metricboard import Audience, Sources, contributions
from metricboard.metrics import ACTIVITIES
from metricboard.models.bots import classify_members
from metricboard.models.lapse import predict_lapses
from metricboard.models.roles import SHARES, assign_roles, describe_roles
from metricboard.queries import people
from metricboard.queries import plain_sql as sql
from metricboard.queries.deployment import main_tenant_contributions
from tests.comparison import assert_matches_sql, assert_same_rows

QUARTER = date(2024, 10, 1)


@pytest.fixture
def data_dir(test_data):
    return str(test_data / "sf0.1")


def compute_roc_auc(pairs) -> float:
    positives, negatives = (
        np.array([score for label, score in pairs if label is target])
        for target in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


def test_bot_classifier_meets_auc_threshold_on_test_split(spark, data_dir):
    scored = people.bot_classifier(spark, data_dir)
    assert_matches_sql(
        scored.where("bot_score BETWEEN 0 AND 1").drop("bot_score"),
        data_dir,
        """SELECT id AS member_id, is_bot,
            CASE WHEN is_bot IS NULL THEN 'unlabelled' WHEN regexp_matches(id, '[0-3]$') THEN 'test'
                ELSE 'train' END AS split
        FROM members WHERE id IN (SELECT member_id FROM activities)""",
    )
    assert (
        compute_roc_auc(
            scored.where("split = 'test'").select("is_bot", "bot_score").collect()
        )
        >= 0.82
    )


def test_held_out_labels_do_not_affect_bot_scores(odd, tmp_path):
    flipped_df = odd.members.withColumn(
        "is_bot", col("is_bot") != col("id").rlike("[0-3]$")
    )
    first = classify_members(odd, str(tmp_path / "first"))
    second = classify_members(odd.replace(members=flipped_df), str(tmp_path / "second"))
    assert_same_rows(
        *(
            scored.rows.select("member_id", "bot_score").collect()
            for scored in (first, second)
        )
    )
    assert first.held_out_auc + second.held_out_auc == pytest.approx(1)


def test_lapse_model_meets_auc_threshold_on_held_out_quarter(spark, data_dir):
    scored = people.contributor_lapse_model(spark, data_dir)
    query = """SELECT member_id, count(*) FILTER (ts < '2025-01-01') AS n_activities, max(ts) < '2025-01-01' AS lapsed
        FROM counted WHERE metric = 'activities' AND ts >= '2024-10-01' AND ts < '2025-04-01'
        GROUP BY member_id HAVING n_activities > 0"""
    assert_matches_sql(
        scored.where("lapse_score BETWEEN 0 AND 1").drop("lapse_score"),
        data_dir,
        sql.statement(sql.counted(), query),
    )
    assert compute_roc_auc(scored.select("lapsed", "lapse_score").collect()) >= 0.65


def test_future_activities_do_not_affect_lapse_scores(spark, test_data):
    facts = main_tenant_contributions(Sources(spark, str(test_data / "sf0.01")))
    with_future, past_only = (
        predict_lapses(df, QUARTER) for df in (facts, facts.where("year(ts) < 2025"))
    )
    assert_same_rows(
        *(
            scored.rows.select("member_id", "lapse_score").collect()
            for scored in (with_future, past_only)
        )
    )
    assert with_future.held_out_auc > 0.5 and past_only.held_out_auc is None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_role_clusters_explain_most_variance(spark, test_data, scale):
    roles_df = people.contributor_roles(spark, str(test_data / scale))
    shares_sql = f"""SELECT member_id, avg(({sql.IS_COMMIT})::INT) AS commit_share,
            avg((type LIKE 'issue%')::INT) AS issue_share,
            avg((type SIMILAR TO 'pull_request-(opened|closed|merged)')::INT) AS pr_share,
            avg((type SIMILAR TO 'pull_request-(review.*|comment)')::INT) AS review_share
        FROM counted WHERE metric = 'activities' GROUP BY member_id"""
    assert_matches_sql(
        roles_df.drop("role"),
        test_data / scale,
        sql.statement(sql.counted(), shares_sql),
    )

    members = roles_df.toPandas()
    features = members[list(SHARES)]
    within_cluster_sse = (
        ((features - features.groupby(members.role).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (
        set(members.role) == set(range(5))
        and members.groupby(list(SHARES)).role.nunique().max() == 1
    )
    assert (
        dict(describe_roles(roles_df).select("role", "n_members").collect())
        == members.role.value_counts().to_dict()
    )


@pytest.mark.parametrize(("tenant_id", "n_members"), [("t1", 3), ("nobody", 0)])
def test_models_handle_insufficient_training_data(week, tmp_path, tenant_id, n_members):
    facts = contributions(week, [ACTIVITIES], Audience(tenant_id))
    assert assign_roles(facts).where("role BETWEEN 0 AND 4").count() == n_members
    assert [
        row.lapse_score
        for row in predict_lapses(facts, date(2023, 11, 1)).rows.collect()
    ] == [0.5] * n_members
    sources_without_bots = week.replace(activities=facts.drop("is_bot"))
    scored = classify_members(sources_without_bots, str(tmp_path / "model"))
    assert [row.bot_score for row in scored.rows.collect()] == [0.5] * n_members
