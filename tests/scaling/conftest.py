"""Fixture for inspecting the shuffles in a job's physical plans."""

import re

import pytest


@pytest.fixture
def shuffles_of(spark, monkeypatch, capsys):
    """Yield a function that runs a job and returns the input columns and partitioning of each shuffle.

    Covers the job's result and its checkpoints. Automatic broadcast joins are disabled.
    """
    df_class = type(spark.range(0))
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    original_checkpoint = df_class.checkpoint
    original_threshold = spark.conf.get(threshold_key)

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_shuffles(job, *args) -> list[str]:
        if (result := job(*args)) is not None:
            result.explain("formatted")
        shuffles = re.findall(
            r"\) Exchange\n(Input .*\nArguments: .*)", capsys.readouterr().out
        )
        return [
            re.sub(r"#\d+", "", re.sub(r"#\d+L", ":long", shuffle))
            for shuffle in shuffles
        ]

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    spark.conf.set(threshold_key, "-1")
    yield capture_shuffles
    spark.conf.set(threshold_key, original_threshold)
