"""Tests for checkpoint locations and session config precedence."""

from types import SimpleNamespace

import pytest

from metricboard import SettingError
from metricboard.session import (
    CHECKPOINT_DIR_KEY,
    apply_defaults,
    checkpoint,
    get_checkpoint_dir,
    with_known_size,
)
from tests.samples import list_files


@pytest.mark.parametrize("keep", [checkpoint, with_known_size])
def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark, keep):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    files_before = list_files(checkpoint_dir)
    checkpointed_df = keep(spark.range(10))
    assert list_files(checkpoint_dir) - files_before and checkpointed_df.count() == 10


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    apply_defaults(session)
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
