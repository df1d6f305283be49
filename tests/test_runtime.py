"""Test that clusters use shared scratch storage and concurrent jobs finish before errors propagate."""

import time
from unittest.mock import Mock

import pytest

from wattledger.runtime import run_concurrently, new_scratch_path


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared/")
    assert new_scratch_path(session, "trial").startswith("hdfs:///shared/trial-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session(None), "trial")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(time.sleep(0.3))]
        )
    assert finished
