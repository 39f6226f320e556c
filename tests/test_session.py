"""Tests for the location of checkpoints and other intermediate data."""

from unittest.mock import Mock

import pytest

from skyripple.session import checkpoint, new_work_folder, get_shared_folder


def make_session(master, checkpoint_dir):
    session = Mock(**{"conf.get.return_value": checkpoint_dir})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    return session


def test_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))


def test_checkpoints_and_work_folders_use_shared_folder(spark):
    assert checkpoint(spark.range(3)).count() == 3
    first, second = (new_work_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())
