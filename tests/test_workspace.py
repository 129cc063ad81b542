"""Tests for resolving the shared checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from barlane.workspace import get_checkpoint_dir


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    session = make_session_without_checkpoint_dir("local[*]")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
