from __future__ import annotations

from types import SimpleNamespace

import pytest

from offerlens.session import (
    CHECKPOINT_DIR_SETTING,
    new_scratch_path,
    get_checkpoint_dir,
)


class FakeSparkContext:
    """Minimal SparkContext stub for testing checkpoint directories without a cluster."""

    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def session(master: str, **conf):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", **{CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
    first_path, second_path = (
        new_scratch_path(cluster_session, "report") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/report-") and first_path != second_path


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(session("yarn"))


def test_local_session_creates_and_reuses_checkpoint_dir():
    local_session = session("local[2]")
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
