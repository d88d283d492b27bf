import pytest

from quayside.session import NoWorkFolder, work_folder


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self._folder = folder

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, folder):
        self._folder = folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in exposing only what work_folder reads."""

    def __init__(self, master, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, folder)


def test_explicit_folder_wins():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert work_folder(session, "s3://bucket/pool/", "attendance") == "s3://bucket/pool/attendance"


def test_session_checkpoint_folder_is_the_default():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert work_folder(session, None, "scorecards", "x") == "hdfs:///shared/ckpt/scorecards/x"


def test_cluster_without_a_folder_is_an_error():
    with pytest.raises(NoWorkFolder):
        work_folder(_Session("yarn"), None, "attendance")


def test_local_session_without_a_folder_gets_one():
    session = _Session("local[2]")
    folder = work_folder(session, None, "attendance")
    assert folder.endswith("/attendance") and session.sparkContext.getCheckpointDir()
