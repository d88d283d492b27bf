"""Where jobs keep the tables they write and the state they resume from.

Jobs that store results (attendance table, monthly scorecards, stream
checkpoints) take a folder argument.  When none is given they use the
folder the cluster names in ``spark.checkpoint.dir``, which on a cluster
is shared storage visible to every executor.  Only a session running in
local mode (one machine) whose checkpoint folder is unset gets a fresh
temporary folder, set as its checkpoint folder; on a cluster an unset
folder is an error.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


class NoWorkFolder(RuntimeError):
    """Neither an explicit folder nor ``spark.checkpoint.dir`` is set."""


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when it has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    return folder or None


def work_folder(spark: SparkSession, folder: str | None = None, *parts: str) -> str:
    """``folder`` (or the checkpoint folder) joined with ``parts``."""
    base = folder or checkpoint_folder(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_folder(spark)
    if not base:
        raise NoWorkFolder("pass a folder or set spark.checkpoint.dir to shared storage")
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


def source_folder(spark: SparkSession, folder: str | None, job: str, source: str) -> str:
    """The folder of a job's results for one source, so that sources never share a table."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_folder(spark, folder, job, tag)
