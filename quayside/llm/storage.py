"""Tables and files that operators keep in the shared work folder while they run."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quayside.session import work_folder


def fresh_folder(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """A folder path not used before, in ``folder`` or else in the session's shared work folder."""
    return work_folder(spark, folder, "corpus", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, and safe from lost executors."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, for tasks that read or write byte ranges of their own files."""
    return fs.FileSystem.from_uri(uri)


def child(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def reading_tasks(total_bytes: int, task_bytes: int = 1 << 26, most: int = 20_000) -> int:
    """How many tasks should read files of that size together.

    Spark sees only the short list of files or blocks, so it would read them all in one task.
    """
    return max(1, min(most, -(-total_bytes // task_bytes)))
