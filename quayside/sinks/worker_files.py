"""Worker records in a table from which one worker's record is read alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_worker_files(records: DataFrame, table: str) -> DataFrame:
    """Writes records to the new catalog table ``table``, bucketed and sorted by worker number.

    There are as many buckets as shuffle partitions.  Records grouped by worker lie in these
    already, so writing them needs no further shuffle and gives one file per bucket.
    """
    spark = records.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records.write.bucketBy(buckets, "matricula").sortBy("matricula").saveAsTable(table)
    return spark.table(table)


def worker_file(spark: SparkSession, table: str, matricula: int) -> DataFrame:
    """One worker's record; only that worker's bucket is read."""
    return spark.table(table).where(F.col("matricula") == F.lit(matricula).cast("long"))
