"""Catalog tables that only grow, and monthly tables whose months are replaced whole.

No write here removes or rewrites a stored file.  A reader therefore never loses a file under its
feet, and a job that stops half way leaves what was there.  A table's folder holds all of its state:
a session whose catalog doesn't know the table registers it again from there.  One writer per table
at a time is assumed.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDITION = "edition"
EDITIONS = T.StructType([
    T.StructField("month", T.IntegerType()), T.StructField("number", T.LongType()), T.StructField(EDITION, T.StringType()),
])


class CatalogTable:
    """The Parquet table at ``location``, in the session's catalog under ``name``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, partition: str | None = None):
        location = location.rstrip("/")
        last_part = re.sub(r"\W", "_", location.rsplit("/", 1)[-1])
        self.spark, self.schema = spark, schema
        self.name = f"{last_part}_{hashlib.sha1(location.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parts = f"PARTITIONED BY (`{partition}`)" if partition else ""
            folder = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {parts} LOCATION '{folder}'")
            if partition:
                spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(location)  # makes the folder
                spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def read(self) -> DataFrame:
        """All rows, with those that streams and other sessions have added."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, their columns taken by name."""
        rows.select(*self.schema.fieldNames()).write.insertInto(self.name)


class MonthlyTable:
    """Rows that belong to months, each month written whole.

    Every write adds a new edition of its months, in partitions of their own.  Once these are
    complete, a row per month in the small ``editions`` table makes readers use them.  ``month`` is
    the month index of a row.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, month: Column):
        self.spark, self.schema, self.month = spark, schema, month
        stored = T.StructType(schema.fields + [T.StructField(EDITION, T.StringType())])
        self.rows = CatalogTable(spark, f"{location}/rows", stored, partition=EDITION)
        self.editions = CatalogTable(spark, f"{location}/editions", EDITIONS)

    def write(self, rows: DataFrame, months: Iterable[int], rebalance: bool = True) -> None:
        """Make ``rows`` the whole content of ``months``; a row of any other month is an error.

        Rebalancing gives each month few files, and a large month several tasks.  It moves every row,
        so rows whose tasks are of good size already are better written where they are.
        """
        run, months = uuid.uuid4().hex, sorted(set(months))
        stray = F.raise_error(F.lit("a row falls outside the months being written"))
        own = self.month.isin(months)
        if len(months) == 1:  # a fixed edition spares the sort that splits rows by edition
            placed = rows.where(F.when(own, True).otherwise(stray)).withColumn(EDITION, F.lit(f"{months[0]}-{run}"))
        else:
            placed = rows.withColumn(EDITION, F.when(own, F.concat_ws("-", self.month, F.lit(run))).otherwise(stray))
        self.rows.append(placed.hint("rebalance", F.col(EDITION)) if rebalance else placed)
        number = (self.editions.read().agg(F.max("number")).first()[0] or 0) + 1
        self.editions.append(self.spark.createDataFrame([(m, number, f"{m}-{run}") for m in months], EDITIONS))

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``months``, by default of all; other months' partitions are not scanned."""
        newest = self.editions.read().groupBy("month").agg(F.max_by(EDITION, "number").alias(EDITION))
        if months is not None:
            newest = newest.where(F.col("month").isin(sorted(set(months))))
        # At most one row per calendar month, so the scan gets them as a plain partition filter.
        editions = [r[EDITION] for r in newest.collect()]
        return self.rows.read().where(F.col(EDITION).isin(editions)).select(*self.schema.fieldNames())
