"""The attendance table and the monthly attendance run.

The table keeps the seven declared columns.  ``assiduidade`` is generated on append and continues
above the highest key the table ever held, even after a clear.  A small table of marks keeps that
key, and the key up to which the rows were cleared.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas
from quayside.operators.attendance import attendance_grid, attendance_size_estimate
from quayside.session import work_folder
from quayside.sinks.catalog import CatalogTable

KEY = "assiduidade"
MARKS = T.StructType([T.StructField("highest_key", T.LongType()), T.StructField("cleared", T.BooleanType())])
REPORT = T.StructType(
    [T.StructField(name, kind) for name, kind in
     (("ano", T.IntegerType()), ("mes", T.IntegerType()), ("stored", T.LongType()), ("expected", T.LongType()))]
)


class AttendanceTable:
    """Attendance rows with generated keys.

    Clearing marks every key used so far as cleared; the rows stay on storage, but no reader sees
    them, and scans skip their row groups by the keys' minimum and maximum.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.rows = CatalogTable(spark, f"{location}/rows", schemas.ASSIDUIDADE)
        self.marks = CatalogTable(spark, f"{location}/marks", MARKS)

    def _cleared(self) -> int:
        return self.marks.read().where("cleared").agg(F.max("highest_key")).first()[0] or 0

    def highest_key(self) -> int:
        """The highest key ever used (0 for a new table)."""
        marked = self.marks.read().agg(F.max("highest_key")).first()[0] or 0
        # Rows above the mark come from an append that stopped before it was marked.
        return self.rows.read().where(F.col(KEY) > marked).agg(F.max(KEY)).first()[0] or marked

    def read(self) -> DataFrame:
        """The rows appended since the last clear."""
        return self.rows.read().where(F.col(KEY) > self._cleared())

    def clear(self) -> None:
        """Remove every row; the table, its schema and its highest key stay."""
        self._mark(self.highest_key(), True)

    def _mark(self, key: int, cleared: bool) -> None:
        self.marks.append(self.spark.createDataFrame([(key, cleared)], MARKS))

    def append(self, rows: DataFrame) -> tuple[int, int]:
        """Append rows with the keys ``h+1 .. h+n``, ``h`` being the highest key ever used.

        Returns the first and last key, ``(h+1, h)`` when there are no rows.  Each partition's rows
        are numbered on their own, above those of the partitions before it.  Counting and numbering
        must see the same partitions even when an executor is lost, so the rows are checkpointed.
        """
        work_folder(self.spark)  # names the checkpoint folder where the session has none
        placed = rows.checkpoint().withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
        sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first_place")).checkpoint()
        before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per partition
        starts = sizes.select("part", (before - F.col("first_place")).alias("shift"))
        h, n = self.highest_key(), sizes.agg(F.sum("n")).first()[0] or 0
        if n:
            self.rows.append(placed.join(starts, "part").withColumn(KEY, F.lit(h + 1) + F.col("place") + F.col("shift")))
            self._mark(h + n, False)
        return h + 1, h + n


def attendance_table(spark: SparkSession, path: str) -> AttendanceTable:
    """The attendance table at ``path``, created if absent."""
    return AttendanceTable(spark, path)


def run_log_table(spark: SparkSession, path: str) -> CatalogTable:
    """The monthly run log: one ``(mes, ano)`` row per attendance run."""
    return CatalogTable(spark, path, schemas.RODA_ASSIDUIDADE)


def store_attendance(table: AttendanceTable, rows: DataFrame) -> tuple[int, int]:
    """Append attendance rows (six columns) with generated keys; returns the key range."""
    return table.append(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ATTENDANCE_ROW.fields]))


def clear_attendance(table: AttendanceTable) -> None:
    """Remove every row, keeping the table, its schema and its highest key."""
    table.clear()


def log_run(log: CatalogTable, year: int, month: int) -> None:
    """Append one ``(mes, ano)`` row to the run log."""
    log.append(log.spark.createDataFrame([(month, year)], schemas.RODA_ASSIDUIDADE))


@dataclass
class RunReport:
    """What a monthly run stored, beside the fixed 120-per-worker estimate."""

    year: int
    month: int
    first_key: int
    last_key: int
    estimate: DataFrame

    @property
    def stored(self) -> int:
        return self.last_key - self.first_key + 1


def store_report(spark: SparkSession, path: str, report: RunReport) -> None:
    """Append what a run stored and what was expected to the reports at ``path``."""
    CatalogTable(spark, path, REPORT).append(report.estimate.select(
        F.lit(report.year).alias("ano"), F.lit(report.month).alias("mes"), F.lit(report.stored).cast("long").alias("stored"),
        F.col("n").alias("expected"),
    ))


def monthly_attendance_run(trabalhador: DataFrame, table: AttendanceTable, log: CatalogTable,
                           year: int, month: int) -> RunReport:
    """Clear the table, log the run, build the month's grid and store it with fresh keys.

    The run starts by clearing, so rerunning after a stop at any point leaves exactly one grid.
    """
    first = dt.date(year, month, 1)
    last = dt.date(year, month, calendar.monthrange(year, month)[1])
    clear_attendance(table)
    log_run(log, year, month)
    lo, hi = store_attendance(table, attendance_grid(trabalhador, first, last))
    return RunReport(year, month, lo, hi, attendance_size_estimate(trabalhador))
