"""Stored tables: months replaced whole, keys that never repeat, and folders that outlive a catalog."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.sinks.attendance import AttendanceTable
from quayside.sinks.catalog import MonthlyTable

SCHEMA = "month int, v string"


def _months(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    return MonthlyTable(spark, folder, schema, F.col("month"))


def _rows(table, months=None):
    return sorted(tuple(r) for r in table.read(months).collect())


def test_a_month_is_replaced_whole_and_others_stay(spark, scratch):
    table = _months(spark, scratch)
    assert _rows(table) == []
    table.write(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], SCHEMA), [1, 2, 3])
    table.write(spark.createDataFrame([(1, "d")], SCHEMA), [1])
    assert _rows(table) == [(1, "d"), (2, "c")] and _rows(table, [2, 3]) == [(2, "c")]
    table.write(spark.createDataFrame([], SCHEMA), [2])
    assert _rows(table) == [(1, "d")]


def test_rows_of_a_stopped_write_are_not_seen(spark, scratch):
    table = _months(spark, scratch)
    table.write(spark.createDataFrame([(1, "a")], SCHEMA), [1])
    with pytest.raises(Exception, match="outside the months"):
        table.write(spark.createDataFrame([(1, "x"), (2, "x")], SCHEMA), [1])
    # As left by a job that stopped between its rows and their entry.
    table.rows.append(spark.createDataFrame([(1, "y", "1-stopped")], SCHEMA + ", edition string"))
    assert _rows(table) == [(1, "a")]


def test_only_the_months_asked_for_are_scanned(spark, scratch):
    table = _months(spark, scratch)
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), [1, 2])
    assert len(table.read([2]).inputFiles()) == 1 or "PartitionFilters: [isnotnull(edition" in (
        table.read([2])._jdf.queryExecution().executedPlan().toString())


def test_a_forgotten_table_is_registered_again(spark, scratch):
    table = _months(spark, scratch)
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), [1, 2])
    for name in (table.rows.name, table.editions.name):
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    assert _rows(_months(spark, scratch)) == [(1, "a"), (2, "b")]


def _attendance(spark, n):
    rows = [(k, 1, dt.datetime(2015, 10, 1), None, None, None) for k in range(n)]
    return spark.createDataFrame(rows, schemas.ATTENDANCE_ROW).repartition(3)


def test_keys_never_repeat_after_a_clear_or_a_stop(spark, scratch):
    table = AttendanceTable(spark, scratch)
    keys = lambda: sorted(r.assiduidade for r in table.read().collect())
    assert table.append(_attendance(spark, 0)) == (1, 0)
    assert table.append(_attendance(spark, 5)) == (1, 5)
    assert table.append(_attendance(spark, 2)) == (6, 7) and keys() == list(range(1, 8))
    # As left by an append that stopped before it was marked.
    table.rows.append(_attendance(spark, 1).withColumn("assiduidade", F.lit(8).cast("long")))
    table.clear()
    assert keys() == []
    assert table.append(_attendance(spark, 1)) == (9, 9) and keys() == [9]
    table.clear()
    table.clear()
    assert AttendanceTable(spark, scratch).append(_attendance(spark, 2)) == (10, 11) and keys() == [10, 11]
